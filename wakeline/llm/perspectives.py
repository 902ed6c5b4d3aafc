"""Render multi-party dialogues as chat training examples, one from each participant's perspective.

The selected participant becomes the assistant, everyone else becomes a named user, and only assistant
messages contribute to the loss. Uses only built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.frames import materialize_lookup
from wakeline.sources.scratch import materialize

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, role, [``name_label``, name,] ``header_end``, content, ``end``, ``separator``."""

    start: str = "<|im_start|>"
    name_label: str = " name="
    header_end: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def render(self, message: Column) -> Column:
        name = F.concat(
            F.lit(self.name_label), F.regexp_replace(message["name"], r"\s", "_")
        )
        header = (F.lit(self.start), message["role"], name, F.lit(self.header_end))
        return F.concat_ws(
            "", *header, message["content"], F.lit(self.end + self.separator)
        )


def _split_long_dialogues(
    turns: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    """Split dialogues by turn index, computed across range partitions so that no task holds a whole dialogue.

    Each turn is marked ``own`` in exactly one part and is duplicated into later parts that need it as context.
    """
    sort_keys = ("conv_id", F.col("turn").asc_nulls_last(), "speaker", "text_hash")
    # Salt with the input partition id to avoid skew from identical turns; the copies are interchangeable.
    partitioned = turns.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    position_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(position_cols),
        "long-dialogues",
    )
    indexed = indexed.withColumn("dialogue", F.struct("conv_id"))
    range_stats = indexed.groupBy("dialogue", "range").agg(
        F.count("*").alias("turns"), F.min("place").alias("first")
    )
    n_preceding = F.sum("turns").over(
        Window.partitionBy("dialogue").orderBy("range")
    ) - F.col("turns")
    last_index = F.sum("turns").over(Window.partitionBy("dialogue")) - 1
    offsets = range_stats.select(
        "dialogue",
        "range",
        (n_preceding - F.col("first")).alias("shift"),
        last_index.alias("last"),
    )
    turn_index = F.col("place") + F.col("shift")
    is_system_prompt = (turn_index == 0) & (F.col("speaker") == SYSTEM)
    context_end = F.when(is_system_prompt, F.col("last")).otherwise(
        F.least(turn_index + context_turns, "last")
    )
    primary_part = F.floor(turn_index / max_turns)
    return (
        indexed.join(offsets, ["dialogue", "range"])
        .withColumn(
            "part",
            F.explode(F.sequence(primary_part, F.floor(context_end / max_turns))),
        )
        .select(*turns.columns, "part", (F.col("part") == primary_part).alias("own"))
    )


def _with_dialogue_parts(
    turns: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = materialize_lookup(
        counts.filter(F.col("count") > max_turns).select("long_id"), "long-dialogue-ids"
    )
    unsplit_turns = turns.withColumns(
        {"part": F.lit(0).cast("long"), "own": F.lit(True)}
    )
    if long_ids.isEmpty():
        return unsplit_turns
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    split_turns = _split_long_dialogues(
        turns.join(long_ids, is_long, "left_semi"), max_turns, context_turns
    )
    return unsplit_turns.join(long_ids, is_long, "left_anti").unionByName(split_turns)


def _to_message(turn: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(speaker == F.col("perspective"), ASSISTANT)
        .otherwise(USER)
    )
    return F.struct(
        role.alias("role"),
        F.when(role == USER, speaker).alias("name"),
        turn["text"].alias("content"),
        ((role == ASSISTANT) & turn["own"]).alias("loss"),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    """Compute loss spans from message lengths, so template markers inside the content cannot shift them."""

    def accumulate_spans(state: Column, message: Column) -> Column:
        position = state["position"] + F.length(template.render(message))
        end = position - len(template.separator)
        span = F.struct(
            (end - len(template.end) - F.length(message["content"])).alias("start"),
            end.alias("end"),
        )
        spans = F.when(message["loss"], F.array_append(state["spans"], span)).otherwise(
            state["spans"]
        )
        return F.struct(position.alias("position"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("position"), empty_spans.alias("spans")
    )
    return F.aggregate(
        "messages", initial_state, accumulate_spans, lambda state: state["spans"]
    )


def render_perspectives(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
    context_turns: int = 32,
) -> DataFrame:
    """Render each dialogue once per participant, from ``conv_id``, ``turn``, ``text`` and a speaker column.

    Returns ``conv_id``, ``part``, ``perspective`` (the speaker acting as the assistant), ``n_participants``,
    ``messages`` (role, name, content, loss), the rendered ``text``, and ``loss_spans``: the zero-based,
    end-exclusive character ranges of that text covering the assistant's content and end marker.

    A dialogue longer than ``max_turns`` is split into consecutive parts of that size, each rendered for
    everyone who speaks in it. No turn is dropped, and no row or task holds an unbounded dialogue. Later parts
    start with the dialogue's first turn, if it is a system message, and the preceding ``context_turns`` turns.
    These context turns are masked from the loss and add no participants, so every participant turn
    contributes to the loss exactly once.

    The ``system`` speaker keeps the system role and is not a participant; a part without participants yields
    one row with a null perspective. A null speaker becomes ``unknown``, a null text becomes empty, and texts
    are never truncated. Rows with a null ``conv_id`` form one dialogue. Null turn numbers sort last, ties are
    broken by speaker and text hash, and duplicate rows are all rendered. Other columns are ignored, and
    empty input returns no rows.
    """
    if context_turns < 0:
        raise ValueError("context_turns must not be negative")
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    turn_struct = F.struct(
        "own",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        "speaker",
        "text_hash",
        "text",
    )
    speakers = F.filter("turns", lambda t: t["own"])["speaker"]
    return (
        _with_dialogue_parts(turns, max_turns, context_turns)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("participants", F.array_remove(F.array_distinct(speakers), SYSTEM))
        .withColumn("perspective", F.explode_outer("participants"))
        .withColumn("messages", F.transform("turns", _to_message))
        .select(
            "conv_id",
            "part",
            "perspective",
            F.size("participants").alias("n_participants"),
            "messages",
            F.array_join(F.transform("messages", template.render), "").alias("text"),
            _loss_spans(template).alias("loss_spans"),
        )
    )
