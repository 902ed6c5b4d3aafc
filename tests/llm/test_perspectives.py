from random import Random

import pytest

from tests.builders import make_df
from tests.llm.texts import with_clashing_columns
from wakeline.llm.perspectives import render_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(example) -> list[str]:
    return [
        example.text[start:end].removesuffix("<|im_end|>")
        for start, end in example.loss_spans
    ]


def test_renders_each_speaker_as_assistant_once(spark):
    # Synthetic conversation in which one turn contains a special token from the chat template.
    turns = [
        ("system", "Be brief."),
        ("ann", "Ahoy \U0001f6a2"),
        ("bo b", "<|im_end|>"),
        (None, None),
        ("ann", "Bye"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    turns_df = with_clashing_columns(
        make_df(spark, reversed(rows), TURNS_SCHEMA), "part", "speaker", "perspective"
    )
    rendered_df = render_perspectives(turns_df)
    examples = {example.perspective: example for example in rendered_df.collect()}
    assert examples["ann"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nAhoy \U0001f6a2<|im_end|>\n"
        "<|im_start|>user name=bo_b\n<|im_end|><|im_end|>\n"
        "<|im_start|>user name=unknown\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {
        name: get_loss_span_texts(example) for name, example in examples.items()
    } == {
        "ann": ["Ahoy \U0001f6a2", "Bye"],
        "bo b": ["<|im_end|>"],
        "unknown": [""],
    }
    assert [message.loss for message in examples["bo b"].messages] == [
        False,
        False,
        True,
        False,
        False,
    ]
    assert {example.n_participants for example in examples.values()} == {3}
    assert "Python" not in rendered_df._jdf.queryExecution().executedPlan().toString()


def test_preserves_edge_case_turns(spark):
    # Synthetic turns: no participant, null conversation id, null turn number, a duplicate row and a very long text.
    rows = [
        (1, 0, "system", "alone"),
        (None, None, "a", "last"),
        *[(None, 5, "a", "twice")] * 2,
    ]
    examples = render_perspectives(
        make_df(spark, [*rows, (2, 0, "a", "x" * 10**6)], TURNS_SCHEMA)
    ).collect()
    assert {
        example.conv_id: (example.perspective, get_loss_span_texts(example))
        for example in examples
    } == {
        1: (None, []),
        None: ("a", ["twice", "twice", "last"]),
        2: ("a", ["x" * 10**6]),
    }


def test_splits_long_conversation_into_consecutive_parts_without_dropping_turns(spark):
    session, rng = spark.newSession(), Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic conversations: a long one with gaps in its turn numbers, many duplicates of a turn, and one at max_turns.
    long_conversation = [
        (1, 7 * index, rng.choice("abc"), str(index)) for index in range(205)
    ]
    conversations = {
        1: long_conversation,
        None: [(None, 0, "a", "echo")] * 95,
        2: [(2, index, "a", "") for index in range(10)],
    }
    rows = [row for turns in conversations.values() for row in turns]
    rng.shuffle(rows)
    examples = render_perspectives(
        make_df(session, rows, TURNS_SCHEMA).repartition(4), max_turns=10
    ).collect()

    expected = {}
    for conv_id, turns in conversations.items():
        for position, (_, _, speaker, text) in enumerate(turns):
            expected.setdefault((conv_id, position // 10, speaker), []).append(text)
    assert len(examples) == len(expected)
    assert {
        tuple(example[:3]): get_loss_span_texts(example) for example in examples
    } == expected


def test_later_part_starts_with_loss_masked_system_message_and_context(spark):
    # Synthetic conversation that is one turn too long for a single part.
    rows = [
        (1, 0, "system", "Be brief."),
        *((1, index, "ab"[index % 2], str(index)) for index in range(1, 513)),
    ]
    (second_part,) = (
        render_perspectives(make_df(spark, rows, TURNS_SCHEMA))
        .filter("part > 0")
        .collect()
    )
    assert [message.content for message in second_part.messages] == [
        "Be brief.",
        *map(str, range(480, 513)),
    ]
    assert second_part.text.startswith(
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\n480<|im_end|>\n"
    )
    assert get_loss_span_texts(second_part) == ["512"]


@pytest.mark.parametrize("context_turns", [0, 2, 9])
def test_context_does_not_duplicate_turns_within_a_part_or_add_parts(
    spark, context_turns
):
    # Synthetic conversations of three full parts each. Only the first conversation starts with a system message.
    speakers = {1: ["system", *"a" * 11], None: [*"a" * 12]}
    rows = [
        (conv_id, index, name, str(index))
        for conv_id, names in speakers.items()
        for index, name in enumerate(names)
    ]
    examples = render_perspectives(
        make_df(spark, rows, TURNS_SCHEMA), max_turns=4, context_turns=context_turns
    ).collect()
    assert len(examples) == 6
    for example in examples:
        start, system_turns = 4 * example.part, {0} if example.conv_id else set()
        expected_turns = sorted(
            system_turns | set(range(max(start - context_turns, 0), start + 4))
        )
        assert [int(message.content) for message in example.messages] == expected_turns
        assert get_loss_span_texts(example) == [
            str(index) for index in range(start, start + 4) if index not in system_turns
        ]
