"""Quality rules learned as a decision list, by sequential covering (Fürnkranz and Widmer 1994; Cohen 1995).

A rule is a conjunction of thresholds on text statistics that rejects a document. It is grown on two thirds
of the examples that no earlier rule covers, and pruned on the remaining third. The list translates to a single
human-readable ``CASE`` expression that Spark can compile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import unique_column_name
from wakeline.llm.labelled import clean_binary_labels, collect_feature_sample
from wakeline.llm.text_statistics import COUNTS, quality_features, text_counts
from wakeline.sources.scratch import materialize


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping):
        return reduce(
            lambda acc, mask: acc & mask,
            (condition.holds(features) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in the order they were learned. Rows that match no rule are kept."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first rule that matches each row, or null if none does."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.covers(features), str(rule))
        return case_expr

    def to_sql(self) -> str:
        """Return a SQL predicate over the features that is true for the rows to keep."""
        when_clauses = "".join(f"  WHEN {rule} THEN false\n" for rule in self.rules)
        return f"CASE\n{when_clauses}  ELSE true\nEND" if self.rules else "true"


def _choose_rounded_threshold(low: float, high: float) -> float:
    """Choose a threshold with few significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= tolerance and value < high
        ),
        float(low),
    )


def _find_best_condition(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray
) -> Condition | None:
    """Find the condition with the highest information gain for bad rows, breaking ties by the widest margin."""
    best_condition, best_score = None, (1e-9, 0.0)
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        values = values[order]
        cumulative_bad = np.cumsum(is_bad[order])
        splits = np.flatnonzero(np.diff(values))
        counts_below = (cumulative_bad[splits], splits + 1)
        counts_by_side = (
            {
                False: counts_below,
                True: (
                    cumulative_bad[-1] - counts_below[0],
                    len(values) - counts_below[1],
                ),
            }
            if len(splits)
            else {}
        )
        for above, (n_bad, n_rows) in counts_by_side.items():
            gains = n_bad * (
                np.log2(np.maximum(n_bad, 1) / n_rows) - np.log2(is_bad.mean())
            )
            low, high = values[splits[gains.argmax()] :][:2]
            if (score := (gains.max(), (high - low) / values.std())) > best_score:
                best_condition = Condition(
                    name, above, _choose_rounded_threshold(low, high)
                )
                best_score = score
    return best_condition


def _select_rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while (
        len(conditions) < max_conditions
        and is_bad.any()
        and (condition := _find_best_condition(features, is_bad))
    ):
        conditions.append(condition)
        covered = condition.holds(features)
        features = _select_rows(features, covered)
        is_bad = is_bad[covered]
    return conditions


def _score_rule(
    rule: Rule, features: Mapping[str, np.ndarray], is_bad: np.ndarray
) -> int:
    """Return the rule's net error reduction: bad rows covered minus good rows covered."""
    covered = rule.covers(features)
    return int(2 * is_bad[covered].sum() - covered.sum())


def _prune_rule(
    conditions: Sequence[Condition],
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
) -> Rule:
    """Drop trailing conditions, keeping the shortest prefix with the best score on the held-out pruning set."""
    prefixes = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    return max(prefixes, key=lambda rule: _score_rule(rule, features, is_bad))


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    max_rules: int = 32,
    max_conditions: int = 5,
) -> DecisionList:
    """Add rules until one fails to reduce errors on its pruning set or on all remaining rows. Rows must be in random order."""
    rules = []
    while len(rules) < max_rules:
        # Stratified split: hold out every third example of each class for pruning.
        pruning_mask = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 2
        conditions = _grow_rule(
            _select_rows(features, ~pruning_mask), is_bad[~pruning_mask], max_conditions
        )
        if not conditions:
            break
        pruning_set = (_select_rows(features, pruning_mask), is_bad[pruning_mask])
        rule = _prune_rule(conditions, *pruning_set)
        if (
            min(_score_rule(rule, *pruning_set), _score_rule(rule, features, is_bad))
            <= 0
        ):
            break
        rules.append(rule)
        uncovered = ~rule.covers(features)
        features = _select_rows(features, uncovered)
        is_bad = is_bad[uncovered]
    return DecisionList(tuple(rules))


@dataclass(frozen=True)
class QualityRules:
    """Fixed base thresholds on word count and repetition, combined with a learned decision list."""

    learned: DecisionList
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the counts for each full ``text``, ``base_failed``, the learned ``rule`` that rejects it, and ``kept``.

        Null or empty texts have zero counts and fail the base thresholds. Every row is evaluated, including duplicates.
        Input columns are preserved, except that any with the same name as an output column are overwritten.
        """
        counts_col = unique_column_name(docs, "counts")
        return self.judge_counted(
            docs.withColumn(counts_col, text_counts("text")), counts_col
        )

    def judge_counted(self, counts_df: DataFrame, counts_col: str) -> DataFrame:
        """Evaluate rows like :meth:`judge`, using precomputed counts from the struct ``counts_col``, which is dropped."""
        counts = F.col(counts_col)
        too_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        result_cols = {
            "base_failed": (counts["n_words"] < self.min_words) | too_repetitive,
            "rule": self.learned.first_match(quality_features(counts)),
        }
        evaluated_df = counts_df.withColumns(
            {**{name: counts[name] for name in COUNTS}, **result_cols}
        ).drop(counts_col)
        return evaluated_df.withColumn(
            "kept", ~F.col("base_failed") & F.col("rule").isNull()
        )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 100_000
) -> tuple[QualityRules, DataFrame]:
    """Learn rules from ``labels.quality`` (0 is bad) and apply them to every ``doc_id``, scanning the texts only once.

    The decision list is fitted on at most ``max_rows`` labelled rows. Null and conflicting labels are ignored, and
    the list is empty unless both classes are present. Empty input produces no rows.
    """
    counts_df = materialize(
        docs.select("doc_id", text_counts("text").alias("counts")), "text-counts"
    )
    features = quality_features(F.col("counts"))
    feature_matrix, is_good = collect_feature_sample(
        counts_df, features, clean_binary_labels(labels, "quality"), max_rows
    )
    rules = QualityRules(
        learn_decision_list(dict(zip(features, feature_matrix.T)), is_good == 0)
    )
    return rules, rules.judge_counted(counts_df, "counts")
