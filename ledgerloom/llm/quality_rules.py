"""Interpretable quality rules, learned as a decision list and applied as a single Spark ``CASE`` expression.

Sequential covering (Cohen, 1995) grows a conjunction of thresholds on two thirds of the labelled rows, prunes it on
the remaining third, removes the rows it covers and repeats until a new rule no longer gives enough net gain.

Throughout, ``X`` is a feature matrix with one column per entry of ``MEASURES`` and ``y`` is true for low-quality rows.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from ledgerloom.llm.tasks import BATCH_BYTES, batch_slices
from ledgerloom.llm.text_statistics import (
    COUNTS,
    MEASURES,
    count_structure,
    measure,
    measure_matrix,
    structure_counts,
)
from ledgerloom.llm.training import SampleLimit, collect_labelled_sample
from ledgerloom.llm.words import TokenizedTexts, to_text_array

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_RULE_GAIN = 2
COMPARISONS = {">": operator.gt, "<=": operator.le}


@dataclass(frozen=True)
class Condition:
    measure: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {self.comparison} {self.threshold:.4g}"

    def holds(self, X: np.ndarray) -> np.ndarray:
        return COMPARISONS[self.comparison](
            X[:, MEASURES.index(self.measure)], self.threshold
        )

    def column(self, counts: Column) -> Column:
        return COMPARISONS[self.comparison](
            measure(counts, self.measure), self.threshold
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A document is rejected by the first rule it fully matches, and kept if none matches."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def rejecting_rule(self, counts: Column) -> Column:
        """Return the description of the first rule that matches the ``counts`` struct, or null if none does."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule, description in zip(self.rules, self.describe()):
            case_expr = case_expr.when(
                reduce(operator.and_, (cond.column(counts) for cond in rule)),
                description,
            )
        return case_expr


def _fails_base(counts: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _rule_coverage(rule: Rule, X: np.ndarray) -> np.ndarray:
    return reduce(
        operator.and_, (cond.holds(X) for cond in rule), np.ones(len(X), bool)
    )


def _best_condition(X: np.ndarray, y: np.ndarray) -> Condition | None:
    """Find the split with the highest information gain for low-quality rows, breaking ties by the widest margin."""
    best, best_score = None, (0.0, np.inf)
    for name, values in zip(MEASURES, X.T):
        order = np.argsort(values, kind="stable")
        values = values[order]
        cum_bad = np.cumsum(y[order])
        splits = np.flatnonzero(np.diff(values))
        if len(splits) == 0:
            continue
        sides = {
            "<=": (cum_bad[splits], splits + 1),
            ">": (y.sum() - cum_bad[splits], len(y) - splits - 1),
        }
        for comparison, (n_bad, n_rows) in sides.items():
            gains = n_bad * np.log(np.maximum(n_bad, 1) / n_rows / y.mean())
            low, high = values[splits[gains.argmax()] :][:2]
            score = (round(gains.max(), 9), (high - low) / (values[-1] - values[0]))
            if score > best_score:
                best = Condition(name, comparison, float(low + high) / 2)
                best_score = score
    return best


def _grow_rule(X: np.ndarray, y: np.ndarray) -> Rule:
    """Greedily add conditions until the rule covers only low-quality rows or no condition improves it."""
    rule: Rule = ()
    while (
        y.any()
        and not y.all()
        and (condition := _best_condition(X, y))
        and condition not in rule
    ):
        covered = condition.holds(X)
        rule = (*rule, condition)
        X = X[covered]
        y = y[covered]
    return rule


def _net_gain(rule: Rule, X: np.ndarray, y: np.ndarray) -> int:
    """Return the rule's true positives minus its false positives."""
    y_covered = y[_rule_coverage(rule, X)]
    return 2 * np.count_nonzero(y_covered) - len(y_covered)


def _prune_rule(rule: Rule, X: np.ndarray, y: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the best net gain on the validation rows, without redundant conditions."""
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    best = max(prefixes, key=lambda prefix: _net_gain(prefix, X, y), default=())
    return tuple({(cond.measure, cond.comparison): cond for cond in best}.values())


def learn_rules(X: np.ndarray, y: np.ndarray) -> DecisionList:
    """Learn a decision list that covers the rows of ``X`` where ``y`` is true. Rows must already be shuffled."""
    rules = []
    while y.any():
        held_out = np.where(y, np.cumsum(y), np.cumsum(~y)) % 3 == 0
        rule = _prune_rule(
            _grow_rule(X[~held_out], y[~held_out]), X[held_out], y[held_out]
        )
        if (
            not rule
            or _net_gain(rule, X[held_out], y[held_out]) < 0
            or _net_gain(rule, X, y) < MIN_RULE_GAIN
        ):
            break
        rules.append(rule)
        uncovered = ~_rule_coverage(rule, X)
        X, y = X[uncovered], y[uncovered]
    return DecisionList(tuple(rules))


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limit: SampleLimit = SampleLimit(),
) -> DecisionList:
    """Learn rules that reject label 0 from a sample capped by ``limit``. A single-class sample yields no rules.

    The base filters always apply first, so rows that fail them are excluded before training.
    """
    sample = collect_labelled_sample(docs, labels, label_col, limit)
    texts = to_text_array(sample["text"])
    counts = [
        count_structure(TokenizedTexts(texts[batch]))
        for batch in batch_slices(texts, BATCH_BYTES)
    ]
    passed = ~np.concatenate(list(map(_fails_base, counts)))
    return learn_rules(
        np.concatenate(list(map(measure_matrix, counts)))[passed],
        ~sample["label"].to_numpy()[passed],
    )


def with_quality_verdict(
    docs: DataFrame, rules: DecisionList, output_col: str = "verdict"
) -> DataFrame:
    """Add a struct column with the text's structure counts, ``base_failed``, the rejecting ``rule`` and ``kept``.

    Regardless of the rules, a text fails if it is null, has fewer than ``MIN_WORDS`` words, or has more than
    ``MAX_REPEAT_PERCENT`` percent of its words in repeated windows. All rows and columns are preserved, except that
    an existing ``output_col`` is overwritten. Duplicate rows get the same verdict, and empty input gives empty output.
    Each text is processed in a single task, however long it is.
    """
    counts = col(output_col)
    base_failed = _fails_base(counts)
    rule = rules.rejecting_rule(counts)
    verdict = struct(
        *(counts[field].alias(field) for field in COUNTS),
        base_failed.alias("base_failed"),
        rule.alias("rule"),
        (~base_failed & rule.isNull()).alias("kept"),
    )
    return docs.withColumn(
        output_col, structure_counts(docs.sparkSession, "text")
    ).withColumn(output_col, verdict)
