"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning.

Each rule is grown greedily by information gain on two thirds of the examples and pruned on the remaining
third (Fürnkranz and Widmer, 1994). The examples it covers are then removed. All counting uses DataFrame
aggregations; only histograms with a few hundred bins per feature are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from reviewlens.runtime import materialize_to_parquet

MAX_RULES = 12
MAX_CONDITIONS = 4

# A rule must cover at least this many more bad than good examples per condition.
_SUPPORT_PER_CONDITION = 2
_PRUNING_FOLDS = 3


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate (``>`` or ``<=``) on one feature. Null values never match."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = col(self.feature)
        return coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects matching rows."""

    conditions: tuple[Condition, ...] = ()

    def holds(self) -> Column:
        return reduce(
            and_, (condition.holds() for condition in self.conditions), lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A row that matches no rule is accepted."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        return expr(self.to_sql())

    def to_sql(self) -> str:
        """Return ``first_match`` as a SQL string for inspection, storage or use in a query."""
        branches = "".join(f"\n  WHEN {rule} THEN '{rule}'" for rule in self.rules)
        return f"CASE{branches}\nEND" if branches else "CAST(NULL AS STRING)"


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    is_bad: Column,
    *,
    max_rules: int = MAX_RULES,
    max_conditions: int = MAX_CONDITIONS,
) -> DecisionList:
    """Learn rules over the finite numeric ``features`` that reject the ``examples`` where ``is_bad`` is true.

    Examples are deduplicated on features and label, so a heavily duplicated text cannot dominate a rule. Examples
    with a null feature or label are dropped. The list is empty if there are no bad examples.
    """
    deduplicated = (
        examples.select(*features, is_bad.alias("is_bad")).dropna().distinct()
    )
    is_pruning = pmod(xxhash64(*features), lit(_PRUNING_FOLDS)) == 0
    bins = array(*(_round_to_two_significant_digits(col(name)) for name in features))
    uncovered = materialize_to_parquet(
        deduplicated.withColumns({"is_pruning": is_pruning, "levels": bins})
    )
    rules = []
    while len(rules) < max_rules:
        candidate = _grow_rule(
            uncovered.filter(~col("is_pruning")), features, max_conditions
        )
        if (
            not candidate.conditions
            or (rule := _prune_rule(candidate, uncovered)) is None
        ):
            break
        rules.append(rule)
        uncovered = uncovered.filter(~rule.holds())
    return DecisionList(tuple(rules))


def _round_to_two_significant_digits(value: Column) -> Column:
    """Round ``value`` to two significant digits to keep histograms small and thresholds readable."""
    return format_string("%.1e", F.round(value.cast("double"), 4)).cast("double")


def _class_counts() -> tuple[Column, Column]:
    return count_if("is_bad").alias("bad"), count_if(~col("is_bad")).alias("good")


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until no good example is covered or no split has positive gain."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        binned = examples.filter(rule.holds()).select(
            posexplode("levels").alias("feature", "level"), "is_bad"
        )
        histogram = sorted(
            binned.groupBy("feature", "level").agg(*_class_counts()).collect()
        )
        by_feature = groupby(histogram, attrgetter("feature"))
        splits = [
            split
            for index, rows in by_feature
            for split in _iter_candidate_splits(features[index], list(rows))
        ]
        if not splits:
            break
        _, _, condition, good_covered = max(splits)
        rule = Rule((*rule.conditions, condition))
        if not good_covered:
            break
    return rule


def _iter_candidate_splits(
    feature: str, histogram: list[Row]
) -> Iterator[tuple[float, float, Condition, int]]:
    """Yield ``(gain, margin, condition, good examples covered)`` for splits midway between adjacent bins."""
    num_bad = sum(row.bad for row in histogram)
    num_good = sum(row.good for row in histogram)
    bad_below = good_below = 0
    for low, high in pairwise(histogram):
        bad_below = bad_below + low.bad
        good_below = good_below + low.good
        margin = (high.level - low.level) / (abs(high.level) + abs(low.level))
        for above, bad, good in (
            (False, bad_below, good_below),
            (True, num_bad - bad_below, num_good - good_below),
        ):
            if bad * num_good > good * num_bad:
                gain = bad * math.log2(
                    bad * (num_bad + num_good) / (num_bad * (bad + good))
                )
                yield gain, margin, Condition(
                    feature, above, round((low.level + high.level) / 2, 5)
                ), good


def _prune_rule(rule: Rule, examples: DataFrame) -> Rule | None:
    """Return the best prefix of ``rule`` on the pruning set, or None if its score or support is too low."""
    prefixes = [
        Rule(rule.conditions[: index + 1]) for index in range(len(rule.conditions))
    ]
    matches = posexplode(array(*(prefix.holds() for prefix in prefixes))).alias(
        "last", "holds"
    )
    covered = examples.select(matches, "is_pruning", "is_bad").filter("holds")
    counts = covered.groupBy("last", "is_pruning").agg(*_class_counts()).collect()
    scores = {
        row.last: (row.bad - row.good) / (row.bad + row.good + 2)
        for row in counts
        if row.is_pruning
    }
    best = max(range(len(prefixes)), key=lambda index: scores.get(index, 0))
    support = sum(row.bad - row.good for row in counts if row.last == best)
    return (
        prefixes[best]
        if scores.get(best, 0) >= 0 and support >= _SUPPORT_PER_CONDITION * (best + 1)
        else None
    )
