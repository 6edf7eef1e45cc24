"""Ordered threshold rules, learned by sequential covering as in Cohen, "Fast effective rule induction" (1995).

A rule is grown on two thirds of the examples, one condition at a time by information gain, and cut back to the
beginning that does best on the other third. The examples that it covers are set aside and the next rule is learned,
until one no longer pays. Rejecting a good example costs as much as keeping several bad ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = dict[str, np.ndarray]

WRONG_REJECTION_COST = 4


@dataclass(frozen=True)
class Condition:
    """A statistic lies `above` a threshold, or else at most at it."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Test the statistic's values, or build the test of its column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """The first rule whose conditions all hold rejects a row. A row that no rule covers is kept."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls,
        examples: Examples,
        bad: np.ndarray,
        max_conditions: int = 3,
        min_margin: int = 3,
    ) -> "DecisionList":
        """Cover the `bad` examples, which come in random order. A rule must be worth `min_margin` bad examples."""
        rules = []
        open_rows = np.ones(len(bad), bool)
        for_pruning = np.arange(len(bad)) % 3 == 2
        while True:
            grown = _grow_rule(examples, bad, open_rows & ~for_pruning, max_conditions)
            rule = _prune_rule(grown, examples, bad, open_rows & for_pruning)
            covered = _coverage_mask(rule, examples, open_rows)
            if not rule or _margin(covered, bad) < min_margin:
                return cls(tuple(rules))
            rules.append(rule)
            open_rows = open_rows & ~covered

    def first_match(self) -> Column:
        """One CASE expression that gives the first matching rule as SQL text, or null. A null meets no condition."""
        case = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            applies = reduce(
                and_, (condition.holds(col(condition.statistic)) for condition in rule)
            )
            case = case.when(applies, " AND ".join(map(str, rule)))
        return case


def _coverage_mask(
    rule: Sequence[Condition], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    return reduce(
        and_,
        (condition.holds(examples[condition.statistic]) for condition in rule),
        rows,
    )


def _grow_rule(
    examples: Examples, bad: np.ndarray, rows: np.ndarray, max_conditions: int
) -> Rule:
    rule = []
    while len(rule) < max_conditions and bad[rows].any() and not bad[rows].all():
        options = (
            _find_best_condition(name, above, values[rows], bad[rows])
            for name, values in examples.items()
            for above in (True, False)
        )
        gain, condition = max(options, key=lambda option: option[0])
        if gain <= 0:
            break
        rule.append(condition)
        rows = _coverage_mask([condition], examples, rows)
    return tuple(rule)


def _find_best_condition(
    name: str, above: bool, values: np.ndarray, bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Of all cuts between two values, the one with the greatest gain: bad rows covered times the bits saved on each."""
    distinct, groups = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return 0, None
    covered, hits = (
        np.cumsum(np.bincount(groups, weights))[:-1] for weights in (None, bad)
    )
    if above:
        covered = len(bad) - covered
        hits = bad.sum() - hits
    gains = hits * np.log2(
        _weighted_precision(np.maximum(hits, 1), covered)
        / _weighted_precision(bad.sum(), len(bad))
    )
    best = gains.argmax()
    return gains[best], Condition(
        name, above, _rounded_midpoint(distinct[best], distinct[best + 1])
    )


def _weighted_precision(hits: np.ndarray, covered: np.ndarray) -> np.ndarray:
    return hits / (hits + WRONG_REJECTION_COST * (covered - hits))


def _margin(covered: np.ndarray, bad: np.ndarray) -> int:
    return np.sum(covered & bad) - WRONG_REJECTION_COST * np.sum(covered & ~bad)


def _rounded_midpoint(low: float, high: float) -> float:
    """The midpoint, rounded to as few digits as keep it in the middle half."""
    roundings = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            number
            for number in roundings
            if abs(2 * number - low - high) < (high - low) / 2
        ),
        float(low),
    )


def _prune_rule(
    rule: Rule, examples: Examples, bad: np.ndarray, rows: np.ndarray
) -> Rule:
    """The shortest beginning with the best margin. That is the empty one if no other does any good."""
    margins = [
        0,
        *(
            _margin(_coverage_mask(rule[: last + 1], examples, rows), bad)
            for last in range(len(rule))
        ),
    ]
    return rule[: np.argmax(margins)]
