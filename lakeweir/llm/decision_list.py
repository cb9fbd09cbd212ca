"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

The method follows Cohen, "Fast Effective Rule Induction" (ICML 1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray]

_PRUNING_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules for flagging rows, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(statistics), str(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(map(str, self.rules))


def learn_decision_list(
    statistics: Statistics,
    labels: np.ndarray,
    *,
    precision: float = 0.7,
    support: int = 2,
    margin: float = 0.0,
) -> DecisionList:
    """Learn rules that cover the positive examples, where ``labels`` is true.

    Each rule is grown on two thirds of the examples not covered by earlier rules, and pruned on the
    remaining third. Training stops at the first rule that covers fewer than ``support`` positive
    examples or whose precision is below ``precision``.

    During growing and pruning, an example counts as misclassified by a threshold unless it clears
    it by ``margin`` standard deviations of the negative examples. This favours rules with a wide
    margin over rules with higher coverage whose thresholds lie close to negative examples.
    """
    if labels.all():
        return DecisionList()
    examples = _Examples(statistics, labels, margin)
    rules = []
    remaining = np.arange(len(labels))
    while labels[remaining].any():
        by_class = remaining[np.argsort(~labels[remaining], kind="stable")]
        prune_mask = np.arange(len(remaining)) % _PRUNING_FOLDS == _PRUNING_FOLDS - 1
        if not (conditions := examples.grow(by_class[~prune_mask])):
            break
        rule = examples.prune(conditions, by_class[prune_mask])
        covered = rule.holds(statistics)[remaining]
        if labels[remaining[covered]].sum() < max(support, precision * covered.sum()):
            break
        rules.append(rule)
        remaining = remaining[~covered]
    return DecisionList(tuple(rules))


class _Examples:
    """Training statistics, shifted by the margin toward misclassification for each direction."""

    def __init__(self, statistics: Statistics, labels: np.ndarray, margin: float):
        self.marked = labels
        self.moved = {
            above: {
                name: values
                + np.where(labels == above, -margin, margin) * values[~labels].std()
                for name, values in statistics.items()
            }
            for above in (True, False)
        }

    def grow(self, indices: np.ndarray) -> list[Condition]:
        """Greedily add the highest-gain condition until only positive examples are covered."""
        conditions: list[Condition] = []
        while not self.marked[indices].all():
            candidates = [
                _find_best_threshold(name, above, values[indices], self.marked[indices])
                for above, statistics in self.moved.items()
                for name, values in statistics.items()
                if np.ptp(values[indices]) > 0
            ]
            gain, _, best = max(
                candidates, key=lambda split: split[:2], default=(0, 0, None)
            )
            if gain <= 0 or len(covered := self._covered(best, indices)) == len(
                indices
            ):
                break
            conditions.append(best)
            indices = covered
        return conditions

    def prune(self, conditions: list[Condition], indices: np.ndarray) -> Rule:
        """Return the shortest prefix of the rule with the highest accuracy on the pruning set."""
        scores = []
        for condition in conditions:
            indices = self._covered(condition, indices)
            scores.append(2 * self.marked[indices].sum() - len(indices))
        return Rule(tuple(conditions[: np.argmax(scores) + 1]))

    def _covered(self, condition: Condition, indices: np.ndarray) -> np.ndarray:
        return indices[condition.holds(self.moved[condition.above])[indices]]


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the information gain, relative gap width and condition of the highest-gain split."""
    levels, level_indices = np.unique(values, return_inverse=True)
    n_covered = np.cumsum(np.bincount(level_indices))[:-1]
    n_positive = np.cumsum(np.bincount(level_indices, labels))[:-1]
    if above:
        n_covered = len(labels) - n_covered
        n_positive = labels.sum() - n_positive
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())
    best = gains.argmax()
    low, high = levels[best : best + 2]
    return (
        gains[best],
        (high - low) / np.ptp(levels),
        Condition(name, above, float(low + high) / 2),
    )
