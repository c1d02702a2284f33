"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Based on Cohen, *Fast Effective Rule Induction* (1995): grow a conjunction on two thirds of the
examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition as a NumPy boolean mask or a Spark expression."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the rule as a NumPy boolean mask or a Spark expression."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def build_first_match_expr(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.001,
) -> list[Rule]:
    """Learn rules that predict the positive ``labels``. The sample must be in random order.

    Learning stops at the first rule with precision below ``min_precision``, overall or on the
    pruning set, or with fewer true positives than ``max(2, min_support * len(labels))``.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    prune_mask = np.arange(len(labels)) % 3 == 2
    while conditions := _grow_rule(features, labels, uncovered & ~prune_mask):
        rule = _prune_rule(conditions, features, labels, uncovered & prune_mask)
        covered = uncovered & rule.holds(features)
        label_subsets = labels[covered], labels[covered & prune_mask]
        if any(subset.sum() < min_precision * len(subset) for subset in label_subsets):
            break
        if labels[covered].sum() < max(2, min_support * len(labels)):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only positives remain or there is no gain."""
    conditions = []
    while labels[mask].any() and not labels[mask].all():
        splits = (
            _find_best_split(name, above, values[mask], labels[mask])
            for name, values in features.items()
            for above in (True, False)
        )
        (gain, _), condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return tuple(conditions)


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition]:
    """Return ``((gain, relative margin), condition)`` for the split with the highest FOIL gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(
        values[1:] != values[:-1],
        true_positives * np.log2(precision / labels.mean()),
        0,
    )
    best_idx = gains.argmax()
    margin = abs(values[best_idx + 1] - values[best_idx]) / (values.std() or 1)
    return (gains[best_idx], margin), Condition(
        feature, above, float(values[best_idx : best_idx + 2].mean())
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Features,
    labels: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix that maximises true minus false positives within ``mask``."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[mask & rule.holds(features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(conditions[: end + 1]) for end in range(len(conditions))), key=score_rule
    )
