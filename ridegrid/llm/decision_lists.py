"""Learn a decision list (an ordered list of threshold rules) by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers and pruned on the
remaining third, following Cohen's "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]

_NUM_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that matches rows satisfying all of them."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` expression returning the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(examples: Examples, labels: np.ndarray) -> list[Rule]:
    """Learn rules for the positive class until no fold yields one that reduces description length.

    The examples should be shuffled. The result is deterministic for a given order.
    """
    rules: list[Rule] = []
    while labels.any() and (rule := _learn_next_rule(examples, labels)):
        rules.append(rule)
        examples, labels = _select_examples(examples, labels, ~rule.covers(examples))
    return rules


def _select_examples(
    examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> tuple[Examples, np.ndarray]:
    return {name: values[mask] for name, values in examples.items()}, labels[mask]


def _learn_next_rule(examples: Examples, labels: np.ndarray) -> Rule | None:
    folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        conditions = _grow_rule(*_select_examples(examples, labels, folds != fold))
        if not conditions:
            continue
        rule, score = _prune_rule(
            conditions, *_select_examples(examples, labels, folds == fold)
        )
        if score > 0 and _reduces_description_length(rule, examples, labels):
            return rule
    return None


def _grow_rule(examples: Examples, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or none has gain."""
    conditions = []
    while labels.any() and not labels.all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_thresholds(feature, values, labels)
        ]
        if not candidates:
            break
        conditions.append(max(candidates, key=lambda candidate: candidate[0])[1])
        examples, labels = _select_examples(
            examples, labels, conditions[-1].holds(examples)
        )
    return conditions


def _find_best_thresholds(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best condition in each direction, scored by FOIL gain and then by split margin."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    total_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, labels))[:-1]
    counts_by_direction = {
        False: (positives_below, total_below),
        True: (labels.sum() - positives_below, len(values) - total_below),
    }
    candidates = []
    for above, (true_positives, num_covered) in counts_by_direction.items():
        gain = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / labels.mean()
        )
        best_index = gain.argmax()
        low, high = unique_values[best_index : best_index + 2]
        if gain[best_index] > 1e-9:
            threshold = min((low + high) / 2, np.nextafter(high, low))
            score = (round(gain[best_index], 9), (high - low) / values.std())
            candidates.append((score, Condition(feature, above, float(threshold))))
    return candidates


def _prune_rule(
    conditions: list[Condition], examples: Examples, labels: np.ndarray
) -> tuple[Rule, int]:
    """Return the shortest rule prefix that maximises true minus false positives, and that score."""
    rules = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    scores = [
        int(np.where(labels, 1, -1)[rule.covers(examples)].sum()) for rule in rules
    ]
    return rules[scores.index(max(scores))], max(scores)


def _reduces_description_length(
    rule: Rule, examples: Examples, labels: np.ndarray
) -> bool:
    """Check that precision exceeds 50% and the rule saves more bits than it costs to encode."""
    covered = rule.covers(examples)
    bits_saved = (
        _entropy_bits(labels)
        - _entropy_bits(labels[covered])
        - _entropy_bits(labels[~covered])
    )
    # Adjacent thresholds are largely redundant, so halve the encoding cost of a condition.
    condition_bits = math.log2(2 * len(examples) * len(labels)) / 2
    return labels[covered].mean() > 0.5 and bits_saved > condition_bits * len(
        rule.conditions
    )


def _entropy_bits(labels: np.ndarray) -> float:
    counts = (labels.sum(), (~labels).sum())
    return sum(count * math.log2(len(labels) / count) for count in counts if count)
