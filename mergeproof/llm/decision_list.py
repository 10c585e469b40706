"""Learn a short, ordered list of interpretable threshold rules by sequential covering.

Each rule is grown on two thirds of the examples, one condition at a time by information gain, and
pruned on the held-out third. The examples that it covers are then removed, and the next rule is
learned from the rest.

See Cohen, "Fast Effective Rule Induction" (1995).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from mergeproof.functions.names import column

Examples = Mapping[str, np.ndarray]

_PRUNING_SHARE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def test(self, values):
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its true (``right``) and false (``wrong``) positives."""

    conditions: tuple[Condition, ...]
    right: int = 0
    wrong: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicates = [
            condition.test(column(condition.feature)) for condition in rule.conditions
        ]
        case_expr = case_expr.when(reduce(and_, predicates), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, labels: np.ndarray, max_conditions: int = 3
) -> list[Rule]:
    """Learn rules that predict the positive ``labels``. The examples must be in random order.

    Learning stops at the first rule that fails on the pruning set, or covers too few examples to
    reduce the total description length.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while (remaining & labels).any() and (remaining & ~labels).any():
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[
                np.flatnonzero(remaining & class_mask)[
                    _PRUNING_SHARE - 1 :: _PRUNING_SHARE
                ]
            ] = True
        unpruned = _grow_rule(examples, labels, remaining & ~prune_mask, max_conditions)
        conditions = _prune_rule(examples, labels, prune_mask, unpruned)
        covered = remaining & _covers(examples, conditions)
        rule = Rule(
            conditions, int(labels[covered].sum()), int((~labels[covered]).sum())
        )
        if not conditions or not _reduces_description_length(
            rule, labels[remaining], len(examples)
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _covers(examples: Examples, conditions: Sequence[Condition]):
    return reduce(
        and_,
        [condition.test(examples[condition.feature]) for condition in conditions],
        True,
    )


def _grow_rule(
    examples: Examples, labels: np.ndarray, grow_mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and not labels[grow_mask].all():
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(
                feature, values[grow_mask], labels[grow_mask]
            )
        ]
        if not splits:
            break
        *_, condition = max(splits, key=lambda split: split[:2])
        conditions.append(condition)
        grow_mask = grow_mask & _covers(examples, [condition])
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    """Return ``(gain, margin, condition)`` for the best threshold in each direction.

    A threshold is the midpoint of two adjacent values. The margin, their standardized distance,
    breaks ties between features that separate the examples equally well.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    positives_below = np.cumsum(np.bincount(value_indices, weights=labels))[:-1]
    counts_below = np.cumsum(np.bincount(value_indices))[:-1]
    directions = {
        False: (positives_below, counts_below),
        True: (labels.sum() - positives_below, len(values) - counts_below),
    }
    splits = []
    for above, (true_positives, num_covered) in directions.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / labels.mean()
        )
        if gains.size and gains.max() > 0:
            low, high = unique_values[gains.argmax() :][:2]
            condition = Condition(feature, above, float(low + high) / 2)
            splits.append((gains.max(), (high - low) / values.std(), condition))
    return splits


def _prune_rule(
    examples: Examples,
    labels: np.ndarray,
    prune_mask: np.ndarray,
    conditions: list[Condition],
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``conditions`` with the best score on the pruning set.

    The result is empty if every prefix has more false positives than true positives.
    """
    best_prefix, best_score = (), -1
    for length in range(1, len(conditions) + 1):
        covered_labels = labels[prune_mask & _covers(examples, conditions[:length])]
        if (score := 2 * covered_labels.sum() - len(covered_labels)) > best_score:
            best_prefix = tuple(conditions[:length])
            best_score = score
    return best_prefix


def _reduces_description_length(
    rule: Rule, labels: np.ndarray, num_features: int
) -> bool:
    """Check whether a rule saves more bits in encoding the positives than its conditions cost."""
    bits_saved = (rule.right - rule.wrong) * -math.log2(labels.mean())
    return (
        bits_saved
        > len(rule.conditions) * math.log2(2 * num_features * len(labels)) / 2
    )
