"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 32
MAX_CONDITIONS = 4
# Minimum positives a rule must cover to avoid fitting noise, both as a count and as a fraction of all examples.
MIN_SUPPORT, MIN_SUPPORT_SHARE = 2, 0.001


@dataclass(frozen=True)
class Condition:
    """The predicate `statistic > threshold` if `above` is true, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: pd.DataFrame | Mapping[str, Column]) -> pd.Series | Column:
        """Evaluate the predicate on a pandas DataFrame, or build the equivalent Spark expression."""
        return (operator.gt if self.above else operator.le)(
            values[self.statistic], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _rule_matches(
    rule: Rule, values: pd.DataFrame | Mapping[str, Column]
) -> pd.Series | Column:
    return reduce(operator.and_, (condition.holds(values) for condition in rule))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(
            _rule_matches(rule, statistics), " and ".join(map(str, rule))
        )
    return case_expr


def _best_condition(examples: pd.DataFrame) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest margin."""
    n_total = len(examples)
    n_positive = examples["positive"].sum()
    best, best_score = None, (1e-9, 0.0)
    for statistic in examples.columns.drop("positive"):
        values, inverse, counts = np.unique(
            examples[statistic], return_inverse=True, return_counts=True
        )
        if len(values) < 2:
            continue
        n_below = counts.cumsum()[:-1]
        n_positive_below = np.bincount(inverse, examples["positive"]).cumsum()[:-1]
        coverage = {
            False: (n_below, n_positive_below),
            True: (n_total - n_below, n_positive - n_positive_below),
        }
        for above, (n_covered, true_positives) in coverage.items():
            gains = true_positives * np.log(
                np.maximum(true_positives, 1) / n_covered * n_total / n_positive
            )
            split = gains.argmax()
            score = (
                gains[split],
                (values[split + 1] - values[split]) / (values[-1] - values[0]),
            )
            if score > best_score:
                best = Condition(
                    statistic, above, float(values[split : split + 2].mean())
                )
                best_score = score
    return best


def _grow_rule(examples: pd.DataFrame) -> Rule:
    """Add conditions until the rule covers only positive examples or there is no further gain."""
    rule = ()
    while (
        len(rule) < MAX_CONDITIONS
        and examples["positive"].any()
        and (condition := _best_condition(examples))
    ):
        rule += (condition,)
        examples = examples[condition.holds(examples)]
    return rule


def _prune_rule(rule: Rule, examples: pd.DataFrame) -> Rule:
    """Return the shortest prefix of the rule with the fewest errors on the holdout examples."""

    def count_errors(prefix: Rule) -> int:
        return int((_rule_matches(prefix, examples) != examples["positive"]).sum())

    return min((rule[:length] for length in range(1, len(rule) + 1)), key=count_errors)


def learn_rules(examples: pd.DataFrame) -> list[Rule]:
    """Learn rules that predict the `positive` column from all other columns.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third. The split is
    stratified, round-robin in input order. Learning stops at the first rule with insufficient support or precision.
    """
    rules = []
    min_support = max(MIN_SUPPORT, MIN_SUPPORT_SHARE * len(examples))
    while len(rules) < MAX_RULES:
        is_holdout = examples.groupby("positive").cumcount() % 3 == 2
        unpruned_rule = _grow_rule(examples[~is_holdout])
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples[is_holdout])
        is_covered = _rule_matches(rule, examples)
        covered_labels = examples["positive"][is_covered]
        holdout_labels = examples["positive"][is_covered & is_holdout]
        if (
            covered_labels.sum() < min_support
            or covered_labels.mean() <= 0.5
            or holdout_labels.mean() < 0.5
        ):
            break
        rules.append(rule)
        examples = examples[~is_covered]
    return rules
