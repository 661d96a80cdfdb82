"""Bin aggregation rules as column expressions.

A rule reduces the non-null readings of one bin.  The rules are built from
``min``, ``max`` and ``avg`` so that every bin needs one hash aggregate with
partial (map-side) aggregation, whichever rule applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.study import MEAN, MIN, THRESHOLD_EXTREME, BinRule


def threshold_extreme(mean: Column, low: Column, high: Column, threshold: float) -> Column:
    """Maximum when every reading is at or above ``threshold``, else minimum."""
    return F.when(low >= F.lit(threshold), high).otherwise(low)


def rule_value(rule: BinRule, mean: Column, low: Column, high: Column) -> Column:
    """The value of ``rule`` given a bin's mean, minimum and maximum."""
    rule.validate("bin rule")
    if rule.aggregate == MEAN:
        return mean
    if rule.aggregate == MIN:
        return low
    if rule.aggregate == THRESHOLD_EXTREME:
        return threshold_extreme(mean, low, high, rule.threshold)
    raise ValueError(f"unknown aggregate {rule.aggregate!r}")


def policy_value(
    policy: dict[int, dict[str, BinRule]],
    label: Column,
    signal: Column | str,
    mean: Column,
    low: Column,
    high: Column,
) -> Column:
    """Rule chosen by arm and signal; an arm or signal without a rule fails.

    ``signal`` is either a column holding the signal name (long tables) or a
    fixed name (one column of a wide table).
    """
    expr = None
    for lab, rules in policy.items():
        for name, rule in rules.items():
            cond = label == F.lit(lab)
            if isinstance(signal, Column):
                cond = cond & (signal == F.lit(name))
            elif signal != name:
                continue
            value = rule_value(rule, mean, low, high)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    failure = F.raise_error(
        F.concat(
            F.lit("no bin rule for arm "),
            label.cast("string"),
            F.lit(" and signal "),
            (signal if isinstance(signal, Column) else F.lit(signal)).cast("string"),
        )
    ).cast("double")
    if expr is None:
        return failure
    return expr.otherwise(failure)
