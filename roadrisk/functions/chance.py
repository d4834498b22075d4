"""Exact tests of whether two things meet more often than chance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_factorial(n: Column) -> Column:
    """ln n! for n >= 0: Stirling's series, shifted by eight steps to where it is exact to rounding."""
    x = n + F.lit(9.0)
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) \
        + 1 / (1260 * F.pow(x, F.lit(5))) - 1 / (1680 * F.pow(x, F.lit(7)))
    steps = n + 1.0
    for i in range(2, 9):
        steps = steps * (n + float(i))
    return series - F.log(steps)


def _tail(first: Column, steps: Column, ratio) -> Column:
    """1 + r(first) + r(first)·r(first + 1) + ...: a tail of the distribution as a multiple of its first term."""
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    # The ratios only fall, so after this many steps the terms are below the rounding of the sum.
    falling = ratio(first, F.lit(0.0))
    steps = F.least(steps, F.when(falling < 1, F.ceil(-40 / F.log(falling)))).cast("int")

    def add(state: Column, step: Column) -> Column:
        term = state["term"] * ratio(first, step.cast("double"))
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    return F.aggregate(F.sequence(F.lit(0), steps), start, add, lambda s: s["sum"])


def meeting_probability(total: Column, a: Column, b: Column, both: Column) -> Column:
    """One-sided Fisher exact test: the chance that ``a`` and ``b`` of ``total`` rows share ``both`` or more.

    All arguments are columns of whole numbers. The tail that does not hold the
    mean is summed outwards from its largest term, as far as terms count (ten
    standard deviations and 60 more). Below 1e-300 the result is 0.
    """
    total, a, b, both = (c.cast("double") for c in (total, a, b, both))
    neither = total - a - b
    mean = a * b / total
    deviation = F.sqrt(mean * (total - a) / total * (total - b) / F.greatest(total - 1, F.lit(1.0)))
    steps = F.ceil(deviation * 10) + 60
    above = both > mean
    first = F.when(above, both).otherwise(both - 1)
    log_first = (log_factorial(a) + log_factorial(total - a) + log_factorial(b) + log_factorial(total - b) - log_factorial(total)
                 - log_factorial(first) - log_factorial(a - first) - log_factorial(b - first) - log_factorial(neither + first))
    up = _tail(first, steps, lambda k, i: (a - k - i) * (b - k - i) / ((k + i + 1) * (neither + k + i + 1)))
    down = _tail(first, steps, lambda k, i: (k - i) * (neither + k - i) / ((a - k + i + 1) * (b - k + i + 1)))
    upper = F.least(F.exp(log_first) * up, F.lit(1.0))
    chance = F.when(both <= F.greatest(-neither, F.lit(0.0)), 1.0).when(above, upper).otherwise(
        F.greatest(1 - F.exp(log_first) * down, F.lit(0.0)))
    return F.when(chance < 1e-300, 0.0).otherwise(chance)
