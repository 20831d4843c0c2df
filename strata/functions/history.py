"""Expressions over history arrays and measures.

All of these are native Spark expressions (``aggregate``, ``zip_with``,
``filter``), so rows never cross into a Python worker.  ``v`` is an array of
doubles in stored order; the functions neither sort it nor look for gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(value: Column | str, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """First cut whose threshold ``value`` strictly exceeds wins; otherwise (NULL too) ``default``."""
    value = _col(value)
    expr = None
    for threshold, label in cuts:
        cond = value > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Scoring classes of a season's points and of a year's mean film rating.
SCORING_CUTS = [(20, "star"), (15, "good"), (10, "average")]
RATING_CUTS = [(8, "star"), (7, "good"), (6, "average")]


def scoring_class(points: Column | str) -> Column:
    return classify(points, SCORING_CUTS, "bad")


def quality_class(mean_rating: Column | str) -> Column:
    return classify(mean_rating, RATING_CUTS, "bad")


def longest_streak_above(v: Column | str, cutoff: float) -> Column:
    """Longest run of consecutive elements strictly above ``cutoff``; NULL or NaN ends a run; 0 when empty."""
    v = _col(v)
    start = F.struct(F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("best"))

    def step(acc, x):
        above = F.coalesce((x > F.lit(cutoff)) & ~F.isnan(x), F.lit(False))
        run = F.when(above, acc["run"] + 1).otherwise(F.lit(0).cast("long"))
        return F.struct(run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    return F.coalesce(F.aggregate(v, start, step, lambda acc: acc["best"]), F.lit(0).cast("long"))


def adjacent_steps(v: Column | str) -> Column:
    """Absolute differences of neighbouring elements, skipping pairs with a NULL."""
    v = _col(v)
    n = F.size(v)
    tail_len = F.greatest(n - 1, F.lit(0))
    left = F.slice(v, 1, tail_len)
    right = F.slice(v, 2, tail_len)
    steps = F.zip_with(left, right, lambda a, b: F.abs(b - a))
    return F.filter(steps, lambda s: s.isNotNull())


def round2_half_even(x: Column) -> Column:
    """Round to two decimals the way ``round(x, 2)`` does on a binary double (halves to even)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def max_adjacent_delta(v: Column | str, rounded: bool = True) -> Column:
    """Largest step; 0 when there is no step; NULL for an empty or NULL array."""
    v = _col(v)
    steps = adjacent_steps(v)
    value = F.coalesce(F.array_max(steps), F.lit(0.0))
    value = round2_half_even(value) if rounded else value
    return F.when(F.size(v) > 0, value)


def mean_adjacent_delta(v: Column | str, rounded: bool = True) -> Column:
    """Sum of steps divided by the number of elements n (not n - 1); NULL when empty."""
    v = _col(v)
    total = F.aggregate(adjacent_steps(v), F.lit(0.0), lambda acc, s: acc + s)
    value = F.try_divide(total, F.size(v).cast("double"))
    value = round2_half_even(value) if rounded else value
    return F.when(F.size(v) > 0, value)


def last_over_first_ratio(v: Column | str, zero_to: float = 1.0) -> Column:
    """Last element over first element of an oldest-first array; a zero first value becomes ``zero_to``."""
    v = _col(v)
    first = F.try_element_at(v, F.lit(1)).cast("double")
    last = F.try_element_at(v, F.lit(-1)).cast("double")
    denominator = F.when(first == 0, F.lit(zero_to)).otherwise(first)
    return F.try_divide(last, denominator)
