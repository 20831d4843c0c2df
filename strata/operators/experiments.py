"""Experiment assignment, conversion counting and daily readouts.

Units get a stable numeric visitor id from their address, and a bucket in
[0, 10000) from the MD5 of the experiment name and the visitor id.  Variants
own bucket ranges; a variant's display parameters fall back to defaults.  The
variant configuration is a handful of ranges, so it is compiled into a column
expression instead of being joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.ids import md5_prefix_id
from strata.functions.values import log_factorial


@dataclass(frozen=True)
class Variant:
    name: str
    low: int          # first bucket, inclusive
    high: int         # last bucket, inclusive
    params: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Experiment:
    name: str
    variants: Sequence[Variant]
    defaults: Mapping[str, str]
    buckets: int = 10000


def bucket_of(experiment: str, visitor_id: Column, buckets: int) -> Column:
    """Bucket of a unit: MD5 id of ``"<experiment>:<visitor_id>"`` modulo ``buckets``."""
    key = F.concat(F.lit(f"{experiment}:"), visitor_id.cast("string"))
    return F.pmod(md5_prefix_id(key), F.lit(buckets)).cast("int")


def assign_variants(units: DataFrame, unit: str, experiment: Experiment) -> DataFrame:
    """Add ``visitor_id``, ``bucket``, ``variant`` and one column per parameter."""
    visitor = md5_prefix_id(F.col(unit))
    with_bucket = units.select("*", visitor.alias("visitor_id")).withColumn(
        "bucket", bucket_of(experiment.name, F.col("visitor_id"), experiment.buckets))
    b = F.col("bucket")
    variant = None
    for v in experiment.variants:
        cond = b.between(v.low, v.high)
        variant = F.when(cond, F.lit(v.name)) if variant is None else variant.when(cond, F.lit(v.name))
    cols = [variant.alias("variant")]
    for param, default in experiment.defaults.items():
        value = None
        for v in experiment.variants:
            if param in v.params:
                cond = b.between(v.low, v.high)
                lit = F.lit(v.params[param])
                value = F.when(cond, lit) if value is None else value.when(cond, lit)
        cols.append((F.lit(default) if value is None else value.otherwise(F.lit(default))).alias(param))
    return with_bucket.select("*", *cols)


def variant_conversions(assignments: DataFrame, converted_units: DataFrame, unit: str) -> DataFrame:
    """Per variant: units, converting units and their ratio."""
    flags = converted_units.select(F.col(unit)).distinct().withColumn("__converted", F.lit(1))
    joined = assignments.join(flags, unit, "left")
    return joined.groupBy("variant").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("__converted").alias("converters"),
    ).withColumn("conversion_rate", (F.col("converters") / F.col("users")).cast("double"))


def always_valid_effect(n0: Column, c0: Column, n1: Column, c1: Column, alpha: float = 0.05,
                        tuning: float = 0.001) -> tuple[Column, Column, Column]:
    """The difference of two conversion rates (second less first), and an interval for it that may be read any time.

    A usual interval fails if one looks daily and stops once it leaves out 0.  This one, from a mixture of
    likelihood ratios, holds at all looks together with probability 1 - ``alpha`` for large groups; ``tuning`` is the
    variance of the effect at which it is narrowest.  Bounds are NULL unless both rates lie between 0 and 1.
    """
    p0, p1 = F.try_divide(c0, n0), F.try_divide(c1, n1)
    variance = F.when((p0 > 0) & (p0 < 1) & (p1 > 0) & (p1 < 1), p0 * (1 - p0) / n0 + p1 * (1 - p1) / n1)
    half = F.sqrt(variance * (variance + tuning) / tuning * (F.ln((variance + tuning) / variance) - 2 * log(alpha)))
    return p1 - p0, p1 - p0 - half, p1 - p0 + half


def is_uneven(n0: Column, n1: Column, odds: float = 1000.0) -> Column:
    """Whether the numbers speak ``odds`` to one against an even split, however often one has looked before."""
    return (n0 + n1) * log(2) + log_factorial(n0) + log_factorial(n1) - log_factorial(n0 + n1 + 1) > log(odds)


def daily_readout(assigned: DataFrame, day: str, converted: str, variants: Mapping[str, str]) -> DataFrame:
    """Per day from the first to the last entry: units and converters so far of two variants, and the effect.

    ``assigned`` has one row per unit with its ``variant``, the ``day`` it entered and whether it ``converted``;
    ``variants`` maps the two variants, the control first, to the names of their columns.
    """
    counts = assigned.groupBy(day).agg(
        *[F.count_if(F.col("variant") == v).alias(f"{name}_users") for v, name in variants.items()],
        *[F.count_if((F.col("variant") == v) & F.col(converted)).alias(f"{name}_converters") for v, name in variants.items()])
    days = counts.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias(day))
    so_far = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each day
    names = [c for c in counts.columns if c != day]
    totals = days.join(counts, day, "left").select(day, *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names])
    n0, n1, c0, c1 = map(F.col, names)
    effect, low, high = always_valid_effect(n0, c0, n1, c1)
    return totals.select(day, *names, effect.alias("effect"), low.alias("effect_low"), high.alias("effect_high"),
                         is_uneven(n0, n1).alias("uneven_assignment"))
