"""Relational building blocks shared by the jobs.

Keeping one row per key is done with an *aggregate* (``max`` of a struct whose
leading fields are the ordering), not with ``row_number`` over a window.  The
aggregate is computed partially on the map side before the shuffle, so a key
that holds a third of all rows is reduced to one row per task before it moves,
while a window would sort the whole group inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_field(spec: str | tuple[str, str]) -> list[Column]:
    """Struct fields implementing one ordering term.

    ``"c"`` ranks NULL lowest; ``("c", "nulls_last")`` ranks NULL after every value
    when taking the smallest row; ``("c", "desc")`` reverses a numeric column.
    """
    if isinstance(spec, str):
        return [F.col(spec).isNotNull(), F.col(spec)]
    name, how = spec
    if how == "nulls_last":
        return [F.col(name).isNull(), F.col(name)]
    if how == "desc":
        return [F.col(name).isNotNull(), -F.col(name)]
    raise ValueError(f"unknown ordering {how!r}")


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | tuple[str, str]],
                     largest: bool = True) -> DataFrame:
    """One row per ``keys``: the largest (or smallest) row by ``order``.

    Rows still tied on ``order`` are compared on all remaining columns, so the
    choice is deterministic; when tied rows are exact copies any choice is the same.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    fields = []
    for i, spec in enumerate(order):
        for j, col in enumerate(_order_field(spec)):
            fields.append(col.alias(f"__o{i}_{j}"))
    fields += [F.col(c).alias(c) for c in rest]
    pick = F.max if largest else F.min
    kept = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("__row"))
    return kept.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], updated_at: str) -> DataFrame:
    """Current state of each key: its row with the latest ``updated_at``."""
    return keep_one_per_key(df, keys, [updated_at], largest=True)


def anti_join(current: DataFrame, previous: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is absent from ``previous``."""
    return current.join(previous.select(*on), list(on), "left_anti")


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def integer_spine(first: Column, last: Column) -> Column:
    """Every integer from ``first`` to ``last`` inclusive; empty when ``first > last``."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def interval_join(points: DataFrame, at: str, spans: DataFrame, start: str, end: str, width: int,
                  on: Sequence[str] = ()) -> DataFrame:
    """Each point with every span that holds it (``start`` <= ``at`` <= ``end``), for spans of any length.

    Points and spans are numbers.  Time is cut into buckets of ``width``; a span is listed in each bucket it
    touches and a point in one, so the join runs on equal buckets (and the columns ``on``) instead of
    comparing all pairs.  Choose a width near the usual length of a span.  Other column names must differ.
    """
    bucket = lambda value: F.floor(value / F.lit(width))
    listed = spans.where(F.col(start) <= F.col(end)).withColumn(
        "__bucket", F.explode(F.sequence(bucket(F.col(start)), bucket(F.col(end)))))
    placed = points.withColumn("__bucket", bucket(F.col(at)))
    return placed.join(listed, [*on, "__bucket"]).where(F.col(at).between(F.col(start), F.col(end))).drop("__bucket")
