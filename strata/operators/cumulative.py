"""Cumulative tables: one row per (entity, period) holding all history so far.

Two ways to build them:

* :func:`cumulate_step` advances the table by one period from the previous
  snapshot and that period's facts (a full outer join on the entity key).  Run
  it once per period, writing each snapshot as its own partition; the next step
  reads only that partition, which also cuts the lineage.
* :func:`history_spine` builds every snapshot at once: one shuffle gathers each
  entity's per-period facts into a sorted array (bounded by the number of
  periods, not by data volume), then a spine of periods is exploded and each
  snapshot is derived with array functions.  The output stays hash-partitioned
  by the entity key, so per-entity windows that follow need no new exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import integer_spine


def cumulate_step(previous: DataFrame, current: DataFrame, key: str, period_col: str, period: int,
                  history_col: str, new_items_col: str, class_col: str, new_class_col: str,
                  keep_first: Sequence[str] = (), keep_min: Sequence[str] = (),
                  since_col: str | None = None) -> DataFrame:
    """Advance a cumulative table by one period.

    ``previous`` is the snapshot of the period before (possibly empty);
    ``current`` has one row per entity active in ``period`` with ``new_items_col``
    (an array appended to the history, oldest first) and ``new_class_col``.
    Attributes in ``keep_first`` prefer the older snapshot's value; those in
    ``keep_min`` take the smaller of the two.  An active entity is reclassified;
    an inactive one keeps its history and class.
    """
    p = previous.alias("p")
    c = current.withColumn("__active", F.lit(True)).alias("c")
    joined = p.join(c, on=key, how="full")
    active = F.coalesce(F.col("c.__active"), F.lit(False))
    history_type = previous.schema[history_col].dataType.simpleString()
    empty = F.array().cast(history_type)
    cols = [F.col(key)]
    cols += [F.coalesce(F.col(f"p.{a}"), F.col(f"c.{a}")).alias(a) for a in keep_first]
    cols += [F.least(F.col(f"p.{a}"), F.col(f"c.{a}")).alias(a) for a in keep_min]
    cols.append(F.concat(F.coalesce(F.col(f"p.{history_col}"), empty),
                         F.coalesce(F.col(f"c.{new_items_col}"), empty)).alias(history_col))
    cols.append(F.when(active, F.col(f"c.{new_class_col}"))
                .otherwise(F.col(f"p.{class_col}")).alias(class_col))
    if since_col:
        cols.append(F.when(active, F.lit(0))
                    .otherwise(F.col(f"p.{since_col}") + 1).cast("int").alias(since_col))
    cols.append(active.alias("is_active"))
    cols.append(F.lit(period).cast("int").alias(period_col))
    return joined.select(*cols)


def history_spine(facts: DataFrame, key: str, period: str, last: int,
                  fields: Sequence[str], period_name: str = "snapshot") -> DataFrame:
    """Every (entity, snapshot period) from the entity's first period through ``last``.

    ``facts`` has at most one row per (key, period).  The result has columns
    ``key``, ``period_name`` and ``upto``: the entity's facts with period at or
    before the snapshot, oldest first, as structs of ``period`` and ``fields``.
    """
    gathered = facts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(period), *[F.col(f) for f in fields]))).alias("__h"),
        F.min(period).alias("__first"),
    )
    spine = gathered.select(
        key, "__h",
        F.explode(integer_spine(F.col("__first"), F.lit(last))).alias(period_name),
    )
    upto = F.filter(F.col("__h"), lambda e: e[period] <= F.col(period_name))
    return spine.select(key, period_name, upto.alias("upto"))


def latest_of(upto: Column | str) -> Column:
    """The newest element of an oldest-first history."""
    upto = F.col(upto) if isinstance(upto, str) else upto
    return F.try_element_at(upto, F.lit(-1))


def largest_non_null(upto: Column | str, field: str) -> Column:
    """Largest non-NULL value of one field across a history (NULL when none)."""
    upto = F.col(upto) if isinstance(upto, str) else upto
    return F.array_max(F.transform(upto, lambda e: e[field]))


def bounded_prepend(previous: DataFrame, current: DataFrame, key: str, history_col: str,
                    item_col: str, keep: int, period_col: str, period: int) -> DataFrame:
    """Prepend this period's item to a newest-first history and keep the newest ``keep``.

    A NULL history counts as empty; an entity without an item this period keeps
    its history unchanged (no placeholder is added).
    """
    p = previous.alias("p")
    c = current.alias("c")
    history_type = previous.schema[history_col].dataType.simpleString()
    empty = F.array().cast(history_type)
    joined = p.join(c, on=key, how="full")
    new = F.when(F.col(f"c.{item_col}").isNotNull(), F.array(F.col(f"c.{item_col}"))).otherwise(empty)
    merged = F.concat(new, F.coalesce(F.col(f"p.{history_col}"), empty))
    return joined.select(
        F.col(key),
        F.slice(merged, 1, keep).alias(history_col),
        F.lit(period).cast("int").alias(period_col),
    )
