"""Type-2 slowly changing dimensions.

Period form: one row per run of equal tracked values, with inclusive start and
end periods (and optionally the period the table is current as of).
Timestamp form: one row per version, ``valid_from`` inclusive and ``valid_to``
exclusive, NULL ``valid_to`` meaning current.

Tracked values are compared null-safely, so two NULLs are equal and a NULL next
to a value is a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2_backfill(states: DataFrame, key: str, period: str, tracked: Sequence[str],
                  start_name: str, end_name: str) -> DataFrame:
    """Collapse per-period states into runs of equal ``tracked`` values.

    ``states`` has one row per (key, period).  A value that returns after a
    change starts a new run.  The windows are partitioned by ``key`` only, so
    input already hash-partitioned by ``key`` is not shuffled again, and the
    final aggregate reuses that partitioning as well.
    """
    tracked = list(tracked)
    w = Window.partitionBy(key).orderBy(period)
    value = F.struct(*[F.col(c) for c in tracked])
    changed = ~F.coalesce(F.lag(value).over(w).eqNullSafe(value), F.lit(False))
    flagged = states.select(key, period, *tracked, changed.cast("int").alias("__changed"))
    numbered = flagged.withColumn(
        "__run", F.sum("__changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(key, "__run").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in tracked],
        F.min(period).alias(start_name),
        F.max(period).alias(end_name),
    ).drop("__run")


def scd2_increment(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str],
                   start_col: str, end_col: str, asof_col: str, period: int,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Advance a period SCD2 table by one period.

    * closed rows (ending before the previous period) are kept;
    * an open row whose tracked values are unchanged is extended to ``period``;
    * on a change the open row is kept as it was and ``[period, period]`` opens;
    * a new key opens ``[period, period]``;
    * a key missing from the snapshot keeps its open row unchanged.

    Every row is stamped with ``period`` in ``asof_col``.  ``carry`` columns are
    taken from the snapshot when the key is present there.
    """
    tracked = list(tracked)
    carry = list(carry)
    payload = [*carry, *tracked]
    closed = history.where(F.col(end_col) < F.lit(period - 1))
    open_rows = history.where(F.col(end_col) >= F.lit(period - 1))
    o = open_rows.alias("o")
    s = snapshot.select(key, *payload).withColumn("__seen", F.lit(True)).alias("s")
    j = o.join(s, on=key, how="full")

    same = F.struct(*[F.col(f"o.{c}") for c in tracked]).eqNullSafe(
        F.struct(*[F.col(f"s.{c}") for c in tracked]))
    in_open = F.col(f"o.{start_col}").isNotNull()
    in_snap = F.coalesce(F.col("s.__seen"), F.lit(False))

    def row(src: str, start, end):
        fields = [F.col(f"{src}.{c}").alias(c) for c in payload]
        return F.struct(*fields, start.cast("int").alias(start_col), end.cast("int").alias(end_col))

    old_kept = row("o", F.col(f"o.{start_col}"), F.col(f"o.{end_col}"))
    extended = row("o", F.col(f"o.{start_col}"), F.lit(period))
    # carried columns of an extended row follow the snapshot
    if carry:
        extended = F.struct(*[F.col(f"s.{c}").alias(c) for c in carry],
                            *[F.col(f"o.{c}").alias(c) for c in tracked],
                            F.col(f"o.{start_col}").cast("int").alias(start_col),
                            F.lit(period).cast("int").alias(end_col))
    opened = row("s", F.lit(period), F.lit(period))
    rows = (F.when(in_open & in_snap & same, F.array(extended))
            .when(in_open & in_snap, F.array(old_kept, opened))
            .when(in_snap, F.array(opened))
            .otherwise(F.array(old_kept)))
    advanced = j.select(F.col(key), F.inline(rows))
    out_cols = [key, *payload, start_col, end_col]
    return (closed.select(*out_cols).unionByName(advanced.select(*out_cols))
            .withColumn(asof_col, F.lit(period).cast("int")))


def snapshot_merge(history: DataFrame | None, load: DataFrame, key: str, updated_at: str,
                   valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Merge one load of a mutable source into a timestamp SCD2 snapshot.

    A row whose ``updated_at`` is strictly newer than the key's current version
    opens a new version and closes the previous one; rows that are not newer
    (repeats, reloads of an earlier load) are ignored, and keys absent from the
    load keep their open version.  A load may hold several versions of a key;
    they are applied in ``updated_at`` order.

    Only the current versions of keys present in the load are re-dated; every
    other row of the history passes through unchanged.  The history is split
    by semi- and anti-joins on the load's keys, so a small load against a large
    history shuffles the load, not the history.
    """
    cols = load.columns
    versions = load.dropDuplicates([key, updated_at])
    w = Window.partitionBy(key).orderBy(updated_at)

    def redate(rows: DataFrame) -> DataFrame:
        return rows.select(*cols, F.col(updated_at).alias(valid_from),
                           F.lead(updated_at).over(w).alias(valid_to))

    if history is None:
        return redate(versions)
    load_keys = versions.select(key).distinct()
    closed = history.where(F.col(valid_to).isNotNull())
    current = history.where(F.col(valid_to).isNull())
    touched = current.join(load_keys, key, "left_semi")
    untouched = current.join(load_keys, key, "left_anti")
    newest = touched.select(key, F.col(valid_from).alias("__open_from"))
    fresh = (versions.join(newest, on=key, how="left")
             .where(F.col("__open_from").isNull() | (F.col(updated_at) > F.col("__open_from")))
             .select(*cols))
    redated = redate(touched.select(*cols).unionByName(fresh))
    out_cols = redated.columns
    return closed.select(*out_cols).unionByName(untouched.select(*out_cols)).unionByName(redated)
