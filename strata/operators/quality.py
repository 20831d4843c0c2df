"""Data checks.  A check returns its violations; an empty result passes.

Column checks other than not-null ignore NULL values.  Counting checks are
aggregates, so they run as partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def check_unique(df: DataFrame, columns: Sequence[str], count_name: str = "num_rows") -> DataFrame:
    """Key values occurring in more than one row, with their row count."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per (key, column name) where that column is NULL."""
    entries = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.col(key), F.explode(F.array_compact(entries)).alias("column_name")))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with the number of rows holding each."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL foreign keys of ``child`` without a parent, with the number of rows holding each."""
    keys = parent.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull())
    orphans = (child.where(F.col(column).isNotNull())
               .join(keys, F.col(column) == F.col("__parent"), "left_anti"))
    return orphans.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))


def outside_range(column: str, low, high) -> Column:
    """True for non-NULL values below ``low`` or above ``high`` (both bounds pass)."""
    c = F.col(column)
    return c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))


def check_between(df: DataFrame, column: str, low, high) -> DataFrame:
    return df.where(outside_range(column, low, high))


def check_parity(df: DataFrame, column: str, even: bool = True) -> DataFrame:
    """The even test reports values whose non-negative remainder mod 2 is 1; the odd test the rest."""
    remainder = F.pmod(F.col(column), F.lit(2))
    return df.where(remainder == (1 if even else 0))


def check_group_total(df: DataFrame, key: str, amount: str, total_name: str = "total_amount") -> DataFrame:
    """Groups whose summed ``amount`` is negative; zero passes."""
    return (df.groupBy(key).agg(F.sum(amount).alias(total_name))
            .where(F.col(total_name) < 0))


def check_freshness(df: DataFrame, source: str, loaded_at: str, as_of: dt.datetime,
                    warn_after: dt.timedelta, error_after: dt.timedelta) -> DataFrame:
    """Age of the newest row as one status row: pass, warn or error (error when empty)."""
    newest = df.agg(F.max(F.col(loaded_at).cast("timestamp")).alias("max_loaded_at"))
    as_of_col = F.lit(as_of.isoformat(sep=" ")).cast("timestamp")  # read in the session's time zone, not the driver's
    age_seconds = F.unix_seconds(as_of_col) - F.unix_seconds(F.col("max_loaded_at"))
    status = (F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
              .when(age_seconds > int(error_after.total_seconds()), F.lit("error"))
              .when(age_seconds > int(warn_after.total_seconds()), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return newest.select(F.lit(source).alias("source"), "max_loaded_at",
                         F.floor(age_seconds / 3600).cast("bigint").alias("age_hours"),
                         status.alias("status"))


def rule_report(df: DataFrame, rules: Mapping[str, Column], name: str = "rule",
                count_name: str = "failures") -> DataFrame:
    """One row per rule with the number of rows for which the rule's condition is true."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}")
                      for i, cond in enumerate(rules.values())])
    entries = F.array(*[F.struct(F.lit(n).alias(name), F.col(f"__r{i}").cast("bigint").alias(count_name))
                        for i, n in enumerate(rules)])
    return counts.select(F.inline(entries))


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once (NULL keys excluded)."""
    dup_keys = check_unique(df.where(F.col(key).isNotNull()), [key]).select(key)
    return df.join(dup_keys, key, "left_semi")


class ContractViolation(Exception):
    """A table broke its declared contract; ``failed`` names the broken rules."""

    def __init__(self, failed: list[str]):
        super().__init__("contract violated: " + ", ".join(failed))
        self.failed = failed


def contract_report(df: DataFrame, schema: StructType, not_null: Sequence[str] = (),
                    primary_key: str | None = None, positive: Sequence[str] = ()) -> DataFrame:
    """One row per contract rule with its violation count.

    ``schema`` fails (1) when names, order or types differ.  Not-null rules count
    NULLs; the primary key counts rows whose key occurs more than once; positive
    rules count values <= 0 (a NULL never breaks them).
    """
    drift = int([(f.name, f.dataType) for f in df.schema] != [(f.name, f.dataType) for f in schema])
    spark = df.sparkSession
    parts = [spark.range(1).select(F.lit("schema").alias("rule"),
                                   F.lit(drift).cast("bigint").alias("failures"))]
    row_rules: dict[str, Column] = {}
    for c in [f.name for f in schema]:
        if c in not_null:
            row_rules[f"{c}_not_null"] = F.col(c).isNull()
        if c in positive:
            row_rules[f"{c}_positive"] = F.col(c) <= 0
    parts.append(rule_report(df, row_rules))
    if primary_key:
        # rows whose key occurs more than once: an aggregate, no join back
        repeated = (check_unique(df.where(F.col(primary_key).isNotNull()), [primary_key], "__n")
                    .agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("failures")))
        parts.append(repeated.select(F.lit(f"{primary_key}_primary_key").alias("rule"), "failures"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: number of rows, NULLs and distinct values, and the smallest and largest value as text.

    Values are compared in their own type.  Distinct values are counted in two steps, by value and then by
    column, so no task sees a whole column.
    """
    def rows(*fields) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), *fields_of(c)) for fields_of in fields for c in df.columns]))

    measured = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        f(c).alias(f"__{name}_{c}") for c in df.columns for name, f in (("n", F.count), ("min", F.min), ("max", F.max))])
    summary = measured.select(rows(lambda c: [
        F.col("__rows").alias("num_rows"), (F.col("__rows") - F.col(f"__n_{c}")).alias("num_nulls"),
        F.col(f"__min_{c}").cast("string").alias("min_value"), F.col(f"__max_{c}").cast("string").alias("max_value")]))
    values = df.select(rows(lambda c: [F.col(c).cast("string").alias("value")])).where("value is not null")
    distinct = values.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("num_distinct"))
    return summary.join(distinct, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "num_rows", "num_nulls",
        F.coalesce("num_distinct", F.lit(0)).cast("long").alias("num_distinct"), "min_value", "max_value")
