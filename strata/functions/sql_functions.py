"""SQL functions for history arrays, registered in a session for use from SQL text.

They are SQL-bodied functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so they
run as native expressions with no Python worker, like their DataFrame
counterparts in :mod:`strata.functions.history`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_STEPS = ("filter(zip_with(slice(v, 1, greatest(size(v) - 1, 0)), slice(v, 2, greatest(size(v) - 1, 0)), "
          "(a, b) -> abs(b - a)), s -> s IS NOT NULL)")

SQL_FUNCTIONS = {
    "longest_streak_above": (
        "v ARRAY<DOUBLE>, cutoff DOUBLE", "BIGINT",
        "coalesce(aggregate(v, named_struct('run', 0L, 'best', 0L), (acc, x) -> named_struct("
        "'run', IF(coalesce(x > cutoff AND NOT isnan(x), false), acc.run + 1, 0L), "
        "'best', greatest(acc.best, IF(coalesce(x > cutoff AND NOT isnan(x), false), acc.run + 1, 0L))), "
        "acc -> acc.best), 0L)"),
    "max_adjacent_delta": (
        "v ARRAY<DOUBLE>", "DOUBLE",
        f"IF(size(v) > 0, rint(coalesce(array_max({_STEPS}), 0D) * 100D) / 100D, NULL)"),
    "mean_adjacent_delta": (
        "v ARRAY<DOUBLE>", "DOUBLE",
        f"IF(size(v) > 0, rint(try_divide(aggregate({_STEPS}, 0D, (acc, s) -> acc + s), "
        f"CAST(size(v) AS DOUBLE)) * 100D) / 100D, NULL)"),
    "scoring_class": (
        "pts DOUBLE", "STRING",
        "CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' "
        "ELSE 'bad' END"),
}


def register_history_functions(spark: SparkSession) -> list[str]:
    """Register the history functions as temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
