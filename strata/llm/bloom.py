"""Bloom filters built and read by SQL functions.

A filter has two slots for each key, one in each half, and is kept as pages of Spark's bitmap
functions.  It has at most ``MAX_SLOTS`` (32 MB), so it can be sent to every executor; a fuller
filter lets more foreign keys through, but never loses one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS_PER_KEY = 32
MAX_SLOTS = 1 << 28
PAGE = 1 << 15  # slots in one bitmap


def half_size(keys: int) -> int:
    """Slots of each half: a power of two that fits the number of keys, within the bound."""
    return min(MAX_SLOTS, max(2 * PAGE, 1 << (keys * SLOTS_PER_KEY).bit_length())) // 2


def _slots(key: Column, half: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(n), key), F.lit(half)) + n * half for n in (0, 1)]


def filter_pages(keys: DataFrame, key: str, half: int, least: int = 1) -> DataFrame:
    """The filter as (page, bits): slots that at least ``least`` rows set."""
    slots = keys.select(F.explode(F.array(*_slots(F.col(key), half))).alias("slot"))
    if least > 1:
        slots = slots.groupBy("slot").count().where(F.col("count") >= least)
    return (slots.groupBy(F.floor(F.col("slot") / PAGE).alias("page"))
            .agg(F.bitmap_construct_agg(F.col("slot") % PAGE).alias("bits")))


def mark_found(rows: DataFrame, key: str, pages: DataFrame, half: int, name: str) -> DataFrame:
    """Add a column that is false only for keys that the filter does not hold."""
    found = []
    for n, slot in enumerate(_slots(F.col(key), half)):
        rows = rows.withColumn(f"slot_{n}", slot).join(
            F.broadcast(pages.select(F.col("page").alias(f"page_{n}"), F.col("bits").alias(f"bits_{n}"))),
            F.floor(F.col(f"slot_{n}") / PAGE) == F.col(f"page_{n}"), "left")
        at = (F.col(f"slot_{n}") % PAGE).cast("int")
        byte = F.conv(F.hex(F.substring(F.col(f"bits_{n}"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
        found.append(F.coalesce(F.getbit(byte.cast("long"), at % 8) == 1, F.lit(False)))
    marked = rows.withColumn(name, reduce(Column.__and__, found))
    return marked.drop(*[f"{part}_{n}" for part in ("slot", "page", "bits") for n in (0, 1)])
