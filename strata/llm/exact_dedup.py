"""Exact de-duplication of texts with a two-pass Bloom filter.

The first pass sets two slots of a Bloom filter per text hash and keeps the slots that were
set more than once.  The second pass looks every hash up: a text whose slots were not both
shared is unique and passes straight through, and only the others are shuffled and grouped.
Everything is built from SQL functions.

The filter has a bounded size and is sent to every executor.  A fuller filter lets more unique
rows into the shuffle; the result is the same.

Texts are equal when they are identical after every run of white space became one space.
A null text counts as empty.  Of equal texts the row with the smallest id stays, null ids
last.  Ids are expected to be unique.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.bloom import filter_pages, half_size, mark_found
from strata.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_sha256(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _mark_possible_repeats(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Both passes: add ``maybe_repeated``, false only where no other row has the same text."""
    half = half_size(hashes.count())
    shared = stored(filter_pages(hashes, "text_sha256", half, least=2), "shared-slots")
    return mark_found(rows, "text_sha256", shared, half, "maybe_repeated")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id`` (the id that stays), ``group_size``, ``kept``, ``text_sha256``."""
    hashed = stored(docs.select(F.col(id_column), normalised_sha256(F.col(text_column)).alias("text_sha256")),
                    "text-hashes")
    marked = _mark_possible_repeats(hashed, hashed)
    single = marked.where(~F.col("maybe_repeated")).select(
        id_column, F.col(id_column).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    possible = marked.where("maybe_repeated")
    # Written first: a join of two plain shuffles lets Spark split the partition of a very common text.
    groups = stored(possible.groupBy("text_sha256").agg(F.min(id_column).alias("keep_id"),
                                                        F.count("*").alias("group_size")), "text-groups")
    shared = possible.join(groups, "text_sha256").select(id_column, "keep_id", "group_size", "text_sha256")
    return single.unionByName(shared).select(
        id_column, "keep_id", "group_size", F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without later copies, all columns unchanged.

    Unique rows are never shuffled.  Copies are reduced to one row per task before the
    shuffle, so a text that makes up a third of the rows costs no more than any other.
    """
    packed = docs.select(F.struct("*").alias("row"), normalised_sha256(F.col(text_column)).alias("text_sha256"))
    hashes = stored(packed.select("text_sha256"), "text-hashes")
    marked = _mark_possible_repeats(packed, hashes)
    identity = F.col(f"row.{id_column}")
    first = (marked.where("maybe_repeated").groupBy("text_sha256")
             .agg(F.min_by("row", F.struct(identity.isNull(), identity)).alias("row")))
    return marked.where(~F.col("maybe_repeated")).select("row.*").unionByName(first.select("row.*"))
