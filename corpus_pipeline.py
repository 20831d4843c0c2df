"""Preparation of a document table for training a language model, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with all columns
of ``documents``; the last one returns token ids.  ``run`` writes each stage's result to the
shared work area and reads it again, so a later stage neither recomputes an earlier one nor
depends on the executors that ran it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontamination import drop_contaminated
from strata.llm.exact_dedup import drop_exact_duplicates
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.quality import keep_good_texts
from strata.llm.sentencepiece_stream import encode_and_check
from strata.llm.storage import stored


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs."""
    return drop_near_duplicates(docs, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than 5 % stands in benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each remaining document."""
    return encode_and_check(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [
    ("quality", keep_quality),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_text", drop_benchmark_text),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
