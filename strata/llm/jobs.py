"""Corpus jobs: each takes (spark, data_dir), reads whole tables and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chat_format import rotate_perspectives
from strata.llm.decontamination import benchmark_matches, hit_words, is_contaminated
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.html_text import extract_text
from strata.llm.license_scan import scan_licenses
from strata.llm.near_dedup import near_duplicates
from strata.llm.phrase_mining import mine_phrases
from strata.llm.quality import fit, score, text_features
from strata.llm.secret_scan import FORMS, scan_secrets, written
from strata.llm.sentencepiece_stream import encode_and_check
from strata.llm.substring_dedup import remove_repeated_passages
from strata.llm.token_files import read_token_files, write_token_files


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words go because 20 words in a row occurred earlier, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the first document of its group of near copies (85 % of five-word runs shared)."""
    return near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the ids is held out from training, labels and texts."""
    features = text_features(_table(spark, data_dir, "documents"))
    labels = _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    weights = fit(features.where(~held_out), labels.withColumnRenamed("doc_id", "id").where(~held_out), "id")
    return score(features, weights).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document's tokens as read back from them."""
    folder = write_token_files(_table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return encode_and_check(_table(spark, data_dir, "documents"), model)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that also stand in a benchmark item, and whether they make up 5 % of it."""
    matches = benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return matches.select(
        "doc_id", "n_words", hit_words(F.col("hits")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated(matches).alias("contaminated"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document: known forms, and random strings beside them."""
    found = scan_secrets(_table(spark, data_dir, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in FORMS]
    counts = [(F.size("known") - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(FORMS, counts)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("known")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("known", "random"))).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def chat_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together more often than apart."""
    return mine_phrases(_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and where it names them."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    starts, named = F.col("phrases.start"), F.array_distinct("phrases.label")
    written = lambda labels: F.array_join(F.array_sort(labels), ",")
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), written(named).alias("base_labels"),
        written(F.array_union(named, F.col("notices.label"))).alias("labels"), F.least(score, F.lit(1.0)).alias("score"))
