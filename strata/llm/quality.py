"""Text quality from positive and unlabelled documents.

Trusted good documents are compared with the corpus as it is, in which good and bad are
mixed.  A logistic model minimises the non-negative unbiased risk: with the share of good
documents (the class prior) ``p``, the loss of calling a document bad is the loss over the
corpus less ``p`` times the loss over the trusted ones, and never counted below zero.

A text is described by how often one class of characters follows another (lower case, upper
case, digits, each common mark, ...), and by how often words repeat.  All documents take part
in training: every task improves the model on its own documents, and the models are averaged
after each round.  Only the trusted documents, of which at most ``MAX_TRUSTED`` are used, go to
every task.

The class prior is the share of good documents among the labelled ones.  A null or empty text
has no character pairs and gets the model's score for that.  Without any labels all documents
score 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.word_arrays import text_bytes, text_slices, word_hashes

MAX_TRUSTED = 20_000
ROUNDS, STEPS, BATCH = 6, 60, 512
RATE, SHRINK = 0.05, 1e-4
MARKS = b".,;:!?'\"()-_/\\|*#$%&@<>=+[]{}~^`"

# Class 0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line end, 6 beyond ASCII, then one for each mark.
CLASS_OF = np.zeros(256, np.int64)
CLASS_OF[97:123], CLASS_OF[65:91], CLASS_OF[48:58] = 1, 2, 3
CLASS_OF[[32, 9]], CLASS_OF[[10, 13]], CLASS_OF[128:] = 4, 5, 6
CLASS_OF[list(MARKS)] = np.arange(7, 7 + len(MARKS))
CLASSES = 7 + len(MARKS)
WIDTH = CLASSES + 5 * 5 + 3  # shares of the classes, pairs among the first groups, repetition, length, constant


def describe(texts: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` numbers from 0 to 1 for each text."""
    data, offsets = text_bytes(texts)
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    kind = CLASS_OF[data]
    share = np.bincount(owner * CLASSES + kind, minlength=n * CLASSES).reshape(n, CLASSES) / size[:, None]
    group = np.array([4, 0, 1, 2, 3, 3, 0, *[4] * len(MARKS)])[kind]  # letters, capitals, digits, spaces, marks
    inside = owner[1:] == owner[:-1]
    pair = np.bincount((owner[1:] * 25 + group[:-1] * 5 + group[1:])[inside], minlength=n * 25).reshape(n, 25) / size[:, None]
    words = word_hashes(data, offsets)
    counts = np.diff(words.bounds)
    word_owner = np.repeat(np.arange(n), counts)
    same = (words.hashes[1:] == words.hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    repeated = np.bincount(word_owner[1:][same], minlength=n) / np.maximum(counts, 1)
    length = np.minimum(np.log1p(counts) / 10, 1)
    return np.hstack([np.sqrt(share), np.sqrt(pair), np.sqrt(repeated)[:, None], length[:, None], np.ones((n, 1))])


def _probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


def risk_gradient(weights: np.ndarray, trusted: np.ndarray, corpus: np.ndarray, prior: float) -> np.ndarray:
    """Gradient of the non-negative unbiased risk under logistic loss."""
    good, mixed = _probability(trusted, weights), _probability(corpus, weights)
    # Loss of calling a document bad, over the bad part of the corpus; below zero the model fits noise.
    bad_risk = -np.log1p(-mixed + 1e-12).mean() + prior * np.log1p(-good + 1e-12).mean()
    as_bad = (mixed @ corpus) / len(corpus) - prior * (good @ trusted) / len(trusted)
    as_good = prior * ((good - 1) @ trusted) / len(trusted)
    return (as_good + as_bad if bad_risk >= 0 else -as_bad) + SHRINK * weights


def _improve(weights: np.ndarray, trusted: np.ndarray, prior: float, turn: int):
    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = weights.copy(), 0
        mean, spread, step = np.zeros(WIDTH), np.zeros(WIDTH), 0
        random = np.random.default_rng(turn)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float16).reshape(-1, WIDTH).astype(float)
            seen += len(rows)
            for _ in range(STEPS if len(rows) else 0):
                corpus = rows[random.integers(0, len(rows), BATCH)]
                slope = risk_gradient(own, trusted[random.integers(0, len(trusted), BATCH)], corpus, prior)
                step += 1
                mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
                rate = RATE / (1 + turn)
                own -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        yield pa.RecordBatch.from_arrays([pa.array(range(WIDTH)), pa.array(own * seen), pa.array([seen] * WIDTH)],
                                         names=["place", "weight", "seen"])
    return improve


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            table = describe(rows["text"]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array([row.tobytes() for row in table], pa.binary())],
                                             names=["id", "features"])


def text_features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, features) of every document, written to the work area."""
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return stored(texts.mapInArrow(_features, f"id {kind}, features binary"), "text-features")


def fit(features: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> np.ndarray:
    """Weights of the model; labels other than 1 only count for the class prior."""
    known = labels.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good")).where("good is not null")
    prior = known.agg(F.avg(F.col("good").cast("double"))).first()[0]
    good = features.join(known.where("good").select("id").distinct(), "id")
    # The documents with the smallest hashes.  All but about MAX_TRUSTED are left out where they lie, so that
    # the rows that reach the driver do not grow with the number of partitions.
    share = min(1.0, 1.2 * MAX_TRUSTED / max(1, good.select("id").count()))
    highest = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    trusted = good.where(F.xxhash64("id") <= highest).orderBy(F.xxhash64("id")).limit(MAX_TRUSTED).select("features").collect()
    weights = np.zeros(WIDTH)
    if not trusted:
        return weights
    rows = np.frombuffer(b"".join(bytes(row.features) for row in trusted), np.float16).reshape(-1, WIDTH).astype(float)
    for turn in range(ROUNDS):
        models = features.select("features").mapInArrow(_improve(weights, rows, prior, turn),
                                                        "place long, weight double, seen long")
        means = models.groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight")).collect()
        for row in means:
            weights[row.place] = row.weight
    return weights


def score(features: DataFrame, weights: np.ndarray) -> DataFrame:
    """(id, score): the probability that a document is good."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float16).reshape(-1, WIDTH).astype(float)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(_probability(rows, weights))], names=["id", "score"])
    return features.mapInArrow(add, f"id {features.schema['id'].dataType.simpleString()}, score double")


def keep_good_texts(docs: DataFrame, labels: DataFrame, least: float = 0.3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The documents that score at least ``least``, unchanged."""
    weights = fit(text_features(docs, id_column, text_column), labels, id_column)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        slices = text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]))
        parts = [_probability(describe(rows["text"]), weights) for rows in slices]
        return pa.array(reduce(lambda a, b: np.concatenate([a, b]), parts, np.zeros(0)))

    return docs.where(scored(F.col(text_column)) >= least)
