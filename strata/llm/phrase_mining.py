"""Collocations: phrases whose words stand together more often than apart.

The corpus is cut into shards of a few million words.  Each shard is kept as an FM-index over
word ids: the Burrows-Wheeler transform (the word before each suffix, in suffix order), in which
every phrase is an interval of rows.  Extending all intervals to the left by one word is one pass
over the transform; the interval around a new one is the phrase without its last word, and the one
it was extended from the phrase without its first.  So each shard lists its phrases with
their numbers of occurrences, and Spark adds these up across shards.

Pairs of words are counted first.  Longer phrases are listed only where all their pairs are
frequent in the whole corpus, which loses none: a phrase is never more frequent than its parts.
The frequent pairs themselves are listed once, with the count they already have, and not by each
shard that holds them.  So a word starts at most two listed phrases, one of three and one of four.
Words and pairs are known by hashes of 64 bits.

Languages are kept apart; a null language counts as ``und``, a null text as empty.  Repeated rows
count each time.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.word_arrays import mix, text_bytes, text_slices, word_hashes

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4  # words in a phrase; suffixes are sorted by as many
SHARD_WORDS = 2 << 20
LISTED_AT_ONCE = 1 << 18  # rows in one Arrow batch
RANK_PARTS = 64
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

INDEX = "shard long, transform binary, words array<struct<key: long, lang: string, word: string, n: long>>"
WORDS = pa.list_(pa.struct([("key", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))


class Slice(NamedTuple):
    """Words of some texts: a key for each (the same word of two languages has two), where pieces start, and
    key, language and letters of the distinct ones."""

    keys: np.ndarray
    starts_piece: np.ndarray
    distinct: np.ndarray
    langs: pa.Array
    words: pa.Array


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings between starts and ends."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = data[np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])]
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).cast(pa.string())


def _first_places(codes: np.ndarray, size: int) -> np.ndarray:
    places = np.empty(size, np.int64)
    places[codes[::-1]] = np.arange(len(codes))[::-1]
    return places


def _read(batch: pa.RecordBatch) -> Slice:
    data, offsets = text_bytes(batch["text"])
    data = _LOWER[data]
    words = word_hashes(data, offsets, separators=b" \t" + PIECE_ENDS)
    is_end = np.zeros(256, bool)
    is_end[list(PIECE_ENDS)] = True
    piece = np.searchsorted(np.flatnonzero(is_end[data]), words.starts)
    starts_piece = np.diff(piece, prepend=-1) > 0
    starts_piece[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    langs = batch["lang"].to_pylist()
    seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    seeds = np.array([seeds[lang] for lang in langs], np.uint64)
    sizes = np.diff(words.bounds)
    keys = mix(words.hashes ^ np.repeat(seeds, sizes))
    codes, distinct = pd.factorize(keys)
    first = _first_places(codes, len(distinct))
    owner = np.repeat(np.arange(len(langs)), sizes)[first]
    return Slice(keys, starts_piece, distinct, batch["lang"].take(pa.array(owner)),
                 _cut_out(data, words.starts[first], words.ends[first]))


def suffix_transform(ids: np.ndarray) -> np.ndarray:
    """The symbol before each suffix, with suffixes in the order of their first ``LONGEST`` symbols; 0 separates pieces."""
    ids = ids.astype(np.int64)
    pairs = ids * (ids.max(initial=0) + 1) + np.roll(ids, -1)
    order = np.argsort(pairs)
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.cumsum(np.diff(pairs[order], prepend=-1) > 0)
    order = np.argsort(ranks * (len(ids) + 1) + np.roll(ranks, -2))
    return ids[order - 1].astype(np.int32)


def _index_row(number: int, slices: list[Slice]) -> pa.RecordBatch:
    keys = np.concatenate([s.keys for s in slices])
    codes, distinct = pd.factorize(keys)
    breaks = np.flatnonzero(np.concatenate([s.starts_piece for s in slices]))
    ids = np.insert(codes + 1, breaks, 0)
    listed = pa.array(np.concatenate([s.distinct for s in slices]))
    first = pa.array(_first_places(pd.factorize(listed.to_numpy())[0], len(distinct)))
    langs, words = (pa.concat_arrays([getattr(s, name) for s in slices]).take(first) for name in ("langs", "words"))
    entries = pa.StructArray.from_arrays([distinct.view(np.int64), langs, words, np.bincount(codes)], fields=list(WORDS.value_type))
    return pa.record_batch([pa.array([number]), pa.array([suffix_transform(ids).tobytes()], pa.binary()),
                            pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), entries)],
                           names=["shard", "transform", "words"])


def _build(shard_words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for texts in text_slices(batch):
                held.append(_read(texts))
                size += len(held[-1].keys)
                if size >= shard_words:
                    yield _index_row(number, held)
                    number, held, size = number + 1, [], 0
        if size:
            yield _index_row(number, held)

    return build


class Intervals:
    """All phrases of a shard up to a length that grows with ``extend``, each an interval of the transform's rows."""

    def __init__(self, transform: np.ndarray):
        rows = np.sort(transform.astype(np.int64) << 32 | np.arange(len(transform)))
        self.first, self.next = rows >> 32, rows & 0xFFFFFFFF  # a row's first word, and the row behind that word
        self.labels = np.cumsum(np.diff(self.first, prepend=-1) > 0) - 1
        self.heads = np.flatnonzero(np.diff(self.labels, prepend=-1))
        self.allowed = self.first[self.heads] > 0

    def extend(self) -> None:
        """Put each possible word before each phrase; keep those whose two parts of one word less were allowed."""
        behind = self.labels[self.next]
        starts = (np.diff(self.first, prepend=-1) != 0) | (np.diff(behind, prepend=-1) != 0)
        heads = np.flatnonzero(starts)
        self.allowed = (self.first[heads] > 0) & self.allowed[self.labels[heads]] & self.allowed[behind[heads]]
        self.labels, self.heads = np.cumsum(starts) - 1, heads

    def sizes(self) -> np.ndarray:
        return np.diff(self.heads, append=len(self.labels))[self.allowed]

    def phrases(self, length: int) -> list[np.ndarray]:
        """The first, second, ... word of each allowed phrase, as places in the shard's word list."""
        row, words = self.heads[self.allowed], []
        for _ in range(length):
            words.append(self.first[row] - 1)
            row = self.next[row]
        return words


def _pair_keys(keys: np.ndarray, pair: list[np.ndarray]) -> np.ndarray:
    return mix(keys[pair[0]] * _SPREAD + keys[pair[1]]).view(np.int64)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Intervals, np.ndarray]]:
    for batch in batches:
        for n in range(len(batch)):
            row = {name: batch[name][n] for name in batch.schema.names}
            intervals = Intervals(np.frombuffer(row["transform"].as_buffer(), np.int32))
            yield row, intervals, row["keys"].values.to_numpy().view(np.uint64)


def _in_batches(columns: dict) -> Iterator[pa.RecordBatch]:
    table = pa.table(columns)
    yield from table.to_batches(max_chunksize=LISTED_AT_ONCE)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, intervals, keys in _shards(batches):
        intervals.extend()
        pairs = _pair_keys(keys, intervals.phrases(2))
        yield from _in_batches({"pair": pairs, "shard": np.full(len(pairs), row["shard"].as_py()),
                                "n": intervals.sizes().astype(np.int32)})


def _listed(keys: np.ndarray, phrases: list[np.ndarray], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    words = [keys[word].view(np.int64) for word in phrases] + [np.zeros(len(counts), np.int64)] * (LONGEST - len(phrases))
    yield from _in_batches({f"w{n}": word for n, word in enumerate(words)}
                           | {"length": np.full(len(counts), len(phrases), np.int32), "n": counts})


def _list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, intervals, keys in _shards(batches):
        intervals.extend()
        words = intervals.phrases(2)
        pairs = _pair_keys(keys, words)
        counted, totals = (column.to_numpy() for column in row["counted"].values.flatten())
        order = np.argsort(pairs)
        places = order[np.searchsorted(pairs, counted, sorter=order)]
        yield from _listed(keys, [word[places] for word in words], totals)
        intervals.allowed[intervals.allowed] = np.isin(pairs, row["frequent"].values.to_numpy())
        for length in range(3, LONGEST + 1):
            intervals.extend()
            yield from _listed(keys, intervals.phrases(length), intervals.sizes())


def index_shards(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The corpus in shards, each with its transform and its words."""
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    return stored(texts.mapInArrow(_build(shard_words), INDEX), "phrase-index", "zstd")


def list_phrases(index: DataFrame, least: int) -> DataFrame:
    """Phrases as (w0, w1, w2, w3, length, n): each pair found ``least`` times once, longer ones made of such pairs once for each shard."""
    shards = index.select("shard", "transform", F.col("words.key").alias("keys"))
    everywhere = Window.partitionBy("pair")
    pairs = (shards.mapInArrow(_count_pairs, "pair long, shard long, n int")
             .select("pair", "shard", F.sum("n").over(everywhere).alias("total"), F.min("shard").over(everywhere).alias("lister"))
             .where(F.col("total") >= least))
    frequent = pairs.groupBy("shard").agg(
        F.collect_list("pair").alias("frequent"),
        F.collect_list(F.when(F.col("shard") == F.col("lister"), F.struct("pair", "total"))).alias("counted"))
    return shards.join(frequent, "shard").mapInArrow(
        _list_phrases, "".join(f"w{n} long, " for n in range(LONGEST)) + "length int, n long")


def count_phrases(docs: DataFrame, least: int, lang_column: str = "lang", text_column: str = "text",
                  shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """All words as (key, lang, word, n), and all phrases of 2 to 4 words found ``least`` times as (words, n).

    ``words`` of a phrase are the keys of its words.
    """
    index = index_shards(docs, lang_column, text_column, shard_words)
    words = (index.select(F.inline("words")).groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))
    columns = [f"w{n}" for n in range(LONGEST)]
    phrases = list_phrases(index, least).groupBy(*columns, "length").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return (stored(words, "phrase-words"),
            stored(phrases.select(F.slice(F.array(*columns), F.lit(1), F.col("length")).alias("words"), "n"), "phrases"))


def _score(together: Column, apart: Column) -> Column:
    """floor(2000000 * together / apart), in decimals since the product may pass 64 bits."""
    return F.call_function("div", together.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), apart.cast("decimal(20,0)"))


def mine_phrases(docs: DataFrame, least: int = 30, contained_percent: int = 80, top: int = 2000,
                 lang_column: str = "lang", text_column: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words of the language;
    the score is 2,000,000 a / (l + r).  A phrase goes if a longer frequent one holds ``contained_percent`` of its
    occurrences.  Equal scores are ordered by ``a``, then by the phrase.
    """
    words, phrases = count_phrases(docs, least, lang_column, text_column, shard_words)
    known = phrases.select("words", "n", F.lit(None).cast("string").alias("lang")).unionByName(
        words.where(F.col("n") >= least).select(F.array("key").alias("words"), "n", "lang"))
    length = F.size("words")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, length - F.col("k")).alias("right"))
    cuts = (cuts.join(known.select(F.col("words").alias("left"), F.col("n").alias("l"), "lang"), "left")
            .join(known.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    weakest = F.min(F.struct(_score(F.col("a"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("words", "a").agg(weakest.alias("cut"), F.max("lang").alias("lang"))
    size = F.col("size")
    inner = (phrases.where(length > 2).select("n", "words", F.explode(F.sequence(F.lit(2), length - 1)).alias("size"))
             .select("n", "words", "size", F.explode(F.sequence(F.lit(1), length - size + 1)).alias("start"))
             .select("n", F.slice("words", F.col("start"), size).alias("words"))
             .groupBy("words").agg(F.max("n").alias("longer")))
    kept = (scored.join(inner, "words", "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("a") * contained_percent, F.lit(True)))
            .select("words", "lang", "a", "cut.*"))
    return _ranked(kept, words, top)


def _ranked(kept: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """Put phrases into letters and rank them; only those that can reach the top are spelt out."""
    best = [F.desc("score"), F.desc("a")]
    part = F.pmod(F.xxhash64("words"), F.lit(RANK_PARTS))
    for group in ([F.col("lang"), part], [F.col("lang")]):  # in parts first, so that no task sorts a whole language
        kept = kept.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("place") <= top)
    kept = stored(kept.drop("place"), "best-phrases")
    spelt = (kept.select("words", F.posexplode("words").alias("at", "key")).join(words.select("key", "word"), "key")
             .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
             .select("words", F.array_join("spelt.word", " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long")
    return (kept.join(spelt, "words").withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
