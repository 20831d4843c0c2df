"""Spelling variants: words that differ by one letter, each led to the commonest form near it.

Each word's neighbourhood is generated: the word without one letter, and with one letter replaced by
a later one of the alphabet (the other halves are the same pairs seen from the other side).
The edits are looked up in Bloom filters of the vocabulary, one for each word length, in which all
bits of a word lie in one 64-bit block.  Only edits that a filter holds are shuffled and
joined with the vocabulary, which removes its false positives.

A broadcast holds at most ``FILTER_BYTES``.  The filters of a larger vocabulary are sent one after
another, and that of a length which is too large by itself in slices of the hash range, so the
share of false positives does not depend on the corpus.

Words are runs of Latin letters (a-z, and U+00C0 to U+00FF), with A-Z in lower case.  A null text has
no words; repeated rows count each time; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.word_arrays import mix

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
WORD = re.compile(f"[{LETTERS}]+")
WORDS_HELD = 500_000  # distinct words counted in a task before they are passed on
FILTER_BYTES = 16 << 20
BITS_PER_WORD = 24
LONGEST_OWN = 64  # longer words share the filter of this length
LETTERS_AT_ONCE = 1 << 14
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class Part(NamedTuple):
    """The filter of one word length, or one of ``slices`` parts of it."""

    length: int
    number: int
    slices: int
    blocks: int


def _count(least_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield listed(counts)
                    counts = Counter()
        yield listed(counts)

    def listed(counts: Counter) -> pa.RecordBatch:
        words = [word for word in counts if len(word) >= least_length]
        return pa.record_batch([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])

    return count


def count_words(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""
    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(_count(least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Letters:
    """All letters of some words behind one another, with what it takes to hash a word after an edit."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.codes)) - starts[self.word]
        powers = np.full(self.lengths.max(initial=0) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers)[self.place]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[self.codes] * self.power)])
        self.start, self.end = self.sums[starts], self.sums[starts + self.lengths]

    def hashes(self) -> np.ndarray:
        return mix(self.end - self.start)

    def without(self) -> np.ndarray:
        """Hash of each letter's word without that letter."""
        before = self.sums[:-1] - self.start[self.word]
        return mix(before + (self.end[self.word] - self.sums[1:]) * _BACK)

    def replaced(self, some: slice, letters: np.ndarray) -> np.ndarray:
        """Hash of some letters' words with that letter replaced, one column for each of ``letters``."""
        change = _CODES[letters][None, :] - _CODES[self.codes[some]][:, None]
        total = (self.end - self.start)[self.word[some]]
        return mix(total[:, None] + change * self.power[some][:, None])


class Filters:
    """Where the filters of a broadcast start, by word length."""

    def __init__(self, parts: list[Part]):
        self.blocks, self.start = np.zeros(LONGEST_OWN + 1, np.uint64), np.zeros(LONGEST_OWN + 1, np.uint64)
        self.slices, self.number = np.ones(LONGEST_OWN + 1, np.uint64), np.zeros(LONGEST_OWN + 1, np.uint64)
        self.size = 0
        for part in parts:
            self.blocks[part.length], self.start[part.length] = part.blocks, self.size
            self.slices[part.length], self.number[part.length] = part.slices, part.number
            self.size += part.blocks

    def slots(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block and bits of each hash, and whether this broadcast is the one to ask."""
        lengths = np.minimum(lengths, LONGEST_OWN)
        block = self.start[lengths] + ((hashes >> np.uint64(32)) * self.blocks[lengths] >> np.uint64(32))
        bits = np.zeros(hashes.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        here = self.blocks[lengths] > 0
        if self.slices.max() > 1:
            here = here & ((hashes >> np.uint64(24) & np.uint64(255)) % self.slices[lengths] == self.number[lengths])
        return block.astype(np.int64), bits, here


def plan_filters(lengths: dict[int, int], filter_bytes: int = FILTER_BYTES) -> list[list[Part]]:
    """Deal the filters, sized by the number of words of each length, to broadcasts of bounded size."""
    most, broadcasts, room = filter_bytes // 8, [], 0
    for length, words in sorted(lengths.items()):
        blocks = words * BITS_PER_WORD // 64 + 1
        slices = min(256, -(-blocks // most))
        for number in range(slices):
            part = Part(length, number, slices, -(-blocks // slices))
            if part.blocks > room or number:
                broadcasts.append([])
                room = most
            broadcasts[-1].append(part)
            room -= part.blocks
    return broadcasts


def _words_of(batch: pa.RecordBatch) -> tuple[list[str], Letters]:
    words = batch["word"].to_pylist()
    return words, Letters(words)


def _fill(parts: list[Part]):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = Filters(parts)
        for batch in batches:
            _, letters = _words_of(batch)
            block, bits, here = filters.slots(letters.hashes(), letters.lengths)
            yield pa.record_batch([pa.array(block[here]), pa.array(bits[here].view(np.int64))], names=["block", "bits"])

    return fill


def _probe(parts: list[Part], sent):
    later = np.frombuffer(LETTERS.encode("latin-1"), np.uint8)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = Filters(parts)
        for batch in batches:
            words, letters = _words_of(batch)
            sources, edits = [], []

            def held(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
                block, bits, here = filters.slots(hashes, lengths)
                return here & (sent.value[np.where(here, block, 0)] & bits == bits)

            # Leaving out any of several equal letters in a row gives the same word: only the last counts.
            last = np.append((np.diff(letters.codes) != 0) | (np.diff(letters.word) != 0), True)[:len(letters.codes)]
            for at in np.flatnonzero(held(letters.without(), letters.lengths[letters.word] - 1) & last).tolist():
                word, place = words[letters.word[at]], letters.place[at]
                sources.append(letters.word[at])
                edits.append(word[:place] + word[place + 1:])
            for first in range(0, len(letters.codes), LETTERS_AT_ONCE):
                some = slice(first, first + LETTERS_AT_ONCE)
                hits = held(letters.replaced(some, later), letters.lengths[letters.word[some]][:, None])
                hits &= later[None, :] > letters.codes[some][:, None]
                for at, letter in zip(*(found.tolist() for found in np.nonzero(hits))):
                    word, place = words[letters.word[first + at]], letters.place[first + at]
                    sources.append(letters.word[first + at])
                    edits.append(word[:place] + LETTERS[letter] + word[place + 1:])
            taken = pa.array(sources, pa.int64())
            yield pa.record_batch([batch["word"].take(taken), batch["n"].take(taken), pa.array(edits, pa.string())],
                                  names=["word", "n", "other"])

    return probe


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Each two words of (word, n) that differ by one letter, once: (word, n, other, other_n)."""
    spark = vocabulary.sparkSession
    length = F.least(F.length("word"), F.lit(LONGEST_OWN))
    lengths = {row.length: row["count"] for row in vocabulary.groupBy(length.alias("length")).count().collect()}  # 64 at most
    found = []
    for parts in plan_filters(lengths, filter_bytes):
        own = [part.length for part in parts]
        filled = vocabulary.where(length.isin(own)).mapInArrow(_fill(parts), "block long, bits long")
        blocks = filled.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most filter_bytes / 8 rows
        bits = np.zeros(Filters(parts).size, np.uint64)
        bits[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
        sent = spark.sparkContext.broadcast(bits)
        asking = vocabulary.where(length.isin(own) | F.least(F.length("word") - 1, F.lit(LONGEST_OWN)).isin(own))
        found.append(asking.mapInArrow(_probe(parts, sent), "word string, n long, other string"))
    if not found:
        return vocabulary.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return reduce(DataFrame.unionAll, found).join(
        vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for all of (word, form): where following forms ends.  Each step doubles the distance covered."""
    roots, moved = stored(forms.select("word", F.col("form").alias("root")), "roots"), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
    return roots.select("word", "root")


def group_spellings(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3,
                    times: int = 2, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``form`` is the commonest of the ``n_near`` words that differ by one letter (the first in code-point order of
    several), if it occurs at least ``times`` as often as the word itself; ``root`` is where following forms ends.
    ``times`` must be above 1, which keeps forms from going round in circles.
    """
    vocabulary = stored(count_words(docs, text_column, least_length, least_count), "vocabulary")
    pairs = near_words(vocabulary, filter_bytes)
    both = pairs.select(F.inline(F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))))
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    commonest = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("rank"), "other")))
    near = both.unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("other").alias("n_near"), commonest.alias("near"))
    leads = -F.col("near.rank") >= F.col("n") * times
    near = stored(near.select("word", F.when(leads, F.col("near.other")).alias("form"), "n", "n_near",
                              F.when(leads, -F.col("near.rank")).alias("form_n")), "near-words")
    return near.join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
