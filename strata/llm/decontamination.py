"""Benchmark decontamination with a suffix automaton over the words of all test items.

The automaton accepts every run of words of every item.  A document's words are read once;
the automaton tells after each word how many of the last words occur together in some item.
Where that length reaches the window, or a whole item that is shorter than the window, the
matched words are hit.  A document is contaminated if its hit words reach a share of its
words.

Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  Items are
put into automata of about ``BLOCK_WORDS`` words, so memory does not depend on the number of
items.  A single automaton goes over all documents.  If there are several, the documents are read
once to find those that share the hash of a window with an item, and each automaton goes over the
documents that share one with its own items.

Null texts have no words, items without words match nothing, and a document table or an item table
may be empty.  Documents with the same id, or none, are matched each by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bloom import PAGE, filter_pages, half_size, mark_found
from strata.llm.storage import stored, total_bytes
from strata.llm.word_arrays import Words, mix, text_bytes, text_slices, window_hashes, windows_within, word_hashes

BLOCK_WORDS = 100_000
BYTES_PER_WORD = 6
MATCHES = "id {}, n_words long, hits array<struct<start: long, end: long>>, items array<string>"
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_BETWEEN_WORDS = bytes(c for c in range(128) if not chr(c).isalnum())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences; a state stands for runs of words that end at the same places."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.ends: dict[int, set[str]] = {}  # states of whole items that are shorter than the window
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        for name, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while above > 0 and name not in self.items[above]:
                    self.items[above].add(name)
                    above = self.link[above]
            if 0 < len(words) < window:
                self.ends.setdefault(state, set()).add(name)
        # Whether a state or a shorter ending of it is a whole short item.
        self.short = [False] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = state in self.ends or self.short[self.link[state]]

    def _state(self, length: int, follows: dict[bytes, int], link: int) -> int:
        self.next.append(follows)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.next) - 1

    def _append(self, last: int, word: bytes) -> int:
        """The state of the sequence at ``last`` with one more word."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._divide(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._divide(last, word, known)
        return new

    def _divide(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter sequences of ``known``, which now end at more places, a state of their own."""
        part = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def matches(self, words: list[bytes]) -> tuple[list[dict[str, int]], list[str]]:
        """Maximal hit intervals of the words, and the names of the items with a window among them."""
        follow, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        hits: list[list[int]] = []
        names: set[str] = set()
        state = matched = 0
        for place, word in enumerate(words, 1):
            after = follow[state].get(word)
            if after is None:
                while after is None and state:
                    state = link[state]
                    after = follow[state].get(word)
                matched = length[state]
                if after is None:
                    continue
            state, matched = after, matched + 1
            if matched >= window or short[state]:
                covered = self._report(state, matched, names)
                if covered:
                    start = place - covered
                    while hits and hits[-1][1] >= start:
                        start = min(start, hits.pop()[0])
                    hits.append([start, place])
        return [{"start": start, "end": end} for start, end in hits], sorted(names)

    def _report(self, state: int, matched: int, names: set[str]) -> int:
        """Add the items whose window or whole text ends here; returns the number of words covered."""
        covered = 0
        if matched >= self.window:
            covered, wide = self.window, state
            while self.length[self.link[wide]] >= self.window:
                wide = self.link[wide]
            names |= self.items[wide]
        while state > 0 and self.short[state]:
            if state in self.ends and self.length[state] <= matched:
                names |= self.ends[state]
                covered = max(covered, self.length[state])
            state = self.link[state]
        return covered


def _scan(items: list[tuple[str, str]], window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
        for batch in batches:
            automaton = automaton or ItemAutomaton([(name, words_of(text)) for name, text in items], window)
            rows = []
            for text in batch["text"]:
                words = words_of(text.as_py())
                rows.append((len(words), *automaton.matches(words)))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, columns, kinds)],
                                             names=["id", "n_words", "hits", "items"])
    return scan


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of ``width`` words within a text: the number of the text, and a hash."""
    starts = np.flatnonzero(windows_within(words.bounds, len(words.hashes), width))
    hashes = window_hashes(words.hashes, width)[starts]
    return np.searchsorted(words.bounds, starts, "right") - 1, mix(hashes + np.uint64(width))


def _item_windows(window: int):
    """Hashes of the windows of each item; an item that is shorter is one window."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items in text_slices(batch):
                words = word_hashes(*text_bytes(items["text"]), fold_case=True, separators=_BETWEEN_WORDS)
                lengths, blocks = np.diff(words.bounds), items["block"].to_numpy()
                for width in range(1, window + 1):
                    owners, hashes = _windows(words, width)
                    whole = (lengths[owners] == width) | (width == window)
                    yield pa.record_batch([pa.array(blocks[owners[whole]]), pa.array(np.full(whole.sum(), width)),
                                           pa.array(hashes[whole].view(np.int64))], names=["block", "width", "hash"])
    return hashed


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A Bloom filter of the hashes as bytes, 32 MB at most: each sets one bit in each half, by its first and its last bits."""
    half = half_size(windows.count())
    slots = windows.select(F.explode(F.array(F.shiftrightunsigned("hash", 65 - half.bit_length()),
                                             F.col("hash").bitwiseAND(half - 1) + half)).alias("slot"))
    pages = slots.groupBy(F.floor(F.col("slot") / PAGE).alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % PAGE).alias("bits"))
    found = np.zeros((2 * half // PAGE, PAGE // 8), np.uint8)
    for row in pages.toLocalIterator():
        found[row.page] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _possible_windows(known: np.ndarray, widths: list[int]):
    """Number of words of each document, and those of its window hashes that the filter of the items' windows holds."""
    half = len(known) * 4

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch):
                words = word_hashes(*text_bytes(texts["text"]), fold_case=True, separators=_BETWEEN_WORDS)
                owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for width in widths:
                    owner, found = _windows(words, width)
                    for first_half in (True, False):
                        slots = found >> np.uint64(65 - half.bit_length()) if first_half else (found & np.uint64(half - 1)) + np.uint64(half)
                        held = known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1
                        owner, found = owner[held], found[held]
                    owners.append(owner)
                    hashes.append(found)
                owner = np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(len(texts) + 1))
                yield pa.record_batch([
                    texts["row"], pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(
                        pa.array(cuts, pa.int32()), pa.array(np.concatenate(hashes)[order].view(np.int64)))],
                    names=["row", "n_words", "hashes"])
    return look_up


def _matches_in_blocks(texts: DataFrame, tests: DataFrame, blocks: int, window: int) -> DataFrame:
    """Matches with several automata, each of which only reads documents that share a window with its items."""
    # Rows are numbered, since ids may repeat or be null, and stored, so that the numbers last.
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    tests = stored(tests.withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(blocks)).cast("long"))
                   .repartitionByRange("block").sortWithinPartitions("block"), "item-blocks")
    windows = stored(tests.select("block", "text").mapInArrow(
        _item_windows(window), "block long, width long, hash long").distinct(), "item-windows")
    widths = [row.width for row in windows.select("width").distinct().collect()]  # at most ``window``
    read = stored(texts.select("row", "text").mapInArrow(
        _possible_windows(_window_filter(windows), widths), "row long, n_words long, hashes array<long>"), "possible-windows")
    shared = stored(read.select("row", F.explode(F.array_distinct("hashes")).alias("hash"))
                    .join(windows.select("hash", "block"), "hash").select("row", "block").distinct(), "shared-windows")
    # Only texts that share a window are shuffled.
    half = half_size(shared.count())
    wanted = mark_found(texts, "row", stored(filter_pages(shared, "row", half), "row-slots"), half, "is_wanted")
    wanted = stored(wanted.where("is_wanted").select("row", "text").join(shared, "row")
                    .sortWithinPartitions("block"), "matching-texts")
    found = None
    for block in sorted(row.block for row in shared.select("block").distinct().collect()):
        rows = [(row.name or "", row.text) for row in tests.where(F.col("block") == block).collect()]  # about BLOCK_WORDS words
        part = wanted.where(F.col("block") == block).select(F.col("row").alias("id"), "text").mapInArrow(
            _scan(rows, window), MATCHES.format("long"))
        found = part if found is None else found.unionByName(part)
    documents = texts.select("row", "id").join(read.select("row", "n_words"), "row")
    if found is None:
        nothing = [F.array().cast(kind) for kind in ("array<struct<start: long, end: long>>", "array<string>")]
        return documents.select("id", "n_words", nothing[0].alias("hits"), nothing[1].alias("items"))
    found = stored(found.groupBy(F.col("id").alias("row")).agg(
        F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")), "block-matches")
    return documents.join(found, "row", "left").select(
        "id", "n_words", _merged(F.coalesce("hits", F.array().cast(found.schema["hits"].dataType))).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 13, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``hits`` (word intervals, end exclusive) and ``items`` that occur."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    tests = items.select(F.col(item_column).cast("string").alias("name"), F.col(item_text_column).alias("text"))
    blocks = total_bytes(items, item_text_column) // (BLOCK_WORDS * BYTES_PER_WORD) + 1
    if blocks > 1:
        found = _matches_in_blocks(texts, tests, blocks, window)
    else:
        rows = [(row.name or "", row.text) for row in tests.collect()]  # at most BLOCK_WORDS words
        found = texts.mapInArrow(_scan(rows, window), MATCHES.format(texts.schema["id"].dataType.simpleString()))
    return found.withColumnRenamed("id", id_column)


def _merged(spans):
    """Overlapping or touching intervals as one, in order."""
    def add(merged, span):
        last = F.element_at(merged, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joins = (F.size(merged) > 0) & (F.try_element_at(merged, F.lit(-1))["end"] >= span["start"])
        return F.when(joins, F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(grown))).otherwise(
            F.concat(merged, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def hit_words(hits):
    """Number of words in the intervals."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated(matches: DataFrame, percent: int = 5):
    """Whether hit words make up at least ``percent`` of a document's words."""
    n_hit = hit_words(matches["hits"])
    return (n_hit > 0) & (n_hit * 100 >= matches["n_words"] * percent)


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = 5, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    matches = benchmark_matches(docs, items, id_column=id_column, text_column=text_column)
    # Written first, so that Spark knows its size and sends a small list to the documents instead of shuffling them.
    bad = stored(matches.where(is_contaminated(matches, percent)).select(id_column), "contaminated")
    return docs.join(bad, id_column, "left_anti").select(docs.columns)


def _without_words(text: str | None, starts: list[int], ends: list[int]) -> str | None:
    if text is None:
        return None
    words = [word.span() for word in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return "".join(kept) + text[at:]


def cut_matches(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents, with the words that also stand in an item cut out of their texts."""
    matches = benchmark_matches(docs, items, id_column=id_column, text_column=text_column)
    # Written first, so that Spark knows its size and sends a small list to the documents instead of shuffling them.
    hits = stored(matches.where(F.size("hits") > 0).select(F.col(id_column).alias("key"), "hits"), "benchmark-hits")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    rows = rows.join(hits, F.col("doc")[id_column] == F.col("key"), "left")
    text = F.col("doc")[text_column]
    # Only texts with hits go to Python.
    cut = F.udf(_without_words, "string")(F.when(F.col("key").isNotNull(), text), F.col("hits.start"), F.col("hits.end"))
    return rows.select(*(F.coalesce(cut, text).alias(name) if name == text_column else F.col("doc")[name].alias(name)
                         for name in docs.columns))
