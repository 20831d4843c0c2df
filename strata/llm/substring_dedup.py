"""Removal of word sequences that already occurred earlier in the corpus.

Every window of ``width`` consecutive words is hashed with a rolling Rabin-Karp hash and
counted over all documents.  Each window whose words also start earlier (in a document with
a smaller id, or earlier in the same document) is marked, and marked windows merge into
maximal intervals, which are removed.

Windows outnumber documents several hundred times, so they are never rows of their own:

1. documents are dealt to chunks of about ``chunk_bytes`` by a hash of their id;
2. a chunk sends each of its distinct window hashes once, packed into one array per hash
   bucket, so a passage that a third of all documents share arrives once per chunk;
3. a bucket finds the hashes that several chunks hold and answers with one bit per entry,
   set where an earlier document of another chunk has the window;
4. the chunk combines these bits with its own repeats and cuts the texts.

Chunks and buckets have a fixed size, whatever the corpus holds.  Hashes have 64 bits beside
the bucket number.  On executors with more memory, larger chunks and buckets save rows.

A null text has no words, a text shorter than the window loses nothing, rows with a null id
count as later than all others, and extra columns are left out of the result.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import total_bytes
from strata.llm.word_arrays import (mix, packed_steps, text_bytes, unpacked_steps, window_hashes,
                                   windows_within, word_hashes)

CHUNK_BYTES = 8 << 20
BUCKET_WINDOWS = 2_000_000
BYTES_PER_WORD = 6
LAST_ID = np.iinfo(np.int64).max


class ChunkWindows:
    """The windows of one chunk's documents, which are ordered by id."""

    def __init__(self, table: pa.Table, width: int, buckets: int):
        ids = table["id"].combine_chunks().fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        self.order = np.argsort(ids, kind="stable")
        self.texts = table["text"].take(pa.array(self.order))
        words = word_hashes(*text_bytes(self.texts))
        self.bounds, n_words = words.bounds, len(words.hashes)
        hashes = window_hashes(words.hashes, width)
        self.starts = np.flatnonzero(windows_within(self.bounds, n_words, width))
        distinct, first, self.entry_of = np.unique(hashes[self.starts], return_index=True, return_inverse=True)
        self.is_first = np.zeros(len(self.starts), bool)
        self.is_first[first] = True
        bucket = (mix(distinct + np.uint64(buckets)) % np.uint64(buckets)).astype(np.int64)
        # Entries by bucket, within it by document: ids then differ by small steps, which compress well.
        self.sent = np.lexsort((first, bucket))
        self.hashes = distinct[self.sent]
        document = np.searchsorted(self.bounds, self.starts[first[self.sent]], "right") - 1
        self.ids = ids[self.order][document]
        self.cuts = np.searchsorted(bucket[self.sent], np.arange(buckets + 1))


def _send_windows(width: int, buckets: int):
    schema = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary())])

    def send(table: pa.Table) -> pa.Table:
        windows = ChunkWindows(table, width, buckets)
        parts = [(b, windows.hashes[i:j], windows.ids[i:j])
                 for b, (i, j) in enumerate(zip(windows.cuts[:-1], windows.cuts[1:])) if j > i]
        chunk = table["chunk"][0].as_py()
        return pa.table([[chunk] * len(parts), [b for b, _, _ in parts], [h.tobytes() for _, h, _ in parts],
                         [packed_steps(d) for _, _, d in parts]], schema=schema)

    return send, "chunk long, bucket long, hashes binary, ids binary"


def _find_earlier(table: pa.Table) -> pa.Table:
    """For every chunk's entries of one bucket: bits, set where another chunk has the hash at a smaller id."""
    hashes = [np.frombuffer(h.as_buffer(), np.uint64) for h in table["hashes"]]
    ids = np.concatenate([unpacked_steps(d.as_buffer()) for d in table["ids"]])
    joined = np.concatenate(hashes)
    order = np.argsort(joined)
    ordered = joined[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(heads, append=len(order)))
    earlier = np.empty(len(order), bool)
    earlier[order] = ids[order] > smallest
    cuts = np.cumsum([0, *map(len, hashes)])
    bits = [np.packbits(earlier[i:j]).tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "earlier": pa.array(bits, pa.binary())})


def _cut_texts(width: int, buckets: int, id_type: pa.DataType):
    schema = pa.schema([("id", id_type), ("n_words", pa.int64()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("kept_text", pa.string())])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        windows = ChunkWindows(table, width, buckets)
        earlier = np.zeros(len(windows.hashes), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["earlier"].to_pylist()):
            i, j = windows.cuts[bucket], windows.cuts[bucket + 1]
            earlier[windows.sent[i:j]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=j - i)
        repeated = windows.starts[earlier[windows.entry_of] | ~windows.is_first]
        # +1 where a marked window starts, -1 behind its end: words with a positive running sum are covered.
        edges = np.zeros(windows.bounds[-1] + 1, np.int32)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + width, -1)
        covered = np.cumsum(edges[:-1]) > 0
        texts, removed = [], []
        for text, i, j in zip(windows.texts, windows.bounds[:-1], windows.bounds[1:]):
            words = (text.as_py() or "").encode().split()
            gone = covered[i:j]
            turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist() if gone.any() else []
            removed.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
            texts.append(b" ".join(compress(words, (~gone).tolist()) if turns else words).decode())
        return pa.table([table["id"].take(pa.array(windows.order)), np.diff(windows.bounds), removed, texts],
                        schema=schema)

    return cut


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 20,
                             chunk_bytes: int = CHUNK_BYTES, bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """One row per document: id, ``n_words``, ``removed`` word intervals (end exclusive) and ``kept_text``.

    ``id_column`` holds integers.  Kept words are joined by single spaces.
    """
    size = total_bytes(docs, text_column)
    chunks = size // chunk_bytes + 1
    buckets = size // BYTES_PER_WORD // bucket_windows + 1
    dealt = docs.select(F.pmod(F.xxhash64(id_column), F.lit(chunks)).alias("chunk"),
                        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    send, sent_schema = _send_windows(width, buckets)
    windows = dealt.groupBy("chunk").applyInArrow(send, sent_schema)
    answers = windows.groupBy("bucket").applyInArrow(_find_earlier, "chunk long, bucket long, earlier binary")
    cut = _cut_texts(width, buckets, pa.int64())
    result = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, "id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string")
    return result.withColumnRenamed("id", id_column)
