"""Token ids of a corpus as compact binary files in document order.

Every text is encoded with a ``tokenizers`` vocabulary and ends with id 0.  Ids are replaced
by their rank among all ids of the corpus, most frequent first, so that most need one byte.
Ranks are written in as few whole bytes as they need.  A separate stream of control bytes
holds the lengths, two bits each, so a reader finds every value with one table lookup per
control byte and no branches.

A folder of token files has two Parquet tables: ``ranks`` (rank, id) and ``blocks``, whose
files follow one another in ascending document order.  A block holds some documents: their
ids and token counts, the number of tokens before them in the file, the control bytes and the value bytes.

A null text counts as empty and is just the end id.  Document ids are integers; null ids
come first.  An empty table gives files without documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.storage import stored
from strata.llm.word_arrays import text_slices
from strata.llm.word_memo import WordMemo
from strata.session import new_run_folder

END_ID = 0
BLOCK_TOKENS = 1 << 20
_LENGTHS = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3  # by control byte: the four values' bytes, less one


class ByteLevelEncoder:
    """Encodes texts word by word and remembers the words, since a tokenizer takes far longer than a lookup.

    Byte-level vocabularies never join what stands before a single space with what follows,
    so the ids of a text are those of its words, each with the space before it.  Tokens added to
    a vocabulary, such as an end mark, may take spaces in, so a text with one is encoded as a whole.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.words = WordMemo(self._encode_words, self._encode_text, first_differs=True)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if not self.added:
            return self.words.encode(texts)
        whole = pc.fill_null(pc.match_substring_regex(texts, self.added), False)
        ids = self.words.encode(pc.if_else(whole, pa.scalar("", texts.type), texts))
        for n in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            ids[n] = self._encode_text(texts[n].as_py())
        return ids

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, words: list[str], first: bool) -> tuple[np.ndarray, np.ndarray]:
        if first:
            ids = [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.concatenate(ids), np.array([len(x) for x in ids])
        # Many words in one call: a token that starts with a space starts a word.
        ids = np.concatenate([self._encode_text(" " + " ".join(words[n:n + 1000])) for n in range(0, len(words), 1000)])
        return ids, np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(vocabulary)  # kept from task to task


def _encode(vocabulary: str, kind: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        end = np.array([END_ID], kind).tobytes()
        for batch in batches:
            for rows in text_slices(batch):
                ids = [ids.astype(kind).tobytes() + end for ids in encoder.encode(rows["text"])]
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(ids, pa.binary())], names=["id", "tokens"])
    return encode


def _count(kind: str, size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for tokens in batch["tokens"]:
                total += np.bincount(np.frombuffer(tokens.as_buffer(), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])
    return count


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    more = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    kept = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    codes = np.zeros((len(values) + 3) // 4 * 4, np.uint8)
    codes[:len(values)] = more
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), kept.tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` packed."""
    more = _LENGTHS[control].ravel()[:n]
    ends = np.cumsum(more + 1)
    starts = ends - more - 1
    values = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(more >= byte)
        values[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


def _blocks(kind: str, rank_of: np.ndarray):
    """Pack documents that arrive in order in blocks of about BLOCK_TOKENS."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            ids, tokens = zip(*held)
            control, data = pack(rank_of[np.concatenate(tokens)])
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int64()), pa.array([before], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(t) for t in tokens]], pa.list_(pa.int64())), pa.array([control], pa.binary()),
                pa.array([data], pa.binary())], names=["part", "before", "ids", "counts", "control", "data"])

        for batch in batches:
            for key, tokens in zip(batch["id"].to_pylist(), batch["tokens"]):
                held.append((key, np.frombuffer(tokens.as_buffer(), kind)))
                size += len(held[-1][1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, held, size = before + size, [], 0
        if held:
            yield block()

    return packed


def write_token_files(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> str:
    """Encode all texts and write them as token files; returns their new folder."""
    spark = docs.sparkSession
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    size = Tokenizer.from_str(vocabulary).get_vocab_size()
    kind = "<u2" if size <= 1 << 16 else "<u4"
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    encoded = stored(texts.mapInArrow(_encode(vocabulary, kind), "id long, tokens binary"), "token-ids", compression="zstd")
    counts = encoded.select("tokens").mapInArrow(_count(kind, size), "token long, n long")
    # At most one row for each id of the vocabulary.
    by_use = [row.token for row in counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").collect()]
    rank_of = np.zeros(size, np.uint32)
    rank_of[by_use] = np.arange(len(by_use))
    folder = new_run_folder(spark, "token-files")
    spark.createDataFrame(list(enumerate(by_use)), "rank long, id long").write.parquet(f"{folder}/ranks")
    (encoded.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_blocks(kind, rank_of), "part long, before long, ids array<long>, counts array<long>, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{folder}/blocks"))
    return folder


def _read_documents(id_of: np.ndarray):
    schema = pa.schema([("part", pa.int64()), ("id", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                        ("tokens", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, counts = batch["ids"][row].values, batch["counts"][row].values.to_numpy()
                control, data = (np.frombuffer(batch[name][row].as_buffer(), np.uint8) for name in ("control", "data"))
                ends = np.cumsum(counts)
                tokens = id_of[unpack(control, data, int(ends[-1]))]
                # All documents' ids lie behind one another, so the column is made of one buffer and its offsets.
                offsets = np.concatenate([[0], ends * tokens.itemsize]).astype(np.int32)
                column = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), batch["part"][row].as_py())), ids,
                                                  pa.array(ends - counts + batch["before"][row].as_py()), pa.array(counts), column],
                                                 schema=schema)
    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()  # one row for each id of the vocabulary
    id_of = np.array([row.id for row in ranks], "<u4")
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    files = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    # One row for each file; stored, so that Spark knows how small it is and does not shuffle the documents.
    earlier = stored(files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("in_files")), "file-starts")
    documents = blocks.mapInArrow(_read_documents(id_of), "part long, id long, before long, n_tokens long, tokens binary")
    return documents.join(earlier, "part").select("id", (F.col("in_files") + F.col("before")).alias("start"), "n_tokens", "tokens")
