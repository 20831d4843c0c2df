"""SentencePiece encoding and decoding as a stream with a bounded window.

The encoder goes over the text once.  For every position it keeps the last piece of the best
segmentation that ends there, and with it a pointer back to where that piece starts.  Only the
last ``longest piece`` positions can still be extended; as soon as the pointers of all of them
lead through one boundary, everything before it is final and its ids are handed out.  Memory
depends on the longest piece, not on the text.

For a vocabulary of merges the best segmentation is the one that merging would give.  It is
the only one whose neighbouring pieces all stay apart when merged alone, so a piece may
follow another exactly if merging the two leaves them as they are.  The ids are those of the
``sentencepiece`` library.

Null texts count as empty and have no ids.  Characters without a piece become byte pieces.
Decoding gives the text back, apart from U+2581, which the vocabulary uses for the space.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.word_arrays import kept_in_stage, text_slices
from strata.llm.word_memo import WordMemo

SPACE = "▁"
SLICE_BYTES = 1 << 19  # text encoded at once
KNOWN_PAIRS = 200_000  # pairs of pieces that are remembered before starting afresh
STEP = 64  # positions between two looks for a common boundary


class PieceCodec:
    """Encoder and decoder for one SentencePiece model of merges with an unchanged (identity) text."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in ids]
        self.pieces = {library.id_to_piece(i): i for i in ids if not special[i]}
        self.scores = {piece: library.get_score(i) for piece, i in self.pieces.items()}
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.longest = max(map(len, self.pieces))
        # Every ending of a piece, and whether it is a piece itself.
        self.endings = {piece[start:]: piece[start:] in self.pieces for piece in self.pieces for start in range(len(piece))}
        self.text_of = [b""] * len(ids)
        for piece, i in self.pieces.items():
            self.text_of[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.text_of[i] = bytes([byte])
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("pieces that go on behind a space are not supported")
        # No piece goes on behind a space, so a text has the ids of its words.
        self.words = WordMemo(self._encode_words, self.encode, first_differs=False)
        self.apart: dict[str, bool] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives just these two pieces."""
        parts, border, score_of = list(left + right), len(left), self.scores.get
        while True:
            best, at = -np.inf, 0
            for place in range(1, len(parts)):
                score = score_of(parts[place - 1] + parts[place])
                if score is not None and score > best:
                    best, at = score, place
            if not at:
                return border == 1 and len(parts) == 2
            if at == border:
                return False
            parts[at - 1:at + 1] = [parts[at - 1] + parts[at]]
            border -= at < border

    def stream(self, characters: Iterator[str]) -> Iterator[int]:
        """Ids of a text that arrives in parts; spaces are already written as U+2581."""
        text, back = "", [0]  # back[i]: length of the last piece of what ends at position i
        for part in characters:
            for start in range(0, len(part), STEP):
                text += part[start:start + STEP]
                self._extend(text, back)
                final = self._common_boundary(back)
                if final:
                    yield from self._ids(text[:final], back[:final + 1])
                    # One piece stays as context for the next decision.
                    text, back = text[final:], [0, *back[final + 1:]]
        yield from self._ids(text, back)

    def _extend(self, text: str, back: list[int]) -> None:
        endings, apart = self.endings, self.apart
        for end in range(len(back), len(text) + 1):
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                whole = endings.get(piece)
                if not whole and start < end - 1:
                    if whole is None:  # no piece ends like this, nor does a longer one
                        raise AssertionError(f"no segmentation of {text[:end]!r}")
                    continue
                if start == 0:
                    break
                pair = text[start - back[start]:end] + chr(end - start)  # one string takes less memory than two in a tuple
                stay = apart.get(pair)
                if stay is None:
                    if len(apart) > KNOWN_PAIRS:
                        apart.clear()
                    stay = apart[pair] = self._stay_apart(text[start - back[start]:start], piece)
                if stay:
                    break
            back.append(end - start)

    def _common_boundary(self, back: list[int]) -> int:
        """The last boundary before which all segmentations that can still go on are the same."""
        alive = set(range(max(0, len(back) - self.longest), len(back)))
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(last - back[last])
        boundary = alive.pop()
        # The piece before the boundary decides what may follow it, so it is kept as well.
        return boundary - back[boundary]

    def _ids(self, text: str, back: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            piece = text[end - back[end]:end]
            found = self.pieces.get(piece)
            ids += [found] if found is not None else [self.byte_ids[byte] for byte in reversed(piece.encode())]
            end -= back[end]
        return ids[::-1]

    def _encode_words(self, words: list[str], first: bool) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.encode(word) for word in words]
        return np.concatenate(ids), np.array([len(x) for x in ids])

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        if not text:
            return np.zeros(0, np.int32)
        text = SPACE + text.replace(" ", SPACE)
        if len(text) > STEP:
            return np.fromiter(self.stream(iter([text])), np.int32)
        back = [0]
        self._extend(text, back)
        return np.array(self._ids(text, back), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _codec(model: bytes) -> PieceCodec:
    return kept_in_stage(model, lambda: PieceCodec(model))


def _encode(model: bytes, check: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for rows in text_slices(batch, size=SLICE_BYTES):
                ids = codec.words.encode(rows["text"])
                ends = np.cumsum([0, *map(len, ids)])
                flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
                columns = [rows["id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
                if check:
                    texts = rows["text"].to_pylist()
                    columns.append(pa.array([codec.decode(x) == (text or "") for x, text in zip(ids, texts)]))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "decodes"][:len(columns)])
    return encode


def _decode(model: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], names=["id", "text"])
    return decode


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and ``ids``, the SentencePiece ids of its text."""
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (rows.mapInArrow(_encode(Path(model_file).read_bytes(), check=False), f"id {kind}, ids array<int>")
            .withColumnRenamed("id", id_column))


def decode_ids(encoded: DataFrame, model_file: str, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ids: id and ``text``."""
    kind = encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    return (rows.mapInArrow(_decode(Path(model_file).read_bytes()), f"id {kind}, text string")
            .withColumnRenamed("id", id_column))


def encode_and_check(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``encode_texts``, with ``n_ids`` and with ``decodes``: whether the ids give the text back."""
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    encoded = rows.mapInArrow(_encode(Path(model_file).read_bytes(), check=True), f"id {kind}, ids array<int>, decodes boolean")
    return encoded.select(F.col("id").alias(id_column), F.size("ids").cast("long").alias("n_ids"), "ids", "decodes")
