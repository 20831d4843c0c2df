"""Words and word-window hashes of many texts at once, as numpy arrays.

Texts are handled as the UTF-8 bytes of a whole Arrow column, so cost per word is a few
vector operations and no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

WHITESPACE = b" \t\n\x0b\x0c\r"
HASH_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Hash of each word, per text the index of its first word (one entry more than texts), and the words' bytes."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back and each text's offset; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, b, np.uint64))])
                 for b in (_BASE, inverse))


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if fold_case:
        letters[65:91] += np.uint64(32)
    return mix(letters + np.uint64(1))


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
                separators: bytes = WHITESPACE) -> Words:
    """Hash the words between separators of each text; ``fold_case`` lower-cases A-Z first."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts], after[cuts - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    codes, first = _byte_codes(fold_case), 0
    while first < len(starts):  # some words at a time, to bound the memory that 8 bytes per character take
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASH_BLOCK, "right")))
        low, high = starts[first], ends[last - 1]
        size = max(HASH_BLOCK, 1 << int(high - low).bit_length())
        up, down = _powers(size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[end] - sums[begin]) * down[begin])
        first = last
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` words, a polynomial modulo 2^64."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    up, down = _powers(max(HASH_BLOCK, 1 << len(hashes).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:len(hashes) - width + 1])


def windows_within(bounds: np.ndarray, n_words: int, width: int) -> np.ndarray:
    """Which of the runs of ``width`` words lie in a single text."""
    within = np.ones(max(0, n_words - width + 1), bool)
    for back in range(1, width):
        cut = bounds[1:-1] - back
        within[cut[(cut >= 0) & (cut < len(within))]] = False
    return within


_kept: dict[tuple, object] = {}  # by stage and key


def _stage() -> int | None:
    task = TaskContext.get()
    return task.stageId() if task else None


def _let_go() -> None:
    """Drop what tasks of other stages kept: Spark reuses Python workers from stage to stage."""
    for place in [place for place in _kept if place[0] != _stage()]:
        del _kept[place]


def kept_in_stage(key: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` gives, kept in this worker for later tasks of the same stage."""
    _let_go()
    place = (_stage(), key)
    if place not in _kept:
        _kept[place] = make()
    return _kept[place]


def give_back_memory() -> None:
    """Return free memory to the system.  Spark keeps Python workers for later tasks, also while they have nothing to do."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries do this by themselves
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text, to bound the memory of array work.

    Behind the last one, memory that the work took is given back.
    """
    _let_go()
    offsets = np.cumsum([0, *pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    give_back_memory()


def packed_steps(values: np.ndarray) -> bytes:
    """Rising 64-bit integers as differences, with bytes of equal rank together: high bytes are zero and compress away."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_steps(data: bytes) -> np.ndarray:
    """The integers that ``packed_steps`` packed."""
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())
