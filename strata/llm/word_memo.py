"""Encoding of many texts with each distinct word encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from strata.llm.word_arrays import text_bytes, word_hashes

KNOWN_WORDS = 2_000_000  # words remembered before starting afresh, about 35 bytes each
_FIRST = np.uint64(0x5BD1E9955BD1E995)


class WordMemo:
    """Looks words up by a 64-bit hash and encodes only new ones.

    For vocabularies in which no token continues behind a space between two words.  A text
    with other spaces (at its start or end, or next to white space) is encoded as a whole.
    """

    def __init__(self, encode_words: Callable[[list[str], bool], tuple[np.ndarray, np.ndarray]],
                 encode_text: Callable[[str], np.ndarray], first_differs: bool):
        self.encode_words, self.encode_text, self.first_differs = encode_words, encode_text, first_differs
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes with the slot of each, and where each slot's ids start in the pool.
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.pool = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        order = np.argsort(hashes)  # in order, the search stays in the processor's cache
        place = np.empty(len(hashes), np.int64)
        place[order] = np.searchsorted(self.hashes, hashes[order])
        place = np.minimum(place, len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.slots[place], -1)

    def _learn(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember words by the ids of all behind one another, and each word's number of ids."""
        order = np.argsort(hashes)
        joined = np.concatenate([self.hashes, hashes[order]])
        slots = np.concatenate([self.slots, (len(self.slots) + order).astype(np.int32)])
        order = np.argsort(joined, kind="stable")  # quick, since both parts are sorted
        self.hashes, self.slots = joined[order], slots[order]
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.pool = np.concatenate([self.pool, ids.astype(np.uint32)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        data, offsets = text_bytes(texts)
        words = word_hashes(data, offsets, separators=b" ")
        keys, heads = words.hashes, words.bounds[:-1][np.diff(words.bounds) > 0]
        if self.first_differs:
            keys[heads] ^= _FIRST
        codes, distinct = pd.factorize(keys)
        if len(self.slots) + len(distinct) > KNOWN_WORDS:
            self._forget()
        slots = self._slots(distinct)
        new = np.flatnonzero(slots < 0)
        if len(new):
            place = np.empty(len(distinct), np.int64)
            place[codes[::-1]] = np.arange(len(codes))[::-1]  # where each distinct word is first
            raw = data.tobytes()
            is_first = np.zeros(len(keys), bool)
            is_first[heads] = self.first_differs
            is_first = is_first[place[new]]
            new, learnt = np.concatenate([new[is_first], new[~is_first]]), []
            for first, some in ((True, new[:is_first.sum()]), (False, new[is_first.sum():])):
                spans = zip(words.starts[place[some]].tolist(), words.ends[place[some]].tolist())
                if len(some):
                    learnt.append(self.encode_words([raw[i:j].decode() for i, j in spans], first))
            slots[new] = len(self.slots) + np.arange(len(new))
            self._learn(distinct[new], *map(np.concatenate, zip(*learnt)))
        used = slots[codes]
        begins, sizes = self.starts[used], self.starts[used + 1] - self.starts[used]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[words.bounds]
        uneven = _uneven_spaces(data, offsets)
        return [self.encode_text(texts[n].as_py()) if uneven[n] else ids[i:j]
                for n, (i, j) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist()))]


def _uneven_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have a space at an end or next to other white space."""
    spaces = np.flatnonzero(data == 32)
    padded = np.concatenate([np.full(3, 32, np.uint8), data, np.full(3, 32, np.uint8)])
    at = spaces + 3
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    before, after = padded[at - 1], padded[at + 1]
    # White space beyond ASCII has two bytes (C2 85, C2 A0) or three (from E1, E2 or E3).
    beyond = ((padded[at - 2] == 0xC2) & ((before == 0x85) | (before == 0xA0))
              | (after == 0xC2) & ((padded[at + 2] == 0x85) | (padded[at + 2] == 0xA0)))
    for lead in (0xE1, 0xE2, 0xE3):
        beyond |= (after == lead) | (padded[at - 3] == lead) & (before >= 0x80)
    uneven = np.zeros(len(offsets) - 1, bool)
    owner = np.searchsorted(offsets, spaces, "right") - 1
    edge = (spaces == offsets[owner]) | (spaces == offsets[owner + 1] - 1)
    uneven[owner[blank[before] | blank[after] | beyond | edge]] = True
    return uneven
