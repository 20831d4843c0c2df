"""Licences named or quoted in texts.

Known licence notices are held in a positional index of their rarest words: how rare a word is
is counted over all texts.  Where the rare words of a notice stand in a text as far apart as in the notice,
they agree on where it would start.  Such a place counts if the notice's key phrase stands
where it should; its score is the share of the notice's words that are there, weighted by rarity.
Short fixed phrases are reported as well, wherever their words follow one another.

A word is a run of a-z, 0-9 and characters beyond ASCII, with A-Z in lower case.  A null text has no words.
Repeated rows are scanned each by itself, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.word_arrays import Words, text_bytes, text_slices, word_hashes


class Notice(NamedTuple):
    label: str
    key_phrase: str
    text: str


# Opening sentences of common licence notices, each with the words that it must contain.
NOTICES = [
    Notice("apache", "apache license", "Licensed under the Apache License, Version 2.0"),
    Notice("mit", "mit license", "Released under the MIT License"),
    Notice("mit", "permission is hereby granted free of charge",
           "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files"),
    Notice("gpl", "gnu general public license",
           "This work is licensed under the GNU General Public License, version 3"),
    Notice("gpl", "gnu general public license",
           "you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation"),
    Notice("lgpl", "gnu lesser general public license",
           "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
           "as published by the Free Software Foundation"),
    Notice("agpl", "gnu affero general public license",
           "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
           "as published by the Free Software Foundation"),
    Notice("mpl", "mozilla public license",
           "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met"),
    Notice("isc", "with or without fee is hereby granted",
           "Permission to use, copy, modify, and/or distribute this software for any purpose "
           "with or without fee is hereby granted"),
    Notice("unlicense", "free and unencumbered software",
           "This is free and unencumbered software released into the public domain"),
    Notice("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    Notice("cc-by", "creative commons attribution",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
# Phrases that name a licence or reserve rights by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

BETWEEN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
INDEXED_WORDS = 6  # of each notice, the rarest
AGREEING_WORDS = 3  # that must stand as far apart as in the notice
FOUND = ("id {id}, n_words long, phrases array<struct<start: long, label: string>>, "
         "notices array<struct<start: long, end: long, label: string, score: double>>")


def _words(texts: pa.Array) -> Words:
    return word_hashes(*text_bytes(texts), fold_case=True, separators=BETWEEN_WORDS)


def _word_lists(texts: Sequence[str]) -> list[np.ndarray]:
    words = _words(pa.array(texts, pa.string()))
    return [words.hashes[i:j] for i, j in zip(words.bounds[:-1], words.bounds[1:])]


def _places(hashes: np.ndarray, sorted_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words of a sorted list stand, and which."""
    which = np.minimum(np.searchsorted(sorted_words, hashes), len(sorted_words) - 1)
    places = np.flatnonzero(sorted_words[which] == hashes)
    return places, which[places]


def word_rarity(docs: DataFrame, words: np.ndarray, text_column: str = "text") -> np.ndarray:
    """For each of the sorted word hashes: log of one plus the number of documents for each that holds the word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(words) + 1, np.int64)  # the last entry counts documents
        for batch in batches:
            for texts in text_slices(batch):
                found = _words(texts["text"])
                places, which = _places(found.hashes, words)
                owner = np.searchsorted(found.bounds, places, "right")
                holding[:-1] += np.bincount(np.unique(owner * len(words) + which) % len(words), minlength=len(words))
                holding[-1] += len(texts)
        yield pa.record_batch([pa.array(np.arange(len(holding))), pa.array(holding)], names=["word", "n"])

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    holding = np.zeros(len(words) + 1)
    for row in counted.collect():  # one row for each word of the notices
        holding[row.word] = row.n
    return np.log1p((holding[-1] + 1) / (holding[:-1] + 1))


class NoticeIndex:
    """The rarest words of each notice with their positions, and what is needed to verify a place."""

    def __init__(self, notices: Sequence[Notice], vocabulary: np.ndarray, rarity: np.ndarray):
        self.labels = [notice.label for notice in notices]
        self.texts = _word_lists([notice.text for notice in notices])
        self.weights = [rarity[np.searchsorted(vocabulary, text)] for text in self.texts]
        self.keys = [self._key_place(text, key) for text, key in zip(self.texts, _word_lists([n.key_phrase for n in notices]))]
        postings = [(text[at], number, at) for number, (text, weights) in enumerate(zip(self.texts, self.weights))
                    for at in np.argsort(-weights, kind="stable")[:INDEXED_WORDS].tolist()]
        postings.sort()
        self.words, self.first, self.sizes = np.unique(np.array([p[0] for p in postings], np.uint64), return_index=True, return_counts=True)
        self.notice, self.position = np.array([p[1] for p in postings]), np.array([p[2] for p in postings])

    @staticmethod
    def _key_place(text: np.ndarray, key: np.ndarray) -> tuple[int, int]:
        for start in range(len(text) - len(key) + 1):
            if len(key) and (text[start:start + len(key)] == key).all():
                return start, start + len(key)
        raise ValueError("a notice must contain its key phrase")

    def find(self, words: Words) -> list[tuple[int, int, int, str, float]]:
        """(text, start, end, label, score) of all notices in some texts, by text and start."""
        places, which = _places(words.hashes, self.words)
        sizes = self.sizes[which]
        posting = np.repeat(self.first[which] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        owner = np.repeat(np.searchsorted(words.bounds, places, "right") - 1, sizes)
        start = np.repeat(places, sizes) - self.position[posting]
        agreed, votes = np.unique(np.stack([owner, start, self.notice[posting]]), axis=1, return_counts=True)
        found = []
        for text, begin, number in agreed[:, votes >= AGREEING_WORDS].T.tolist():
            notice, (low, high) = self.texts[number], self.keys[number]
            first, last = max(begin, words.bounds[text]), min(begin + len(notice), words.bounds[text + 1])
            there = np.zeros(len(notice), bool)
            there[first - begin:last - begin] = words.hashes[first:last] == notice[first - begin:last - begin]
            if there[low:high].all():
                offset, weights = words.bounds[text], self.weights[number]
                found.append((text, int(first - offset), int(last - offset), self.labels[number],
                              float(weights[there].sum() / weights.sum())))
        return found


def _find_phrases(words: Words, phrases: list[tuple[np.ndarray, str]]) -> list[tuple[int, int, str]]:
    """(text, start, label) of all places where a phrase's words follow one another, by text and start."""
    found = []
    for phrase, label in phrases:
        starts = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
        for n, word in enumerate(phrase[1:], 1):
            starts = starts[words.hashes[starts + n] == word]
        owner = np.searchsorted(words.bounds, starts, "right") - 1
        whole = starts + len(phrase) <= words.bounds[owner + 1]
        starts = starts - words.bounds[owner]
        found += [(text, start, label) for text, start in zip(owner[whole].tolist(), starts[whole].tolist())]
    return sorted(found)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  notices: Sequence[Notice] = tuple(NOTICES), phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: id, ``n_words``, ``phrases`` (start, label) and ``notices`` (start, end, label, score).

    Places count words from 0, ends are exclusive.
    """
    phrases = PHRASES if phrases is None else phrases
    vocabulary = np.unique(np.concatenate(_word_lists([notice.text for notice in notices])))
    index = NoticeIndex(notices, vocabulary, word_rarity(docs, vocabulary, text_column))
    phrase_words = list(zip(_word_lists(list(phrases)), phrases.values()))
    phrase_type = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
    notice_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch):
                words = _words(texts["text"])
                in_phrases, in_notices = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
                for text, start, label in _find_phrases(words, phrase_words):
                    in_phrases[text].append({"start": start, "label": label})
                for text, start, end, label, score in index.find(words):
                    in_notices[text].append({"start": start, "end": end, "label": label, "score": score})
                yield pa.record_batch([texts["id"], pa.array(np.diff(words.bounds)), pa.array(in_phrases, phrase_type),
                                       pa.array(in_notices, notice_type)], names=["id", "n_words", "phrases", "notices"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, FOUND.format(id=kind)).withColumnRenamed("id", id_column)
