"""Near-duplicate documents: similarity sketches, banding, exact verification, components.

A document's set holds its distinct runs of five words (A-Z lower-cased).  Each set gets a
sketch of ``COORDINATES`` values by fast similarity sketching: in every round each element
falls into one hashed bin with a random value behind the round's number, and a bin keeps its
smallest value.  A set is done once its bins are full; the second half of the rounds fills
one given bin each, so no coordinate stays empty.  Two sketches agree in a coordinate with
the probability of the sets' Jaccard similarity, and the number of agreements is concentrated
around it.

Sketches are cut into ``BANDS`` bands of ``ROWS`` coordinates, and documents that share a band
are compared:

1. documents with equal sets are one class and only its first document goes on;
2. a band is dealt into cells of about ``BLOCK`` documents, each document is paired with its
   most similar predecessor in the cell, the pairs are verified on the full sets, and the links
   are joined into components;
3. documents of one band that are still in different components, but agree often enough that
   their sets may be similar, are verified as well: those outside the band's main component
   visit all of its cells.  Sketches tell which documents have such a partner, only their sets
   are gathered, and pairs that turn out to be unlike never become rows.

So a large family of near copies costs about one comparison a member, while a link between
different texts is only lost if no band is shared: 2 in 10 million at a similarity of 0.8.
Shingles are compared by 48-bit hashes.

Documents without words, and null texts, are linked with nothing.  Ids are integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bloom import filter_pages, half_size, mark_found
from strata.llm.components import connected_components
from strata.llm.storage import stored
from strata.llm.word_arrays import (mix, packed_steps, text_bytes, text_slices, unpacked_steps, window_hashes,
                                    windows_within, word_hashes)

SHINGLE_WORDS = 5
BANDS, ROWS = 30, 4
COORDINATES = BANDS * ROWS
BLOCK = 1024
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text behind one another, and the size of each set."""
    words, bounds, *_ = word_hashes(*text_bytes(texts), fold_case=True)
    lengths = np.diff(bounds)
    starts = np.flatnonzero(windows_within(bounds, len(words), SHINGLE_WORDS))
    values = [window_hashes(words, SHINGLE_WORDS)[starts]]
    owners = [np.searchsorted(bounds, starts, "right") - 1]
    for n in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
        short = np.flatnonzero(lengths == n)
        values.append(mix(window_hashes(words, n)[bounds[short]] + np.uint64(n)) if len(short) else values[0][:0])
        owners.append(short)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    value, owner = np.concatenate(values)[order], owner[order]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, j in zip(cuts[:-1], cuts[1:]):
        value[i:j].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], np.bincount(owner[fresh], minlength=len(texts))


def sketches(values: np.ndarray, sizes: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` values for each set; rows of empty sets stay unfilled."""
    table = np.full((len(sizes), coordinates), _EMPTY)
    flat, owner = table.reshape(-1), np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * coordinates):
        if not len(values):
            break
        drawn = mix(values ^ np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        if turn < coordinates:
            bins = ((drawn >> np.uint64(40)) * np.uint64(coordinates) >> np.uint64(24)).astype(np.int64)
        else:
            bins = turn - coordinates
        np.minimum.at(flat, owner * coordinates + bins,
                      np.uint64(turn << 40) | (drawn & np.uint64((1 << 40) - 1)))
        waiting = (table == _EMPTY).any(axis=1)[owner]
        values, owner = values[waiting], owner[waiting]
    return table


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            values, sizes = shingle_sets(rows["text"])
            table = sketches(values, sizes)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands ^ table[:, row::ROWS]) + np.uint64(row)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            sets = [values[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([
                rows["id"], pa.array(sizes, pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()),
                                         pa.array(bands.ravel())),
                pa.array([row.tobytes() for row in table.astype(np.uint8)], pa.binary()),
                pa.array([packed_steps(s >> np.uint64(16)) for s in sets], pa.binary()),
            ], names=["id", "n_shingles", "set_digest", "bands", "sketch", "shingles"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell with several documents, from rows sorted by band and cell."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        band, cell = rest["band"].to_numpy(), rest["cell"].to_numpy()
        heads = np.flatnonzero(np.concatenate([[True], (band[1:] != band[:-1]) | (cell[1:] != cell[:-1])]))
        yield from (rest.slice(i, j - i) for i, j in zip(heads[:-1], heads[1:]) if j > i + 1)
        rest = rest.slice(heads[-1])
    if rest is not None and len(rest) > 1:
        yield rest


def _sketch_rows(table: pa.Table) -> np.ndarray:
    return text_bytes(table["sketch"])[0].reshape(-1, COORDINATES)


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a = np.concatenate([x for x, _ in found]) if found else np.zeros(0, np.int64)
    b = np.concatenate([y for _, y in found]) if found else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([np.minimum(a, b), np.maximum(a, b)], names=["a", "b"])


def _nearest_predecessors(least: int):
    """Pair each document of a cell with the most similar of those before it."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for table in _cells(batches):
            ids, rows = table["id"].to_numpy(), _sketch_rows(table)
            for i in range(1, len(ids)):
                agree = (rows[:i] == rows[i]).sum(axis=1)
                best = int(agree.argmax())
                if agree[best] >= least:
                    found.append((ids[i:i + 1], ids[best:best + 1]))
            if len(found) > 50_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)
    return pair


def _common(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements each of the other sets has in common with a sorted set."""
    values = np.concatenate(others)
    place = np.minimum(np.searchsorted(own, values), len(own) - 1)
    return np.add.reduceat((own[place] == values).astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))


def _partners(table: pa.Table, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a cell to be compared: one outside the band's main component, and its likely partners.

    Partners are at home in the cell, in another component, and share no earlier band.
    """
    ids, components, rows = table["id"].to_numpy(), table["component"].to_numpy(), _sketch_rows(table)
    main, at_home = table["is_main"].to_numpy(), table["is_home"].to_numpy()
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    here = int(np.flatnonzero(bands[0] == table["band"][0].as_py())[0])
    for i in np.flatnonzero(~main):  # documents of the main component only meet the others
        near = np.flatnonzero(at_home & (components != components[i]) & (main | (ids < ids[i])))
        near = near[(rows[near] == rows[i]).sum(axis=1) >= least]
        near = near[~(bands[near, :here] == bands[i, :here]).any(axis=1)]
        if len(near):
            yield int(i), near


def _with_partners(least: int):
    """Only the rows that have to be compared, so that few sets are gathered."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _cells(batches):
            wanted = np.zeros(len(table), bool)
            for i, near in _partners(table, least):
                wanted[i] = wanted[near] = True
            yield from table.filter(pa.array(wanted)).to_batches()
    return keep


def _across_components(least: int, percent: int):
    """Pairs of components that similar documents of a band link."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _cells(batches):
            components, packed, found = table["component"].to_numpy(), table["shingles"], []
            sets: dict[int, np.ndarray] = {}

            def members(n: int) -> np.ndarray:
                if n not in sets:
                    sets[n] = unpacked_steps(packed[n].as_buffer())
                return sets[n]

            for i, near in _partners(table, least):
                for some in np.split(near, range(BLOCK, len(near), BLOCK)):
                    others, own = [members(n) for n in some.tolist()], members(i)
                    common = _common(own, others)
                    union = len(own) + np.array([len(x) for x in others]) - common
                    linked = np.unique(components[some[100 * common >= percent * union]])
                    found.append((np.full(len(linked), components[i]), linked))
            if found:
                yield _pairs(found)
    return link


def _are_similar(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = unpacked_steps(left.as_buffer()), unpacked_steps(right.as_buffer())
                common = int(_common(x, [y])[0])
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))
    return keep


def _key_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """A Bloom filter of the only column of ``keys``."""
    half = half_size(keys.distinct().count())
    return stored(filter_pages(keys, keys.columns[0], half), "key-slots"), half


def _rows_of(described: DataFrame, id_filter: tuple[DataFrame, int]) -> DataFrame:
    """The rows of the filter's documents, and few others, so that a join with them need not shuffle all sets."""
    return mark_found(described, "id", *id_filter, "is_wanted").where("is_wanted").drop("is_wanted")


def _verified(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    sets = _rows_of(described.select("id", "n_shingles", "shingles"),
                    _key_filter(pairs.select(F.explode(F.array("a", "b")).alias("id"))))

    def side(key: str, name: str) -> DataFrame:
        return sets.select(F.col("id").alias(key), F.col("shingles").alias(name), F.col("n_shingles").alias(f"n_{key}"))

    possible = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    rows = pairs.join(side("b", "right"), "b").join(side("a", "left"), "a").where(possible)
    return rows.select("a", "b", "left", "right").mapInArrow(_are_similar(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose sets have a Jaccard similarity of at least ``percent`` are linked.
    ``component_id`` is the smallest id reachable by links, and that document is kept.
    """
    similarity = percent / 100
    # 4.5 standard deviations below the expected agreement: a similar pair falls below 3 times in a million.
    least = int(COORDINATES * similarity - 4.5 * (COORDINATES * similarity * (1 - similarity)) ** 0.5)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = stored(texts.mapInArrow(
        _describe, "id long, n_shingles long, set_digest binary, bands array<long>, sketch binary, shingles binary"),
        "shingle-sets")
    firsts = stored(described.where("set_digest is not null").groupBy("set_digest")
                    .agg(F.min("id").alias("first_id")), "equal-sets")
    members = stored(described.select("id", "n_shingles", "set_digest").join(firsts, "set_digest", "left")
                     .withColumn("first_id", F.coalesce("first_id", "id")), "set-members")
    # Only rows that may repeat an earlier set are shuffled, and only bands that may be shared.
    repeats = members.where("id != first_id").select("id", "set_digest")
    marked = mark_found(described.where("id is not null and set_digest is not null").select("id", "set_digest", "bands"),
                        "id", *_key_filter(repeats.select("id")), "may_repeat")
    bands = stored(marked.where("not may_repeat").unionByName(
        marked.where("may_repeat").join(repeats, ["id", "set_digest"], "left_anti")).select("id", "bands"), "set-bands").select(
        "id", F.explode("bands").alias("band"))
    crowded = stored(bands.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("lead")).where("n > 1")
                     .select("band", "lead", F.ceil(F.col("n") / BLOCK).cast("int").alias("cells")), "shared-bands")
    home = F.pmod(F.xxhash64("id"), "cells").cast("int")
    may_share = mark_found(bands, "band", *_key_filter(crowded.select("band")), "may_share").where("may_share")
    shared = stored(may_share.join(crowded, "band").select("band", home.alias("cell"), "id", "cells"), "band-members")
    # The first document of a large band visits all of its cells and so holds them together.
    leads = (crowded.where("cells > 1").select("band", F.col("lead").alias("id"), "cells", F.explode(
        F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell")).where(F.col("cell") != home))

    def by_cell(members: DataFrame, id_filter: tuple[DataFrame, int], *columns: str) -> DataFrame:
        rows = members.join(_rows_of(described.select("id", *columns), id_filter), "id")
        return rows.repartition("band", "cell").sortWithinPartitions("band", "cell", "id")

    in_bands = _key_filter(shared.select("id"))
    near = by_cell(shared.unionByName(leads).drop("cells"), in_bands, "sketch").mapInArrow(
        _nearest_predecessors(least), "a long, b long").distinct()
    links = stored(_verified(stored(near, "near-pairs"), described, percent), "near-links")
    linked = connected_components(links)
    labelled = stored(shared.join(linked, "id", "left")
                      .withColumn("component", F.coalesce("component", "id")), "band-components")
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = stored(sizes.groupBy("band").agg(F.count("*").alias("components"), F.max_by(
        "component", F.struct("n", "component")).alias("main")).where("components > 1").select("band", "main"), "mixed-bands")
    is_main = F.col("component") == F.col("main")
    visited = F.when(is_main, F.array("cell")).otherwise(F.sequence(F.lit(0), F.col("cells") - 1))
    visits = (labelled.join(mixed, "band").select("band", "id", "component", is_main.alias("is_main"),
                                                  F.col("cell").alias("home"), F.explode(visited).alias("cell"))
              .withColumn("is_home", F.col("cell") == F.col("home")).drop("home"))
    described_visits = by_cell(visits, in_bands, "sketch", "bands")
    unsure = stored(described_visits.mapInArrow(_with_partners(least), described_visits.schema), "unsure-members")
    merged = connected_components(by_cell(unsure, _key_filter(unsure.select("id")), "shingles").mapInArrow(
        _across_components(least, percent), "a long, b long"))
    # A merged component may be a single document that had no link before.
    alone = merged.select("id", F.col("id").alias("component"))
    component = stored(linked.unionByName(alone).distinct().join(
        merged.select(F.col("id").alias("component"), F.col("component").alias("whole")), "component", "left")
        .select("id", F.coalesce("whole", "component").alias("component")), "components")
    return (members.join(component.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component", "first_id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, unchanged: the one with the smallest id."""
    groups = near_duplicates(docs, percent, id_column, text_column)
    # Written first, so that Spark knows its size and sends a small list to the documents instead of shuffling them.
    dropped = stored(groups.where("not kept").select(id_column), "near-copies")
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
