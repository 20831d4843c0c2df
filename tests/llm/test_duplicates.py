"""Duplicate removal against plain Python on small tables with odd rows."""

import hashlib
import random
import re

import pytest

from strata.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from strata.llm.near_dedup import drop_near_duplicates, near_duplicates
from strata.llm.substring_dedup import remove_repeated_passages


def words(random_source, n):
    return [random_source.choice("abcdefghij") * random_source.randint(1, 3) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    source = random.Random(5)
    base, passage = words(source, 200), words(source, 25)
    found = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "One  TWO", 5: "one\ttwo", 6: None, 7: " ".join(base)}
    for n in range(8, 30):  # near copies: a few words of the base replaced
        copy = base[:]
        for _ in range(source.randint(0, 6)):
            copy[source.randrange(len(copy))] = "changed"
        found[n] = " ".join(copy)
    for n in range(30, 45):  # a passage inside other texts, sometimes twice
        found[n] = " ".join(words(source, 30) + passage + words(source, 5) + passage * (n % 2))
    found[45] = "again " * 70
    found[46] = "ünï cödé   " * 30
    return found


def test_exact_copies_keep_the_smallest_id(documents, texts):
    groups = {}
    for key in sorted(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", texts[key] or ""), []).append(key)
    expected = {(key, ids[0], len(ids), key == ids[0], hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for key in ids}
    docs = documents(texts)
    assert {tuple(row) for row in exact_duplicates(docs).collect()} == expected
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(ids[0] for ids in groups.values())


def test_passages_go_where_they_occurred_earlier(documents, texts):
    seen, expected = set(), {}
    for key in sorted(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        gone = [False] * len(own)
        for start in range(len(own) - 19):
            window = tuple(own[start:start + 20])
            if window in seen:
                gone[start:start + 20] = [True] * 20
            seen.add(window)
        expected[key] = (len(own), " ".join(word for word, drop in zip(own, gone) if not drop))
    # Small chunks and buckets, so that windows meet across them.
    result = remove_repeated_passages(documents(texts), chunk_bytes=3000, bucket_windows=500).collect()
    assert {row.doc_id: (row.n_words, row.kept_text) for row in result} == expected
    assert all(a.end < b.start for row in result for a, b in zip(row.removed, row.removed[1:]))


def test_near_copies_form_the_components_of_all_similar_pairs(documents, texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for key, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets[key] = {tuple(own[n:n + 5]) for n in range(max(1, len(own) - 4))} if own else set()
    component = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    docs = documents(texts)
    result = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates(docs, 85).collect()}
    assert result == {key: (len(sets[key]), component[key], component[key] == key) for key in sets}
    assert drop_near_duplicates(docs, 85).columns == docs.columns


def test_empty_tables_give_empty_results(documents, spark):
    empty = documents({1: "x"}).where("doc_id < 0")
    for operator in (exact_duplicates, drop_exact_duplicates, remove_repeated_passages, near_duplicates):
        assert operator(empty).count() == 0
