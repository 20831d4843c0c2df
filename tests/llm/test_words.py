"""Phrases, spelling variants and licences against plain Python on small tables with odd rows."""

import random
import re
from collections import Counter

import pytest

from strata.llm.license_scan import Notice, scan_licenses
from strata.llm.phrase_mining import index_shards, list_phrases, mine_phrases
from strata.llm.spelling_variants import group_spellings, near_words, plan_filters


@pytest.fixture(scope="module")
def rows():
    """(lang, text) with a few frequent phrases, odd white space, nulls and repeated rows; made up for the test."""
    source = random.Random(3)
    found = [(None, None), ("en", None), ("en", ""), (None, "Of the of the, OF THE\nof the"), ("de", " \t\x0b ")]
    for n in range(300):
        parts = [source.choice(["a b c", "a b", "c d e f g", "B C", "x", "ünï ÀB"]) + source.choice([" ", ", ", "\t", ".\n", "  "])
                 for _ in range(source.randint(0, 12))]
        found.append((source.choice(["en", "de", None, "und"]), "".join(parts)))
    return found + found[:40]


def phrases_of(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = set()
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            around = [n for p, n in frequent.items() if len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if 100 * max(around, default=0) < 80 * a:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return result


@pytest.mark.parametrize("shard_words", [50, 1 << 20])
def test_phrases_over_few_and_many_shards(spark, rows, shard_words):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, word string, n int").repartition(3)
    found = [tuple(row) for row in mine_phrases(docs, least=5, top=7, shard_words=shard_words).collect()]
    assert len(found) == len(set(found)) and set(found) == phrases_of(rows, 5, 7)


def test_a_pair_is_listed_once_however_many_shards_hold_it(spark):
    docs = spark.createDataFrame([("en", "a b c d. a b")] * 40 + [("de", "a b")] * 9, "lang string, text string").repartition(6)
    index = index_shards(docs)
    assert index.count() == 6
    listed = Counter((row.length, row.n) for row in list_phrases(index, least=10).where("length = 2").collect())
    assert listed == {(2, 80): 1, (2, 40): 2}


def test_phrases_of_an_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def one_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) - len(shorter) == 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


@pytest.fixture(scope="module")
def misspelt():
    """Words and numbers of occurrences; made up for the test, with letters left out, doubled and exchanged."""
    source, counts = random.Random(8), Counter()
    for word in ["letter", "better", "schön", "naïveté", "aaaaa", "aaaaaa", "of", "x" * 80, "x" * 79, "x" * 64 + "y"]:
        counts[word] += source.randint(3, 60)
        for _ in range(12):
            at = source.randrange(len(word))
            counts[word[:at] + source.choice(["", word[at] * 2, source.choice("aezéÿ")]) + word[at + 1:]] += source.randint(1, 30)
    return counts


def test_spellings_lead_to_the_commonest_near_word(spark, misspelt):
    words = [word for word, n in misspelt.items() for _ in range(n)]
    random.Random(1).shuffle(words)
    texts = [" ".join(words[i::20]).replace("tt", "TT") for i in range(20)] + [None, "", " 12 - 3 "]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    known = {w: n for w, n in misspelt.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if one_apart(v, w)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if known[v] >= 2 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert len(form) > 10
    assert {tuple(row) for row in group_spellings(docs).collect()} == expected


def test_near_words_with_filters_too_large_for_one_broadcast(spark, misspelt):
    vocabulary = spark.createDataFrame([(w, n) for w, n in misspelt.items() if len(w) > 1], "word string, n long")
    words = sorted(w for w in misspelt if len(w) > 1)
    assert len(plan_filters({5: 100, 6: 100}, 64)) == 10  # each length in five slices
    found = [frozenset((row.word, row.other)) for row in near_words(vocabulary, filter_bytes=64).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {frozenset((a, b)) for a in words for b in words if a < b and one_apart(a, b)}


def test_spellings_of_an_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0


def test_licences_by_phrase_and_by_notice(spark):
    filler = "lorem ipsum dolor sit amet " * 30
    texts = {
        1: None, 2: "", 3: "All rights reserved. ALL-RIGHTS reserved",
        4: filler + "Released under the MIT License." + filler,
        5: filler + "licensed; under the apache LICENSE (version 2.0)",
        6: "the license of mit released under",  # the same words apart from one another
        7: "Licensed under CC BY-NC 4.0 " * 300, 8: "all rights", 9: "reserved general public license",
        10: "This work is licensed under the Apache Group terms, version 2.0",  # lacks the key phrase
    }
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in texts.items()], "doc_id long, text string, id string, n_words int")
    found = {row.doc_id: row for row in scan_licenses(docs.repartition(2)).collect()}
    assert {k: sorted({p.label for p in row.phrases}) for k, row in found.items() if row.phrases} == {
        3: ["reserved"], 7: ["cc-by"], 9: ["gpl"]}
    assert [p.start for p in found[3].phrases] == [0, 3] and len(found[7].phrases) == 300
    assert {k: {n.label for n in row.notices} for k, row in found.items() if row.notices} == {4: {"mit"}, 5: {"apache"}, 7: {"cc-by-nc"}}
    assert [(n.start, n.end) for n in found[4].notices] == [(150, 155)]
    assert all(0.99 < n.score <= 1.0001 for row in found.values() for n in row.notices)
    assert found[1].n_words == found[2].n_words == 0 and found[8].n_words == 2
    assert scan_licenses(docs.limit(0)).count() == 0


def test_a_notice_with_changed_words_scores_less(spark):
    notice = Notice("own", "must keep", "whoever copies this work must keep the names of all authors")
    docs = spark.createDataFrame([(1, "whoever copies our work must keep the names of all writers")], "doc_id long, text string")
    row = scan_licenses(docs, notices=[notice], phrases={}).first()
    assert [n.label for n in row.notices] == ["own"] and 0.4 < row.notices[0].score < 0.99
