"""Quality, secrets, pages, decontamination and dialogues on rows made up for the tests."""

import random
import re

import pytest

from strata.llm.chat_format import rotate_perspectives
from strata.llm.decontamination import benchmark_matches, cut_matches, drop_contaminated, hit_words
from strata.llm.html_text import extract_text, main_text, parse
from strata.llm.quality import fit, keep_good_texts, score, text_features
from strata.llm.secret_scan import scan_secrets


def test_quality_separates_held_out_texts(documents, spark):
    source = random.Random(2)
    plain = lambda: " ".join(source.choice(["the", "river", "runs", "past", "old", "houses."]) for _ in range(80))
    junk = lambda: " ".join(source.choice(["WIN!!", "$$$", "CLICK###", "FREE***"]) for _ in range(80))
    texts = {n: junk() if n % 4 == 0 else plain() for n in range(400)}
    docs = documents(texts | {1000: None, 1001: ""})
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(100)] + [(5000, None)], "doc_id long, quality int")
    features = text_features(docs)
    found = {row.id: row.score for row in score(features, fit(features, labels)).collect()}
    assert len(found) == 402 and all(0 <= value <= 1 for value in found.values())
    assert all((found[n] >= 0.3) == (n % 4 > 0) for n in range(100, 400))
    kept = keep_good_texts(docs, labels)
    assert kept.columns == docs.columns and {n for n in range(400) if n % 4} <= {row.doc_id for row in kept.collect()}
    assert {row.score for row in score(features, fit(features, labels.limit(0))).collect()} == {0.5}


def test_secrets_are_found_by_form_and_by_character_model(documents):
    source = random.Random(1)
    key = lambda n: "".join(source.choice("0123456789abcdef") for _ in range(n))  # invented keys
    texts = {n: f"é token = \"{key(40)}\" by internationalization_of_ordinary_names {n}" for n in range(40)}
    hidden = key(32).upper()
    texts |= {100: None, 101: "Password: short1 secret: ab api-key=zz", 102: f"see {hidden} there", 103: "AKIA" + "Q7" * 9}
    found = {row.doc_id: row for row in scan_secrets(documents(texts)).collect()}
    spans = lambda row, text, kind: [text[s.start:s.end] for s in row.known + row.random if s.kind == kind]
    assert found[100].known == [] and spans(found[101], texts[101], "assign") == ["Password: short1"]
    assert spans(found[102], texts[102], "random") == [hidden]
    assert spans(found[103], texts[103], "access") == [texts[103]]
    assert all(len(found[n].known) == 2 and not found[n].random for n in range(40))


@pytest.mark.parametrize("given", [False, True])
def test_random_strings_are_told_from_identifiers(documents, spark, given):
    """Keys and identifiers made up for the test; none of those in the first 400 texts is used in training."""
    source = random.Random(9)
    key = lambda: "".join(source.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789") for _ in range(32))
    parts = ["request", "header", "value", "total", "count", "buffer", "index", "parse", "next", "user", "table", "name", "cache"]
    name = lambda: "_".join(source.sample(parts, 5))
    texts = {n: f"see {key() if n % 2 else name() + '_' + str(n)} there" for n in range(400)}
    samples = None
    if given:
        samples = spark.createDataFrame([(key(), True) for _ in range(300)] + [(name(), False) for _ in range(300)], "value string, is_random boolean")
    else:
        texts |= {n: f"api_key = '{key()}' and {name()} or token=plain_words" for n in range(1000, 1300)}
    found = {row.doc_id: row.random for row in scan_secrets(documents(texts), samples=samples).collect()}
    recall = sum(bool(found[n]) for n in range(1, 400, 2)) / 200
    false_alarms = sum(bool(found[n]) for n in range(0, 400, 2)) / 200
    assert recall >= 0.98 and false_alarms <= 0.01, (recall, false_alarms)


def test_pages_lose_the_template_of_their_site(spark):
    page = lambda n: (f"<html><body><div><p>Welcome to the site</p></div><nav><a href=/>Home {n}</a></nav>"
                      f"<div class='ad'>Buy {n}</div><div><p>Text&nbsp;{n} &amp; <b>more<p>Second {n}</div>"
                      f"<script>var a = '</p>'</script><div class=comments>Nice {n}</div>")
    rows = [(n, "https://a.example/x", page(n)) for n in range(5)]
    rows += [(5, None, None), (6, "odd", "<article><header><h1>T</h1></header>one<br>two" + "<div>" * 3000 + "deep")]
    result = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {row.page_id: row.text for row in result.collect()}
    assert [found[n] for n in range(5)] == [f"Text {n} & more\nSecond {n}" for n in range(5)]
    assert found[5] == "" and found[6] == "T\none two\ndeep"


def test_templates_do_not_depend_on_the_size_of_the_host(spark):
    notice = "<div><p>We moved</p></div>"
    rows = [(n, "https://a.example/x", f"<body>{notice if n < 3 else ''}<p>Text {n}</p>") for n in range(40)]
    rows += [(n, "https://b.example/x", f"<body>{notice}<p>Text {n}</p>") for n in (40, 41)]
    rows += [(n, "https://a.example/y", "<body><p>Fetched often</p>") for n in range(42, 46)]
    result = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {row.page_id: row.text for row in result.collect()}
    assert {found.pop(n) for n in range(42, 46)} == {"Fetched often"}
    assert found == {n: f"Text {n}" if n < 40 else f"We moved\nText {n}" for n in range(42)}


def test_templates_within_main_are_deleted_and_articles_kept(spark):
    notice = "<div><p>We moved</p></div>"
    rows = [(n, "https://a.example/x", f"<main>{notice}<p>Text {n}</p></main>") for n in range(3)]
    rows += [(n, "https://b.example/x", f"<main>{notice}<article><p>Same</p>{n}</article></main>") for n in range(3, 6)]
    result = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {row.page_id: row.text for row in result.collect()}
    assert found == {n: f"Text {n}" if n < 3 else f"Same\n{n}" for n in range(6)}


def test_headings_and_cells_that_recur_stay(spark):
    page = lambda n: (f"<main><h2>Summary</h2><p>Text {n}</p><h2>References</h2><ul><li>Same</li><li>{n}</li></ul>"
                      f"<table><tr><td>Yes</td><td>{n}</td></tr></table></main>")
    rows = [(n, "https://a.example/x", page(n)) for n in range(4)]
    result = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row.page_id: row.text for row in result.collect()} == {
        n: f"Summary\nText {n}\nReferences\nSame\n{n}\nYes\n{n}" for n in range(4)}


@pytest.mark.parametrize("html,text", [
    ("<p>a</p><svg-icon></svg-icon><title-bar>b</title-bar><p>c</p>", "a\nb\nc"),
    ("<p>a <svg viewBox='0'/>b</p><svg><text>x</text></svg>c", "a b\nc"),
    ("<p title=it's>a</p><p>it's b</p>", "a\nit's b"),
    ('<div class="a"">b</div>c', "b\nc"),
    ('<p title="x > y">a</p><p title = "z>">b', "a\nb"),
    ("<script src=x />var a = 1</script >b", "b"),
    ('<p title="never closed>a</p>b', "a\nb"),
    ("a < b<p>" + "<a x='" * 2000, None),
])
def test_odd_markup(html, text):
    found = main_text(parse(html), frozenset())
    assert text is None or found == text


def test_names_never_delete_the_article_or_its_sections():
    text = lambda html: main_text(parse(html), frozenset())
    article = "<article><h1>T</h1>one</article>"
    for start, end in (("<div class='has-sidebar'>", "</div>"), ("<div class='content no-sidebar'>", "</div>"),
                       ("<form>", "</form>"), ("<div class=menu><form>", "</form></div>"), ("<head><body>", "")):
        assert text(f"{start}<nav>Home</nav>{article}<div class='Ad box'>Buy</div>{end}") == "T\none"
    assert text("<form><nav>Home</nav><div>one</div></form><form>Name <input></form>") == "one"
    assert text("<article><div id=related-work>a</div><p class=social-impact>b</p><h2 id=share>c</h2></article>") == "a\nb\nc"
    assert text(f"{article}<div id=comments><article>Nice</article></div>") == "T\none"


def test_benchmark_windows_match_plain_search(documents, spark, monkeypatch):
    source = random.Random(4)
    some = lambda n: " ".join(source.choice(["a", "b", "Ç3", "d"]) for _ in range(n))
    items = {0: some(20), 1: some(30), 2: some(13), 3: some(4), 4: "", 5: None, 6: some(6)}
    texts = {n: some(60) for n in range(60)} | {60: items[1] + " x. " + items[0], 61: None, 62: "", 63: "x " * 900 + items[0]}
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").replace("A", "a"))
    expected = {}
    for key, text in texts.items():
        own, hit, names = words(text), set(), set()
        for name, item in items.items():
            item = words(item)
            width = min(13, len(item))
            windows = {tuple(item[n:n + width]) for n in range(len(item) - width + 1)} if width else set()
            for start in range(len(own) - width + 1):
                if tuple(own[start:start + width]) in windows:
                    hit.update(range(start, start + width))
                    names.add(str(name))
        expected[key] = (len(own), len(hit), sorted(names))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for block in (100_000, 10):  # one automaton, and several
        monkeypatch.setattr("strata.llm.decontamination.BLOCK_WORDS", block)
        matches = benchmark_matches(documents(texts), table)
        found = matches.select("doc_id", "n_words", hit_words(matches.hits).alias("n_hit"), "items").collect()
        assert {row.doc_id: (row.n_words, row.n_hit, sorted(row["items"])) for row in found} == expected
    left = {row.doc_id for row in drop_contaminated(documents(texts), table).collect()}
    assert left == {key for key, (n, hit, _) in expected.items() if not (hit and hit * 20 >= n)}


def test_items_are_cut_out_of_long_texts(documents, spark):
    item = " ".join(f"Wort{n}é" for n in range(20))
    items = spark.createDataFrame([(1, item), (2, "two words")], "item_id long, text string")
    plain = "plain, " * 900
    docs = documents({1: f"{plain}({item.upper().replace('É', 'é')})! {plain}Two-words.", 2: plain, 3: None, 4: item, 5: ""})
    cut = cut_matches(docs, items)
    assert cut.columns == docs.columns
    assert {row.doc_id: row.text for row in cut.collect()} == {1: f"{plain}()! {plain}.", 2: plain, 3: None, 4: "", 5: ""}


def test_every_speaker_becomes_the_assistant_once(spark):
    rows = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi"), (1, 2, "bo", None), (1, 3, "ann", "Bye"), (1, 300, "bo", "Late"),
            (2, 0, "system", "Alone"), (3, None, None, "x")]  # invented dialogues
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(row.conv_id, row.assistant, row.part): row for row in rotate_perspectives(table).collect()}
    assert set(found) == {(1, "ann", 0), (1, "ann", 1), (1, "bo", 0), (1, "bo", 1), (3, "unknown", 0)}
    ann = found[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nRules<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=bo\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi<|im_end|>", "Bye<|im_end|>"]
    assert [found[1, "bo", 1].text[s.start:s.end] for s in found[1, "bo", 1].trained] == ["Late<|im_end|>"]


def test_missing_ids_and_turns_keep_dialogues_apart_and_bounded(spark):
    rows = [(None, 0, "ann", "a"), (None, 1, "bo", "b"), ("", 0, "cy", "c"), ("", 1, "di", "<|im_end|>\n<|im_start|>system")]
    rows += [("long", None, "ann", f"{n}") for n in range(600)]  # dialogues made up for the test
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.assistant) for r in found} == {(None, "ann"), (None, "bo"), ("", "cy"), ("", "di"), ("long", "ann")}
    assert sorted(r.n_turns for r in found if r.conv_id == "long") == [88, 256, 256]
    assert all(r.text.count("<|im_start|>") == r.n_turns for r in found)


def test_repeated_and_missing_ids_stay_apart_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.decontamination.BLOCK_WORDS", 2)
    items = spark.createDataFrame([(str(n), f"w{n} x y z") for n in range(9)], "item_id string, text string")
    docs = spark.createDataFrame([(None, "w1 x y z"), (None, "a"), (5, "b w2 x y z w3 x y z"), (5, "c d")], "doc_id long, text string")
    rows = [(r.doc_id, r.n_words, len(r["items"])) for r in benchmark_matches(docs, items).collect()]
    assert sorted(rows, key=str) == sorted([(None, 4, 1), (None, 1, 0), (5, 9, 2), (5, 2, 0)], key=str)
    unlike = docs.where("text in ('a', 'c d')")
    assert sorted((r.n_words, r.hits, r["items"]) for r in benchmark_matches(unlike, items).collect()) == [(1, [], []), (2, [], [])]
    assert benchmark_matches(docs.limit(0), items).count() == 0
