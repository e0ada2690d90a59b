"""The training-data operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from paddock.llm import (decontamination, exact_substrings, language_id, near_duplicates, page_text,
                         source_mix, token_count, url_filter, vector_search)

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choice("abcdefghijklmnop") for _ in range(RANDOM.randrange(2, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def changed(text, n):
    words = text.split()
    for i in RANDOM.sample(range(len(words)), n):
        words[i] = "changed"
    return " ".join(words)


def documents(spark, texts):
    """Rows with null and empty texts, and columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate([*texts, None, "", " \n "])]
    return spark.createDataFrame(rows, "doc_id long, text string, place string, id int")


@pytest.mark.parametrize("crowd", [2, 20_000])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(exact_substrings, "CROWD", crowd)
    base = prose(60)
    texts = ["a" * 250, "ab" * 90, base, base, "x" + base[20:160] + "y", changed(base, 3), (base[:130] + "|") * 3, "é" * 80]
    docs = documents(spark, texts)
    seen, want = set(), {}
    for row in docs.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[row.doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    got = exact_substrings.digest(exact_substrings.remove_repeats(docs)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_a_repeated_row_keeps_its_text_once(spark):
    text = prose(60)
    docs = spark.createDataFrame([(1, text, 9), (1, text, 9), (2, prose(60), 9)], "doc_id long, text string, n_chars long")
    got = exact_substrings.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, len(text)), (2, 0)]
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id, r.text == text) for r in docs.collect()) == [(1, True), (2, False)]


def test_differing_passages_of_a_crowded_gram_travel_alone(spark, monkeypatch):
    monkeypatch.setattr(exact_substrings, "CROWD", 50)
    sizes, settle = spark.sparkContext.accumulator(0), exact_substrings._settle

    def counted(table):
        sizes.add(len(table["text"].drop_null()))
        return settle(table)

    monkeypatch.setattr(exact_substrings, "_settle", counted)
    line = prose(12)[:60]
    texts = [prose(30) + " " + line + " " + prose(30) for _ in range(300)]
    got = exact_substrings.remove_repeats(documents(spark, texts)).collect()
    assert all(r.n_removed == 0 for r in got) and sizes.value < 300


def test_near_duplicates_share_a_group(spark):
    base = prose(300)
    docs = documents(spark, [prose(300), base, prose(200), changed(base, 3), base, base.upper(), prose(3)])
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: 1 if i in (1, 3, 4, 5) else i for i in range(10)}


def test_leaks_are_found_in_long_texts_only_where_held(spark):
    items = [(1, prose(20)), (2, prose(50)), (3, None), (4, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [prose(3000) + " " + items[0][1] + " " + prose(2000), prose(500), items[1][1], "two words"]
    got = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 1), (2, 2)]


def test_items_of_five_words_are_found_in_long_texts(spark):
    items = [(i, prose(5)) for i in range(150)]
    texts = [prose(100) + " " + item + " " + prose(100) for _, item in items]
    got = decontamination.find_leaks(documents(spark, texts),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(150)]


def test_mix_meets_targets(spark):
    rows = [(i, prose(RANDOM.randrange(1, 200)), "abcd"[min(i % 10, 3)] if i % 11 else None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "zz")], "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs).toPandas()
    per = got.merge(docs.toPandas()[["doc_id", "source"]], on="doc_id").groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(got) == 402 and (got["taken"] <= 3 * got["size"]).all()
    assert per["target"].sum() == pytest.approx(per["size"].sum())
    assert (per["target"] <= 3 * per["size"] + 1e-6).all()
    assert ((per["taken"] - per["target"]).abs() <= 0.02 * per["target"] + 5).all()


def test_language_is_read_from_the_text(spark):
    sounds = {"one": "abcde", "two": "vwxyz"}
    rows = [(i, "".join(RANDOM.choice(sounds[lang] + " ") for _ in range(300)), lang)
            for i, lang in enumerate(["one", "two"] * 40)]
    rows += [(100, None, "one"), (101, "12 34", "one"), (102, "abc cab", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.predict_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:80])
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und", "und", "one"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_top_k_matches_brute_force(spark):
    vectors = [[RANDOM.choice([-0.5, 0.25, 0.1]) for _ in range(4)] for _ in range(300)]
    rows = [*enumerate(vectors), (500, None), (600, [1.0, None, 0.0, 0.0]), (700, [float("nan")] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    ints = np.floor(1024 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 300, 100):
        best = sorted((-int(ints[q] @ ints[c]), c) for c in range(300) if c != q)[:10]
        want += [(q, n + 1, c, -s) for n, (s, c) in enumerate(best)]
    assert sorted(map(tuple, vector_search.exact_top_k(df, lambda i: i % 100 == 0).collect())) == want


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = token_count._tokenizer(path)
    texts = [prose(40), "It's <|endoftext|> 12 é ́a!!", "x" * 300]
    got = {r.doc_id: r.n_tokens for r in token_count.count_tokens(documents(spark, texts), path).collect()}
    def count(text):
        return len(tokenizer.encode(text, add_special_tokens=False))

    assert got == {**{i: count(t) for i, t in enumerate(texts)}, 3: 0, 4: 0, 5: count(" \n ")}
    for text in [prose(400), *texts]:
        assert token_count.spliced_count(tokenizer, text, chunk=60, overlap=8) == count(text)


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("net", "/y", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://A.com/x/1?q": ("a.com/x/", "block"), "https://b.a.com/z": ("com/", "allow"),
            "http://ba.com/x/": ("com/", "allow"), "http://q.net/yes": ("net/y", "block"),
            "http://q.net/no": (None, "allow"), "http://a.com": (None, "allow"), "a.com/x/": (None, "allow")}
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {**dict(enumerate(urls.values())), 99: (None, "allow")}


def test_page_text(spark):
    html = ('<body><nav><a href="/">Home</a></nav><div class="ad">Buy this now.</div><article><h1>A &amp; B</h1>'
            "<p>One  two\nthree.<p>Four <b>five</b>.</article><div class='comments'><p>Nice, thank you.</p></div>"
            "<footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(pages).collect()}
    assert got == {1: ("A & B\nOne two three.\nFour five.", 31), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("start", ["<body>", "", "<head><body>", "<html><body>"])
def test_page_text_after_an_unclosed_head(start):
    html = f"<html><head><title>Name</title><meta charset=utf-8>{start}<article><p>One two three.</p></article>"
    assert page_text.trained_model().content(html) == ["One two three."]


@pytest.mark.parametrize("html, want", [
    ("<article><h1>Mills</h1><aside class='notice'>The office is closed today.</aside><p>The mill was built of oak, and "
     "ground corn for three villages.</p><form><label>Your mail</label><input></form></article>",
     ["Mills", "The mill was built of oak, and ground corn for three villages."]),
    ("<body><h1>Mills</h1><p>The mill was built of oak.</p><p>It stands.</p></body>",
     ["Mills", "The mill was built of oak.", "It stands."]),
    ('<script data-main="js/app"></script><article data-main="x"><p>One two.</p><![x y]><p>Three.</p></article>',
     ["One two.", "Three."]),
    ("<div>" * 20_000 + "</section>" * 20_000, []),
])
def test_pages_of_odd_form(html, want):
    assert page_text.trained_model().content(html) == want


def test_leaks_of_items_without_an_id(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 1)
    items = [(None, prose(20)), (7, prose(20)), (7, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_leaks(documents(spark, [text for _, text in items[:2]]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, None), (1, 7)}


@pytest.mark.parametrize("block_bytes, sent_rows", [(4 << 20, 1_000_000), (9000, 0)])
def test_groups_match_a_comparison_of_all_texts(spark, monkeypatch, block_bytes, sent_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(near_duplicates, "SENT_ROWS", sent_rows)
    # Families of pages on one template: most pairs are just below or just above the bound.
    texts = [changed_apart(base, RANDOM.randrange(1, 9)) for base in (prose(150), prose(200)) for _ in range(70)]
    texts += [texts[3], texts[3].upper(), texts[80], prose(2), prose(20_000)]
    shingles = [near_duplicates.Shingles(pa.array([*texts]))]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in np.flatnonzero(shingles[0].similarity(i, np.arange(len(texts))) >= near_duplicates.SIMILARITY):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < 140
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: group[i] if i < len(texts) else i for i in range(len(texts) + 3)}


def changed_apart(text, n):
    words = text.split()
    for i in RANDOM.sample(range(0, len(words), 6), n):
        words[i] = f"changed{RANDOM.random()}"
    return " ".join(words)


def test_similarity_is_counted_on_the_texts():
    base = prose(400)
    texts = [base, *(changed(base, n) for n in (3, 6, 9, 12, 15, 18))]

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    want = [len(shingles(base) & shingles(t)) / len(shingles(base) | shingles(t)) for t in texts]
    got = near_duplicates.similarities(pa.array([base] * len(texts)), pa.array(texts))
    assert got == pytest.approx(want)


def test_documents_below_the_bound_stay_apart(spark):
    bases = [prose(300) for _ in range(16)]
    # Eight changes far apart touch 40 of 296 shingles: a similarity of 256 / 336.
    others = [" ".join("changed" + str(i) if i % 36 == 10 and i < 280 else w for i, w in enumerate(b.split()))
              for b in bases]
    got = near_duplicates.near_duplicate_groups(documents(spark, bases + others)).collect()
    assert all(r.group_id == r.doc_id for r in got)
