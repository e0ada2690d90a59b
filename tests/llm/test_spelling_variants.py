"""Spelling variants against a comparison of all words, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from paddock.llm import spelling_variants as variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def texts():
    dice = random.Random(3)
    words = ["".join(dice.choice("abcé") for _ in range(dice.randrange(5, 10))) for _ in range(300)]
    out = [" ".join(dice.choices(words, [1 / (i + 1) for i in range(300)], k=60)) for _ in range(200)]
    # A chain of forms, ties between forms, anagrams, upper case, and letters outside A to Z.
    chain = ["planets " * 700, "planetz " * 140, "planetzz " * 28, "planettzz " * 5]
    ties = ["borrow " * 5, "barrow " * 25, "burrow " * 25, "listen silent " * 9, "ÉCLAIRS éclairs Éclairs " * 9]
    return [*out, *chain, *ties, None, "", "12 ,,", "short " * 9, "a" * 5000 + " " + "long " * 20_000]


@pytest.mark.parametrize("cell_words, leaf_words", [(20_000, 256), (16, 4)])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, cell_words, leaf_words):
    monkeypatch.setattr(variants, "CELL_WORDS", cell_words)
    monkeypatch.setattr(variants, "LEAF_WORDS", leaf_words)
    rows = [(t, "x", i) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[0]], "text string, word string, n int")
    got = {tuple(r) for r in variants.spelling_variants(docs).collect()}
    want = expected([*texts(), texts()[0]])
    assert got == want
    assert ("planettzz", "planetzz", "planets", 5, 1, 28) in got
    assert any(form == "barrow" for word, form, *_ in got if word == "borrow")


def test_no_texts_give_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert variants.spelling_variants(docs).collect() == []
    assert variants.spelling_variants(spark.createDataFrame([(None,)], "text string")).collect() == []


def test_cells_are_laid_out_from_a_sample(spark, monkeypatch):
    monkeypatch.setattr(variants, "CELL_WORDS", 16)
    monkeypatch.setattr(variants, "SAMPLE_WORDS", 40)
    docs = spark.createDataFrame([(t,) for t in texts()], "text string")
    assert {tuple(r) for r in variants.spelling_variants(docs).collect()} == expected(texts())
