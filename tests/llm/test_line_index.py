"""The line index against counts of all lines, on lines made up for the test."""

import random
import re

import numpy as np
import pytest

from paddock.llm import line_index
from paddock.llm.line_index import LineIndex
from paddock.session import scratch_path


def key(line):
    stripped = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]+", lambda m: m.group().lower(), stripped)


def expected(indexed, texts, least):
    held = {}
    for text in indexed:
        for line in {key(x) for x in (text or "").split("\n")} - {""}:
            held[line] = held.get(line, 0) + 1
    out = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if held.get(key(x), 0) < least]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def corpus(n=150):
    dice = random.Random(11)
    lines = [f"Made-up line {i} É" for i in range(40)]
    texts = ["\n".join(dice.choice([" {}\t", "{}", "\r{}\x0b", "{} "]).format(dice.choice([str.upper, str])(line))
                       for line in dice.choices(lines, [1 / (i + 1) for i in range(40)], k=4)) for _ in range(n)]
    return [*texts, None, "", "\n\n", " \n\xa0\n", lines[0] + "\n" + "x" * 100_000, "\n".join(lines * 300)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, b"") for i, t in enumerate(texts)], "doc_id long, text string, n int, line binary")


@pytest.mark.parametrize("sent_bytes", [64 << 20, 0])
def test_documents_join_and_leave(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(line_index, "SENT_BYTES", sent_bytes)
    monkeypatch.setattr(line_index, "SHARD_LINES", 5)
    first, second = corpus(), corpus(20)[:20] + ["Made-up line 39 é\nmade-up line 39 É"] * 12
    folder = scratch_path(spark, "lines")
    index = LineIndex(spark, folder, least=12)
    both = first + second
    index.insert(frame(spark, first))
    assert [tuple(r) for r in index.clean(frame(spark, first)).orderBy("doc_id").collect()] == expected(first, first, 12)
    index.insert(frame(spark, second))
    assert [tuple(r) for r in index.clean(frame(spark, both)).orderBy("doc_id").collect()] == expected(both, both, 12)
    # A later session goes on from the folder, and lines come back once documents leave.
    later = LineIndex(spark, folder, least=12)
    later.delete(frame(spark, second))
    later.delete(frame(spark, first[:75]))
    left = first[75:]
    assert [tuple(r) for r in later.clean(frame(spark, left)).orderBy("doc_id").collect()] == expected(left, left, 12)
    assert expected(left, left, 12) != expected(first, left, 12)
    with pytest.raises(ValueError, match="not in the index"):
        later.delete(frame(spark, ["never seen"]))
    assert [tuple(r) for r in later.clean(frame(spark, left)).orderBy("doc_id").collect()] == expected(left, left, 12)


def test_an_empty_table(spark):
    index = LineIndex(spark, scratch_path(spark, "lines"))
    assert index.clean(frame(spark, ["a"])).first().text == "a"
    index.insert(frame(spark, []))
    assert index.clean(frame(spark, [])).collect() == []


def test_lines_that_filters_take_for_shared_ones_stay(spark, monkeypatch):
    monkeypatch.setattr(line_index, "contains", lambda filters, lines: np.ones(len(lines), dtype=bool))
    index = LineIndex(spark, scratch_path(spark, "lines"), least=3)
    docs = frame(spark, ["common\nrare"] + ["common"] * 3)
    index.insert(docs)
    assert [r.text for r in index.clean(docs).orderBy("doc_id").collect()] == ["rare", "", "", ""]


def test_a_full_filter_finds_all_it_was_given():
    rng = np.random.default_rng(2)
    lines = [rng.bytes(32) for _ in range(line_index.SHARD_LINES)]
    slots = np.zeros((line_index.BUCKETS, line_index.SLOTS), np.uint32)
    _, prints, first, second = line_index.places(lines, 1)
    for p, a, b in zip(prints, first.tolist(), second.tolist()):
        line_index.insert(slots, p, a, b)
    assert line_index.contains(slots[None], lines).all()
    for p, a, b in zip(prints[::2], first[::2].tolist(), second[::2].tolist()):
        line_index.remove(slots, p, a, b)
    found = line_index.contains(slots[None], lines)
    assert found[1::2].all() and found[::2].sum() < 3
