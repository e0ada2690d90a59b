"""All stages of the corpus pipeline on rows made up for the test, with odd ones and clashing column names."""

import random

import corpus_pipeline
from paddock.session import scratch_path

WORDS = {"en": "the house and water with many people from small towns over rivers".split(),
         "de": "das haus und wasser mit vielen leuten aus kleinen städten über flüsse".split()}
EXTRA = "score double, copies int, cleaned string, `a.b` int, lang_pred string"


def test_all_stages(spark):
    dice = random.Random(4)

    def prose(lang, n):
        return " ".join(dice.choice(WORDS[lang]) + dice.choice(["", "s", "en", "er"]) for _ in range(n))
    items = [(1, prose("en", 40)), (None, prose("en", 30)), (2, None)]
    texts = {i: (prose(lang, 120), lang) for i, lang in enumerate(["en", "de"] * 30)}
    texts[60] = (texts[3][0], "de")                                   # a copy
    texts[61] = (texts[5][0].replace(" und ", "  UND ", 1), None)      # a near copy without a language
    texts[62] = (prose("en", 60) + " " + items[0][1], "en")            # holds a benchmark item
    texts |= {63: (None, "en"), 64: ("", "en"), 65: ("12 34", None)}
    rows = [(i, text, lang, f"s{i % 3}" if i % 7 else None, len(text or ""), 0.5, 7, "c", i, "p")
            for i, (text, lang) in texts.items()]
    rows.append(rows[8])                                              # a row that occurs twice
    root = scratch_path(spark, "corpus")
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    got = corpus_pipeline.run(spark, root).collect()
    assert got and got[0].asDict().keys() == {*docs.columns, "copies_"}
    ids = [r.doc_id for r in got]
    assert len(ids) == len(set(ids)) and not {60, 61, 62, 63, 64, 65} & set(ids)
    for r in got:
        assert (r.text, r.lang) == texts[r.doc_id]
        assert (r.score, r.copies, r.cleaned, r["a.b"], r.lang_pred) == (0.5, 7, "c", r.doc_id, "p") and r.copies_ >= 1


def test_repeated_text_is_cut_and_other_columns_stay(spark):
    passage = "".join(chr(97 + (i * i + i // 26) % 26) for i in range(150))
    rows = [(1, f"one é {passage}", 0, 5), (2, f"two {passage} éé", 0, 6), (3, passage, 0, 7), (4, None, 0, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, `a.b` int")
    got = corpus_pipeline.cut_repeated_text(spark, docs, "")
    assert got.columns == docs.columns
    # The space before the passage is shared as well.
    assert sorted(map(tuple, got.collect())) == [(1, rows[0][1], 156, 5), (2, "two éé", 6, 6)]


def test_empty_tables(spark):
    root = scratch_path(spark, "corpus")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    assert corpus_pipeline.run(spark, root).collect() == []
