"""The corpus pipeline's stages on rows that repeat, and benchmark items with inconsistent values.

All texts are made up for the tests.
"""

import random

import pytest

from sessionlens.llm import decontamination, linededup

corpus_pipeline = pytest.importorskip("corpus_pipeline")

random.seed(9)
WORDS = ["".join(random.choice("abcdefghij") for _ in range(random.randint(3, 7))) for _ in range(500)]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        docs = out.checkpoint()
    return sorted((r["doc_id"], r["text"]) for r in docs.collect())


def test_repeated_rows_keep_the_first_copy(spark):
    texts = [prose(80, k) for k in range(6)] + [f"{prose(20, 50)}\n{prose(60, 0)}", "", None, prose(80, 3)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    once = _kept(spark, rows)
    assert [i for i, _ in once] == [0, 1, 2, 3, 4, 5, 6, 7]  # 8 is as empty as 7, 9 a copy of 3
    assert _kept(spark, rows + rows) == once


def test_names_of_a_passage_have_one_counterpart_each(spark):
    item = "Tom has 5 red apples in the old basket. Later Tom buys 3 more of them at the market, and then Tom gives 2 away to a friend. How many apples are left now?"

    def ask(names, numbers):
        parts = item.replace("Tom", "{}").format(*names)
        for old, new in zip("532", numbers, strict=True):
            parts = parts.replace(f" {old} ", f" {new} ")
        return f"{prose(30, 1)}. {parts} {prose(30, 2)}"

    texts = [ask(["Anna"] * 3, ["8", "6", "7"]), ask(["Anna", "Bruno", "Carla"], ["5", "3", "2"]), ask(["Tom"] * 3, ["5", "3", "2"]), f"{ask(['Anna'] * 3, '869')}\n{ask(['Bruno'] * 3, '978')}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contained_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["doc_id"]: r["changed"] for r in found.collect()} == {0: True, 2: False, 3: True}


def test_line_dedup_counts_runs_of_all_documents(spark, monkeypatch):
    count, counted = linededup.run_counts, []

    def counting(docs, text_col):
        counts = count(docs, text_col)
        counted.append(int(counts.sum()))
        return counts

    monkeypatch.setattr(linededup, "run_counts", counting)
    docs = spark.range(11_000).selectExpr("id as doc_id", "concat('only line ', id) as text")
    assert corpus_pipeline.drop_repeated_lines(spark, docs, "").count() == 11_000 and counted == [11_000]
