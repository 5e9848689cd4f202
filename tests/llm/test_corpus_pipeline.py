"""Each stage of the corpus pipeline on small tables with odd rows."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

random.seed(12)
WORDS = ["".join(random.choices("abcdefghiklmnoprstu", k=random.randint(2, 9))) for _ in range(3_000)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


def row(doc_id, text, source="web"):
    return doc_id, text, "en", source, len(text or "")


@pytest.fixture
def folder(spark, tmp_path):
    """Junk has quality 0, prose 1; one benchmark question."""
    labels = [(i, i % 2, 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    question = "a train leaves the station at nine and travels to the harbour with an even speed how long does it take"
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), question


def docs_of(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).selectExpr("*", "'more' AS rejected_id", "1 AS component")


#: Repeated doc_id with another text and source, null ids, null and empty texts.
ODD = [row(900, prose(80), "a"), row(900, prose(80), "b"), row(None, prose(80)), row(901, None), row(902, ""), (903, prose(80), None, None, None)]


def same_rows(found, rows):
    assert Counter(tuple(r)[:5] for r in found.collect()) == Counter(rows)


def test_quality(spark, folder):
    junk = lambda: " ".join(random.choices(["$$$", "click", "!!!", "win", "0x0"], k=80))
    rows = [row(i, prose(80) if i % 2 else junk()) for i in range(200)]
    found = pipeline.keep_good(spark, docs_of(spark, rows + ODD), folder[0])
    kept = {r.doc_id for r in found.collect()}
    assert found.columns[:5] == [c.split()[0] for c in COLUMNS.split(", ")] and "component" in found.columns
    assert {i for i in range(200) if i % 2} <= kept and not {i for i in range(200) if i % 2 == 0} & kept and {900, 903, None} <= kept


def test_near_copies(spark, folder):
    text = prose(200)
    rows = [row(5, text), row(6, text + " more"), row(7, text.upper()), *ODD]
    same_rows(pipeline.keep_one_of_each_group(spark, docs_of(spark, rows), folder[0]), [rows[0], *ODD])


def test_repeated_passages(spark, folder):
    passage = prose(60)
    rows = [row(5, f"{prose(40)} {passage}"), row(6, f"start {passage} end"), row(7, passage), *ODD]
    found = pipeline.remove_repeated_passages(spark, docs_of(spark, rows), folder[0])
    same_rows(found.where("doc_id <> 6 or doc_id is null"), [rows[0], *ODD])
    assert [(r.text.split()[0], r.text.split()[-1], r.n_chars == len(r.text)) for r in found.where("doc_id = 6").collect()] == [("start", "end", True)]


def test_benchmark(spark, folder):
    rows = [row(5, f"{prose(40)} {folder[1]} {prose(40)}"), *ODD]
    same_rows(pipeline.remove_benchmarks(spark, docs_of(spark, rows), folder[0]), ODD)


def test_mixture(spark, folder):
    same_rows(pipeline.mix_sources(spark, docs_of(spark, ODD), folder[0]), ODD)


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_no_documents(spark, folder, name):
    assert dict(pipeline.STAGES)[name](spark, docs_of(spark, []), folder[0]).count() == 0


def test_whole_run(spark, folder):
    rows = [row(i, prose(80) if i % 2 else "$$$ click " * 40, f"s{i % 3}") for i in range(200)]
    spark.createDataFrame(rows + ODD, COLUMNS).write.parquet(f"{folder[0]}/documents.parquet")
    found = pipeline.run(spark, folder[0])
    assert found.where("doc_id < 200").count() == 100
    stored = os.path.dirname(found.inputFiles()[0].removeprefix("file://"))
    assert os.listdir(os.path.dirname(stored)) == ["source_mixture"]
