"""Lines that documents share, against SQL and against going through the documents one by one."""

import random
import re
from hashlib import sha256

import duckdb
import pytest

from changewatch.llm.lines import DOCUMENT_LINES_SQL, document_lines, shared_lines, without_shared_lines


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, dataset):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/{dataset}/documents.parquet')")
    got = sorted(map(tuple, document_lines(spark, f"{data_root}/{dataset}").collect()))
    assert got == sorted(con.execute(DOCUMENT_LINES_SQL).fetchall())
    assert sum(row[2] for row in got) > 100


def plain(rows, min_chars, min_documents):
    """For each row: its text without shared lines, and how many lines went."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    lost = lambda doc, k: len(k) >= min_chars and len(holders[k]) >= min_documents and doc != max(holders[k] - {None})
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not lost(doc, key(line))]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_odd_documents(spark):
    random.seed(6)
    menu = "Home | News | Über uns | Contact"
    pool = [menu, f" \t{menu.upper()}\r", menu.replace("Ü", "ü"), "short", "", "  ", "日本語の長い行" * 3, "ÀÉ àé" * 4, *(f"line number {i} of all lines" for i in range(300))]
    rows = [(doc, "\n".join(random.choices(pool, [60, 20, 20, 9, 9, 9, 9, 9, *[1] * 300], k=random.choice([1, 4, 40])))) for doc in range(150)]
    rows += [(3, menu), (3, menu), (150, None), (151, ""), (152, "\n"), (153, "\n".join([menu] * 500 + pool * 20)), (None, menu), (None, f"x\n{menu}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("'kept' AS a", "*", "1 AS part", "-1 AS n_lines", "2 AS shared")
    found = without_shared_lines(docs, 20, 4)
    assert found.columns == ["a", "doc_id", "text", "part", "shared", "n_lines", "n_dropped"]
    got = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in found.collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(got, key=order) == sorted(plain(rows, 20, 4), key=order)


def test_bitmaps_leave_out_words_without_shared_lines(spark):
    shared = "a line that all of these documents hold"
    rows = [(doc, "\n".join(shared if i in (1, 700) else f"{doc} {i}" for i in range(900))) for doc in range(5)]
    found = {row.doc_id: row.shared for row in shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), 20, 5).collect()}
    assert found == {doc: [(0, 2), (10, 1 << 60)] for doc in range(4)}


def test_no_documents(spark):
    assert without_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digest_of_an_empty_document(spark, tmp_path):
    spark.createDataFrame([(1, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(row) for row in document_lines(spark, str(tmp_path)).collect()] == [(1, 1, 0, sha256(b"").hexdigest())]
