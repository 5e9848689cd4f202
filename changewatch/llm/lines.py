"""Removal of lines that many documents share, such as menus, notices and signatures.

Only hashes of lines are compared. They are dealt out by ranges of the hash and sorted by document and
position, so that one pass over a sorted range meets a line's documents one after another, the surviving one
first. What comes back is a bitmap for each document that loses lines; texts are touched only to apply it.

Everything is DataFrame functions. A line that holds more than a task's fair share of all rows is dealt over
several ranges by document. Such lines are fewer than tasks, so their totals can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch.llm.common import cut_lineage, table

#: Characters (after stripping) that a line must have, and documents that must hold it, to be removed.
MIN_CHARS, MIN_DOCUMENTS = 40, 5
_BLANKS = " \t\n\x0b\f\r"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    """A string for hashing, equal for texts that differ only in the case of A-Z.

    Each UTF-8 byte is read as a Latin-1 letter. That also changes the first bytes of some other letters,
    but the number of bytes after them still tells which they were.
    """
    return F.lower(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"))


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines that `docs` (doc_id, text) should lose: one row per document that loses any.

    A line's key is the line stripped of blanks, with A-Z in lower case. Keys of at least `min_chars`
    characters that at least `min_documents` documents hold stay only in the largest doc_id that holds them.
    Rows with equal doc_id count as one document, and so do all rows without one, which never win.

    Returns doc_id, text_id (a hash of the text, for rows with equal doc_id) and shared, an array of structs
    (word, bits): bit i of a word stands for line 64 * word + i. Words without a shared line are left out.
    """
    placed = docs.select("doc_id", _text_id("text").alias("text_id"), F.posexplode(_lines("text")).alias("place", "line"))
    line = F.btrim("line", F.lit(_BLANKS))
    key = _ascii_lower(line)
    rows = cut_lineage(placed.where(F.length(line) >= min_chars).select(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"), "doc_id", "text_id", "place"))

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tops = rows.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(a, {tasks}, {8 * tasks})").alias("tops"))
    often = tops.select(F.explode("tops").alias("top"), "n").selectExpr("top.item AS a", f"int(top.count * {tasks} div n) + 1 AS parts").where("parts > 1")
    often = F.broadcast(cut_lineage(often))
    totals = rows.join(often, "a", "left_semi").groupBy("a", "b", "doc_id").agg(F.lit(1).alias("one"))
    totals = F.broadcast(totals.groupBy("a", "b").agg(F.count("*").alias("all_holders"), F.max("doc_id").alias("all_last")))

    dealt = rows.join(often, "a", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))))
    order = ["a", "b", "part", F.desc("doc_id"), "place"]
    ranges = dealt.drop("parts").repartitionByRange("a", "b", "part").sortWithinPartitions(*order)
    run = Window.partitionBy("a", "b", "part")
    met = ranges.withColumn("holder", F.dense_rank().over(run.orderBy(F.desc("doc_id"))))
    met = met.withColumns({"holders": F.max("holder").over(run), "last": F.max("doc_id").over(run)}).join(totals, ["a", "b"], "left")
    lost = met.where((F.coalesce("all_holders", "holders") >= min_documents) & ~F.col("doc_id").eqNullSafe(F.coalesce("all_last", "last")))

    bits = lost.select("doc_id", "text_id", F.expr("place div 64").cast("int").alias("word"), F.expr("shiftleft(1L, place % 64)").alias("bit"))
    words = bits.repartition("doc_id", "text_id").groupBy("doc_id", "text_id", "word").agg(F.bit_or("bit").alias("bits"))
    return words.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("shared"))


def _text_id(text: str) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


#: The words of a bitmap with those that were left out, so that each is found by its number.
_ALL_WORDS = """flatten(transform(shared, (w, i) -> concat(
    array_repeat(0L, w.word - if(i = 0, 0, shared[i - 1].word + 1)), array(w.bits))))"""


def without_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`docs` without the lines that `shared_lines` finds in them, and two columns more.

    `text` keeps its other lines, joined by line feeds; a null text is one empty line and becomes empty.
    `n_lines` counts the lines before and `n_dropped` those that went. No document goes, and all other
    columns stay, but for any with one of these two names, which are replaced.
    """
    names = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    rows = docs.select("doc_id", "text", F.struct(*names).alias("row"))
    shared = shared_lines(docs, min_chars, min_documents).withColumnRenamed("doc_id", "holder")
    same = rows.doc_id.eqNullSafe(shared.holder) & (_text_id("text") == shared.text_id)
    found = rows.join(shared, same, "left").withColumn("shared", F.expr(_ALL_WORDS))
    kept = F.expr("filter(split(text, '\n'), (line, i) -> getbit(coalesce(get(shared, i div 64), 0L), i % 64) = 0)")
    text = F.when(F.col("shared").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return found.select(
        *(text.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in names),
        F.size(_lines("text")).cast("long").alias("n_lines"),
        F.coalesce(F.expr("aggregate(shared, 0L, (n, bits) -> n + bit_count(bits))"), F.lit(0)).alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Of every document: its lines, how many are dropped as shared, and a digest of what stays."""
    kept = without_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What `document_lines` returns, in DuckDB's SQL over `documents`.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, place, lines[place] AS line,
        translate(trim(lines[place], E' \t\n\x0b\f\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, string_split(coalesce(text, ''), E'\n') AS lines FROM documents), unnest(range(1, len(lines) + 1)) AS places(place)
), shared AS (
    SELECT key, max(doc_id) AS last FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> last) AS n_dropped,
    sha256(coalesce(string_agg(line, E'\n' ORDER BY place) FILTER (last IS NULL OR doc_id = last), '')) AS kept_sha256
FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id
"""
