"""Benchmark decontamination: finds test questions in documents, also with other numbers, names or units.

Texts are brought to templates: each run of numbers or of capitalised words and each unit of measure
becomes a typed placeholder. Windows of eight template words, and five for short questions, start at every
word of the documents and of the benchmark and are joined by hash. Where a run of equal windows begins, the
whole question is aligned with the document, which may have words more or less: most of its template has to
match, and each old value must have one new value. Two numbers or units may become the same, but two names
may not, as that changes who or what the question is about. Questions that
are too short for this or mostly values are searched word for word.

Everything is DataFrame functions; the benchmark's windows are broadcast while they are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import table

#: Words of a window, and of a second kind for questions too short for a long one on either side of a changed word.
WINDOW, SHORT_WINDOW = 8, 5
#: Words of a window of either kind that have to be no placeholders.
LITERAL, SHORT_LITERAL = 4, 3
#: Share of a question's template that a document has to hold.
COVERAGE = 0.8
#: Words that a document may have more or less between a window and another part of the question.
DRIFT = 4
#: Most windows of a benchmark that are broadcast.
BROADCAST_WINDOWS = 200_000

UNITS = (
    "mm cm m km inch inches feet foot miles mile g kg mg pounds pound tons ton ml l litres litre liters liter seconds second "
    "minutes minute hours hour days day weeks week months month years year dollars dollar euros euro cents cent percent degrees degree"
).split()

_BETWEEN = r"[\s\p{Punct}\u2010-\u206F\u3000-\u303F\uFF01-\uFF0F\uFF1A-\uFF20]+"
#: Characters of scripts without spaces (Thai, Lao, Burmese, Khmer, kana, Han), each of which is a word.
_LONE = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
_NUMBER, _NAME, _UNIT = "0", "A", "%"


def _words(text: str) -> Column:
    spaced = F.when(F.octet_length(text) > F.length(text), F.regexp_replace(text, _LONE, " $1 ")).otherwise(F.col(text))
    return F.filter(F.split(F.coalesce(spaced, F.lit("")), _BETWEEN), lambda word: word != "")


def _template(word: Column) -> Column:
    first = F.ascii(word)
    return (
        F.when(first.between(97, 122) & ~word.isin(UNITS), word)
        .when(first.between(65, 90) | first.between(192, 222), _NAME)
        .when(first.between(48, 57), _NUMBER)
        .when(word.isin(UNITS), _UNIT)
        .otherwise(word)
    )


def _singular(unit: Column) -> Column:
    return F.when(unit == "feet", "foot").when(unit == "inches", "inch").otherwise(F.regexp_replace(unit, "s$", ""))


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _starts(template: Column) -> Column:
    """Where the words of a template start, each run of numbers or of names being one."""
    inner = lambda word, i: word.isin(_NUMBER, _NAME) & (i > 0) & (word == F.get(template, i - 1))
    return F.filter(F.transform(template, lambda word, i: F.when(~inner(word, i), i)), lambda i: i.isNotNull())


def _token(words: Column, starts: Column, i: Column) -> Column:
    """The `i`-th run: its words and their template; null outside of the text."""
    start, stop = F.get(starts, i), F.coalesce(F.get(starts, i + 1), F.size(words))
    return F.when(start.isNotNull(), F.struct(F.slice(words, start + 1, stop - start).alias("words"), _template(F.get(words, start)).alias("template")))


def _hashes(words: Column, size: Column | int) -> Column:
    """A hash of the `size` words from each word on; fewer at the end."""
    return F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, size)))


def _meet(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """`texts` with each place `at` of their `hashes` that is a window, and the window's columns.

    Many windows are first joined with the hashes alone, so that only texts that meet one are shuffled with it.
    """
    places = F.posexplode_outer("hashes").alias("at", "window")  # outer, as others compute the hashes twice
    if windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        return texts.select("*", places).join(F.broadcast(windows), "window")
    texts = texts.withColumn("text_id", F.xxhash64("doc_id", "words"))
    hits = texts.select("text_id", places).join(windows.select("window").distinct(), "window", "left_semi").distinct()
    return texts.join(hits.join(windows, "window"), "text_id")


def _verbatim(texts: DataFrame, questions: DataFrame) -> DataFrame:
    """Where all words of `questions` (item_id, words) stand in `texts` (doc_id, words) as they are."""
    size = F.when(F.size("words") >= 8, 8).when(F.size("words") >= 4, 4).when(F.size("words") >= 2, 2).otherwise(1)
    questions = questions.select("item_id", F.col("words").alias("item"), size.alias("size"), F.xxhash64(F.slice("words", 1, size)).alias("window"))
    sizes = [row.size for row in questions.select("size").distinct().collect()]
    hashes = F.concat(*(_hashes(F.col("words"), size) for size in sizes)) if sizes else F.array().cast("array<bigint>")
    met = _meet(texts.where(F.lit(bool(sizes))).withColumn("hashes", hashes), questions)
    met = met.where(F.slice("words", F.col("at") % F.size("words") + 1, F.size("item")) == F.col("item"))
    return met.select("doc_id", "item_id", F.lit(1.0).alias("coverage"), F.lit(0).alias("replaced"))


def _aligned(item: Column, near: Column) -> Column:
    """For each run of `item` the place in `near` that it is aligned with, or -1: the most words in order.

    `near` begins DRIFT runs before the question would. For each distance between the two texts, the
    best alignment so far is kept: its matched words, its changes of distance (fewer are better) and its places.
    """
    width = 2 * DRIFT + 1
    state = "struct<held:int,turns:int,places:array<int>>"
    start = F.array_repeat(F.struct(F.lit(0).alias("held"), F.lit(0).alias("turns"), F.array().cast("array<int>").alias("places")), width)

    def step(best: Column, i: Column) -> Column:
        run = F.element_at(item, i + 1)

        def at(old: Column, d: Column) -> Column:
            place = i + d
            same = F.coalesce(F.get(near, place)["template"] == run["template"], F.lit(False))
            turned = lambda x: F.struct(x["held"].alias("held"), (x["turns"] - 1).alias("turns"), x["places"].alias("places"))
            more = F.when(d > 0, turned(F.array_max(F.slice(best, 1, F.greatest(d, F.lit(1))))))
            on = lambda x: F.struct(
                (x["held"] + F.when(same, F.size(run["words"])).otherwise(0)).alias("held"),
                x["turns"].alias("turns"),
                F.concat(x["places"], F.array(F.when(same, place).otherwise(-1))).alias("places"),
            )
            less = lambda x: F.struct(x["held"].alias("held"), (x["turns"] - 1).alias("turns"), F.concat(x["places"], F.array(F.lit(-1))).alias("places"))
            after = F.get(best, d + 1)
            return F.greatest(_let(F.greatest(old, more), on), F.when(after.isNotNull(), less(after))).cast(state)

        return F.transform(best, at)

    last = F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), start.cast(f"array<{state}>"), step)
    return F.array_max(last)["places"]


def find_contamination(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Questions of `benchmark` (item_id, text) that stand in `documents` (doc_id, text).

    One row per document and question: doc_id, item_id, coverage (share of the question's words whose
    template matches) and n_replaced (values that differ). Clean documents have no row. Changed questions
    need at least eleven words, and a window that the document keeps in template; shorter ones and those
    without enough other words than values are found as they are. Repeated rows of either table change
    nothing; null texts match nothing.
    """
    placeholder = lambda word: word.isin(_NUMBER, _NAME, _UNIT)
    runs = lambda frame: frame.withColumn("starts", _let(F.transform("words", _template), _starts))
    template = F.transform("starts", lambda start: _template(F.get("words", start)))

    questions = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0).distinct()
    items = runs(questions.where(F.size("words") >= 2 * SHORT_WINDOW + 1))
    items = items.select("item_id", "words", F.transform("starts", lambda _, i: _token(F.col("words"), F.col("starts"), i)).alias("item"), template.alias("item_template"))
    sizes = F.when(F.size("item") > 2 * WINDOW, F.array(F.lit(WINDOW))).otherwise(F.array(F.lit(WINDOW), F.lit(SHORT_WINDOW)))
    items = items.withColumn("size", F.explode_outer(sizes))
    literal = F.when(F.col("size") == WINDOW, LITERAL).otherwise(SHORT_LITERAL)
    usable = lambda hashed, i: F.when(
        (i + F.col("size") <= F.size("item"))
        & (F.size(F.filter(F.slice("item_template", i + 1, F.col("size")), lambda word: ~placeholder(word))) >= literal),
        hashed,
    )
    items = items.withColumn("hashes", F.transform(_hashes(F.col("item_template"), F.col("size")), usable))
    searched = items.where(F.exists("hashes", lambda hashed: hashed.isNotNull())).select("item_id", "words").distinct()
    windows = items.select("item_id", "item", "hashes", F.posexplode_outer("hashes").alias("item_at", "window")).where("window is not null")
    windows = windows.withColumn("before", F.get("hashes", F.col("item_at") - 1)).drop("hashes")

    both = lambda template: F.concat(_hashes(template, WINDOW), _hashes(template, SHORT_WINDOW))
    texts = documents.select("doc_id", _words("text").alias("words"))
    met = _meet(runs(texts).withColumn("hashes", _let(template, both)), windows)
    met = met.where(~F.col("before").eqNullSafe(F.get("hashes", F.col("at") - 1)) | F.col("before").isNull())

    first = F.col("at") % F.size("starts") - F.col("item_at") - DRIFT
    near = F.transform(F.sequence(F.lit(0), F.size("item") + 2 * DRIFT - 1), lambda i: _token(F.col("words"), F.col("starts"), first + i))
    met = met.select("doc_id", "item_id", "item", F.explode_outer(F.array(near)).alias("near"))  # as rows, so that each is computed once
    shared = F.size(F.array_intersect(F.transform("item", lambda run: run["template"]), F.transform("near", lambda run: run["template"])))
    distinct = F.size(F.array_distinct(F.transform("item", lambda run: run["template"])))
    n_words = F.aggregate("item", F.lit(0), lambda n, run: n + F.size(run["words"]))
    met = met.withColumn("n_words", n_words).where(distinct - shared <= (1 - coverage) * F.col("n_words") + 1e-9)
    met = met.select("*", F.explode_outer(F.array(_aligned(F.col("item"), F.col("near")))).alias("places"))

    def pair(run: Column, i: Column) -> Column:
        """Old and new value of a run; at the question's ends the document's run may go on, which is cut off."""
        value = lambda words: F.when(run["template"] == _UNIT, F.transform(words, _singular)).otherwise(words)
        old, new = value(run["words"]), value(F.get("near", F.get("places", i))["words"])
        ends = (i == 0) | (i == F.size("item") - 1)
        cut = ends & run["template"].isin(_NUMBER, _NAME) & (F.size(new) > F.size(old))
        own = F.when(i == 0, F.slice(new, -F.size(old), F.size(old))).otherwise(F.slice(new, 1, F.size(old)))
        return F.struct(run["template"].alias("kind"), old.alias("old"), F.when(cut, own).otherwise(new).alias("new"), cut.alias("cut"))

    same = F.filter(F.transform("item", pair), lambda pair: pair["new"].isNotNull())
    met = met.select("doc_id", "item_id", "n_words", F.explode_outer(F.array(same)).alias("same"))
    held = F.aggregate("same", F.lit(0), lambda n, pair: n + F.size(pair["old"])) / F.col("n_words")
    slots = F.array_distinct(F.filter("same", lambda pair: placeholder(pair["kind"])))
    met = met.select("doc_id", "item_id", held.alias("coverage"), slots.alias("slots")).where(F.col("coverage") >= coverage)
    whole = F.filter("slots", lambda pair: ~pair["cut"])  # what was cut off may belong to the value
    names = F.filter(whole, lambda pair: pair["kind"] == _NAME)
    each = lambda pairs, side: F.size(F.array_distinct(F.transform(pairs, lambda pair: pair[side])))
    met = met.where((each(whole, "old") == F.size(whole)) & (each(names, "new") == F.size(names)))
    replaced = F.size(F.array_distinct(F.transform(F.filter("slots", lambda pair: pair["old"] != pair["new"]), lambda pair: F.struct(pair["old"], pair["new"]))))
    met = met.select("doc_id", "item_id", "coverage", replaced.alias("replaced"))
    same = questions.alias("q").join(searched.alias("s"), F.expr("q.item_id <=> s.item_id and q.words = s.words"), "left_anti")
    met = met.union(_verbatim(texts, same))
    found = met.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", (-F.col("replaced")).alias("kept"))).alias("best"))
    return found.select("doc_id", "item_id", "best.coverage", (-F.col("best.kept")).alias("n_replaced"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
