"""Benchmark questions in documents, as they are and with other values."""

from changewatch.llm.contamination import find_contamination

# Made up for the test.
QUESTION = "A train leaves Berlin with 120 passengers and travels 300 km towards Hamburg before 45 passengers get off again"
CHANGED = QUESTION.replace("Berlin", "Vienna").replace("120", "90").replace("300 km", "15 miles").replace("45", "7")
FILLER = "nothing in this sentence has to do with any of the questions at all, "


def test_finds_questions_and_leaves_others(spark):
    documents = [
        (1, FILLER * 3 + QUESTION + " " + FILLER),
        (2, FILLER + CHANGED),
        (3, FILLER * 50),
        (4, QUESTION.replace("45 passengers", "45 people").replace("again", "there")),
        (5, " ".join(QUESTION.split()[:9])),
        (6, QUESTION.replace("Hamburg", "Berlin")),  # two names became one
        (7, None),
        (8, ""),
        (1, FILLER * 3 + QUESTION + " " + FILLER),
    ]
    benchmark = [(10, QUESTION), (11, "short one"), (None, None), (10, QUESTION)]
    frame = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'x' as item_id", "1 as window")
    found = find_contamination(frame, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id, row.n_replaced) for row in found} == {(1, 10, 0), (2, 10, 5), (4, 10, 0)}


def _found(spark, texts, *questions):
    """The numbers of the `texts` that hold one of the `questions`."""
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {row.doc_id for row in find_contamination(documents, benchmark).collect()}


def test_finds_one_altered_word_at_every_place(spark):
    for length in (11, 15, 17):
        question = [f"{letter}word" for letter in "abcdefghijklmnopq"[:length]]
        altered = [" ".join([*["so"] * offset, *question[:at], "other", *question[at + 1 :], "then"]) for offset in range(4) for at in range(length)]
        assert _found(spark, altered, " ".join(question)) == set(range(len(altered)))


def test_finds_values_of_other_lengths_and_moved_words(spark):
    texts = [QUESTION.replace("120", "1,200"), QUESTION.replace("Hamburg", "New York"), QUESTION.replace("passengers and", "passengers on board and")]
    texts += [QUESTION.replace(" travels", ""), "Maths Test " + QUESTION + " Then", FILLER + QUESTION.replace("get off", "soon get off")]
    assert _found(spark, texts, QUESTION) == set(range(len(texts)))


def test_finds_short_and_value_dense_questions_and_other_scripts(spark):
    questions = ["Who wrote Faust?", "Convert 5 km 300 m 20 cm to feet if 1 foot has 12 inches", "小明有三个苹果，又买了五个，一共有几个？"]
    texts = [f"{'so ' * offset}{question} Then" for question in questions for offset in range(3)] + ["问题：" + questions[2] + "答案是八个。", "Who wrote it? Faust"]
    assert _found(spark, texts, *questions) == set(range(len(texts) - 1))


def test_different_values_may_become_the_same(spark):
    hours = "if one pump fills the tank in 1 hour and another pump needs 3 hours how long do both take"
    texts = [QUESTION.replace("120", "80").replace("300", "80"), hours.replace("1 hour", "2 days").replace("3 hours", "5 days")]
    texts.append(hours.replace("1 hour", "2 days").replace("3 hours", "5 weeks"))  # one unit became two
    assert _found(spark, texts, QUESTION, hours) == {0, 1}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_contamination(empty, spark.createDataFrame([(1, QUESTION)], "item_id long, text string")).count() == 0
    assert find_contamination(spark.createDataFrame([(1, QUESTION)], "doc_id long, text string"), empty.toDF("item_id", "text")).count() == 0
