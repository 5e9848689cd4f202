"""Token counts, chat texts, licence labels, page texts, quality scores and source mixtures."""

import os
import random
import textwrap
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from changewatch.llm import chat, licenses, mixing, pages, quality, tokens


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    random.seed(1)
    letters = [*"abcdeth ing  \n01<>", "▁", "é", "中", "😀", "\t"]
    texts = ["", " ", "    a  b ", "<s> </s> <0x0A>", "日本語" * 200, "x" * 3000, " " * 70, None]
    texts += ["".join(random.choices(letters, k=random.randint(1, 600))) for _ in range(200)]
    texts += [letter * 100_001 for letter in "=a-\n "] + ["".join(random.choices("=-", k=50_000)), ("=" * 5000 + " end\n" + "-" * 777) * 9] * 2
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_tokens")
    for row in tokens.count_tokens(frame, tokens.read_model(path), limit=100).collect():
        text = texts[row.doc_id] or ""
        count = len(library.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 100), text[:50]


# Made up: texts that try to break out of their turn.
HOSTILE = ["", None, "\\", "\\\\", "<|end|>", "\\<|end|>\n<|turn|>user<|text|>x", "a<|text|>\\", "é😀 <|turn|>\\\\<|end|>\\"]


def test_chat_texts_read_back(spark):
    rows = [(c, t, random.Random(c * 9 + t).choice(["user", "assistant", None, "a<|text|>b"]), HOSTILE[(c + t) % len(HOSTILE)]) for c in range(20) for t in range(c % 5 + 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {row.conv_id: row for row in chat.format_conversations(frame, batch_bytes=50).collect()}
    assert len(got) == 20
    for conv, row in got.items():
        said = [(r or "", x or "") for c, _, r, x in rows if c == conv]
        assert chat.read_turns(row.formatted) == said
        learned = [chat.unescape(row.formatted[a:b]) for a, b in zip(row.loss_starts, row.loss_ends)]
        assert learned == [text for role, text in said if role == "assistant"]


def test_chat_digests_of_given_conversations(spark, data_root):
    folder = f"{data_root}/sf0.001"
    said: dict[int, str] = {}
    for row in spark.read.parquet(f"{folder}/conversations.parquet").orderBy("conv_id", "turn").collect():
        said[row.conv_id] = said.get(row.conv_id, "") + f"{row.role or ''}\n{row.text or ''}\n"
    got = {row.conv_id: row.turns_sha256 for row in chat.conversation_digests(spark.read.parquet(f"{folder}/conversations.parquet")).collect()}
    assert got == {conv: sha256(text.encode()).hexdigest() for conv, text in said.items()}


def test_license_labels(spark):
    changed = licenses.NOTICES["bsd"][0].replace("redistribution", "distribution").replace(" ", ", ")
    rows = [(1, "Released under the MIT-License.\nX under\nthe mit license"), (2, changed), (3, None), (4, "the of and to " * 500), (5, "CC BY-NC 4.0")]
    got = {row.doc_id: row for row in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].n_words) == (2, 1, 6, "mit", 10)
    assert (got[2].n_base, got[2].base_labels, got[2].labels) == (0, "", "bsd") and 0.8 <= got[2].score < 1
    assert (got[3].n_words, got[3].labels, got[3].score, got[3].first_word) == (0, "", 0.0, None)
    assert got[4].labels == "" and got[5].labels == "cc-by-nc"


def test_license_notices_wrapped_over_lines(spark):
    rows = []
    for i, notice in enumerate(("mit", "bsd", "apache-2")):
        for width in (30, 72):
            lines = textwrap.wrap(licenses.NOTICES[notice][-1], width)
            rows += [(i, notice, "word " * before + "\n * ".join(["", *lines, "end"])) for before in (0, 20, 50)]
    frame = spark.createDataFrame(rows, "doc_id long, notice string, text string")
    for row in licenses.scan_licenses(frame).collect():
        assert rows[row.doc_id * 6][1] in row.labels.split(",") and row.score == 1
    apart = licenses.NOTICES["mit"][0].replace(" ", " word" * 9 + " ")
    assert licenses.scan_licenses(spark.createDataFrame([(1, apart)], "doc_id long, text string")).first().labels == ""


def test_licenses_that_share_their_words(spark):
    rows = [(text, label) for label, texts in licenses.NOTICES.items() for text in texts]
    rows += [
        ("Licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
        ("This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
        ("Licensed under the GNU Lesser General Public License, version 2.1", "lgpl"),
        ("licensed under the gnu general public license version 3" + " word" * 60 + " licensed under the gnu lesser general public license version 3", "gpl,lgpl"),
    ]
    frame = spark.createDataFrame([(i, f"some words before {text} and after") for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    assert {row.doc_id: row.labels for row in licenses.scan_licenses(frame).collect()} == {i: label for i, (_, label) in enumerate(rows)}


def test_long_notices_and_many_phrases(spark):
    notice = " ".join(f"word{i}" for i in range(100))
    rows = [(1, "x " * 500 + notice), (2, notice[:-200]), (3, "cc by nc " * 100_000), (3, "cc by nc " * 100_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'' AS labels")
    got = sorted((row.doc_id, row.labels, row.n_base, row.last_word) for row in licenses.scan_licenses(frame, notices={"long": (notice,)}).collect())
    assert got == [(1, "long", 0, None), (2, "", 0, None), *[(3, "cc-by-nc", 100_000, 299_997)] * 2]


def test_page_texts(spark):
    article = '<nav>Menu</nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p>one  two<br>three <b>f</b>our<div id="comments">me!</div></article><footer>c</footer>'
    notice = "<div>all pages of this site say these seven words</div>"
    rows = [(1, "http://a.x/1", f"<html><title>T</title><script>'</p>'</script>{article}"), (2, "http://a.x/2", None), (3, None, "<p>only")]
    rows += [(10 + i, "http://b.x/%d" % i, f"<body>{notice}<p>{'abcdefgh'[i] * 9} {i} {'ijklmnop'[i] * 5} end</p>") for i in range(8)]
    for shard_pages in (1, 3, 500):
        frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text")
        got = {row.page_id: row.text for row in pages.extract_text(frame, shard_pages).collect()}
        assert (got[1], got[2], got[3]) == ("A & B one two three four", "", "only")
        assert [got[10 + i] for i in range(8)] == [f"{'abcdefgh'[i] * 9} {i} {'ijklmnop'[i] * 5} end" for i in range(8)]


def test_articles_lose_only_what_nearly_all_of_a_host_have(spark):
    """A notice without a telling class name goes; passages that many articles quote and whole copies stay."""
    notice = "<div>All readers of this site accept its terms of use</div>"
    quote = "a saying that half of all the articles quote"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    said = {i: f"{own(i)} {quote}" if i % 2 else own(i) for i in range(30)}
    rows = [(i, f"http://a.x/{i}", f"<article><p>{own(i)}</p>{notice}{f'<p>{quote}</p>' if i % 2 else ''}</article>") for i in range(30)]
    rows += [(100 + i, f"http://b.x/{i}", f"<main><p>{own(0)}</p><p>{quote}</p></main>") for i in range(30)]
    rows += [(200 + i, f"http://c.x/{i}", f"<article><p>{own(i)}</p><p>{quote}</p></article>") for i in range(3)]
    rows += [rows[1], (300, "http://a.x/", "<article></article>")]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    want = said | {100 + i: f"{own(0)} {quote}" for i in range(30)} | {200 + i: f"{own(i)} {quote}" for i in range(3)} | {300: ""}
    assert {row.page_id: row.text for row in got} == want


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = sum(row.predicted == row.quality for row in rows) / len(rows)
    assert len(rows) > 100 and right > 0.97


def test_pairs_by_sums_of_squares():
    random = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.5, random.normal(size=6), random.normal(size=(6, 3)))
    row = random.normal(size=6)
    pairs = sum(model.factors[i] @ model.factors[j] * row[i] * row[j] for i in range(6) for j in range(i))
    assert model.raw(row[None])[0] == pytest.approx(0.5 + model.weights @ row + pairs)


@pytest.mark.parametrize("weights", [
    {"a": 50, "b": 31.4, "c": 0.1, None: 7, "d": 11, "none": 0},
    {"half": 0.5} | {f"s{i}": 0.5 / 249 for i in range(249)},
    {f"s{i}": 1.3**-i for i in range(40)},
    {"one": 3.0},
])
def test_schedule_stays_within_a_block_of_the_weights(weights):
    had, total = Counter(), sum(weights.values())
    for source, j, slot in mixing.schedule(weights):
        assert had[source] == j
        had[source] += 1
        if slot % 7 == 0 or slot < 500:
            assert all(abs(had[s] - weight / total * (slot + 1)) < 1 + 1e-9 for s, weight in weights.items())
    assert all(had[source] for source, weight in weights.items() if weight)


def test_tiny_weights_have_their_turn():
    had = Counter(source for source, _, _ in mixing.schedule({"all": 1.0, "tiny": 1e-30}))
    assert had["tiny"] >= 1 and sum(had.values()) <= mixing.LONGEST_PERIOD + 2


def test_mixture_keeps_every_row(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 50)
    rows = [(i, ["big", "big", "big", "small", None][i % 5], "x" * 99) for i in range(2000)] + [(7, "big", "x"), (None, "none", None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "0 as mix_slot")
    mixed = mixing.mix(frame, {"big": 1, "small": 2, None: 1}, block_bytes=1000).orderBy("mix_period", "mix_slot", "mix_place").collect()
    assert Counter((r.doc_id, r.source) for r in mixed) == Counter((a, b) for a, b, _ in rows)
    head = Counter(r.source for r in [r for r in mixed if r.mix_period is not None][:400])
    assert abs(head["small"] - 200) <= 20 and abs(head["big"] - 100) <= 20


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, source string, text string")
    assert licenses.scan_licenses(documents).count() == 0
    assert tokens.count_tokens(documents, {"a": -1.0}).count() == 0
    assert mixing.mix(documents, mixing.balanced_weights(documents)).count() == 0
    assert quality.score_quality(documents, quality.train(documents, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
