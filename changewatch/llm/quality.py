"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

A document's features are the shares of its words in hashed buckets, statistics of its characters,
words and lines, and its length. Every pair of features interacts through low-rank factors. The sum
over all pairs is half the difference between the squared sum and the sum of squares of the factors,
so a document is scored in time linear in its length.

The model is fitted with numpy on a bounded sample of labelled documents; all documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import slices, table, word_codes

BUCKETS = 512
FACTORS = 4
#: Most labelled documents that the model is fitted on.
SAMPLE_ROWS = 8_000
#: Documents with a smaller score are rejected.
THRESHOLD = 0.7

_STATISTICS = 20
#: Character classes: white space, letters, capitals, digits, non-ASCII, and single marks of junk.
_CLASSES = np.full(256, 5, np.uint8)
for _class, _members in enumerate((b" \t\n\r\f\v", range(97, 123), range(65, 91), range(48, 58), range(128, 256))):
    _CLASSES[list(_members)] = _class
for _class, _mark in enumerate(b"|!#$%&*", 6):
    _CLASSES[_mark] = _class
_KINDS = 13


def _features(texts: list[bytes]) -> np.ndarray:
    """A row of hashed word shares and statistics per text; each statistic is about 0 to 1."""
    count = len(texts)
    out = np.zeros((count, BUCKETS + _STATISTICS), np.float32)
    data = np.frombuffer(b"".join(text + b"\n" for text in texts), np.uint8)
    sizes = np.array([len(text) + 1 for text in texts])
    owner = np.repeat(np.arange(count), sizes)
    kinds = _CLASSES[data]
    shares = np.bincount(owner * _KINDS + kinds, minlength=count * _KINDS).reshape(count, _KINDS) / sizes[:, None]
    letter = kinds != 0
    words, start, stop = word_codes(data, letter)
    stats = out[:, BUCKETS:]
    stats[:, :_KINDS] = np.sqrt(shares)
    stats[:, 13] = np.log1p(sizes) / 12
    if len(start):
        whose = owner[start]
        n_words = np.maximum(np.bincount(whose, minlength=count), 1)
        bucket = (words >> np.uint64(40)).astype(np.int64) % BUCKETS
        out[:, :BUCKETS] = np.sqrt(np.bincount(whose * BUCKETS + bucket, minlength=count * BUCKETS).reshape(count, BUCKETS) / n_words[:, None])
        order = np.lexsort((words, whose))
        new = np.r_[True, (words[order][1:] != words[order][:-1]) | (whose[order][1:] != whose[order][:-1])]
        stats[:, 14] = np.bincount(whose[order], new, minlength=count) / n_words
        stats[:, 15] = np.minimum(np.bincount(whose, stop - start, minlength=count) / n_words / 20, 2)
        marked = (kinds[stop - 1] >= 5) & (stop - start > 1)
        stats[:, 16] = np.bincount(whose, marked, minlength=count) / n_words
        stats[:, 17] = np.bincount(whose, kinds[start] == 2, minlength=count) / n_words
        stats[:, 18] = np.bincount(whose, (stop - start == 1) & (kinds[start] >= 5), minlength=count) / n_words
    stats[:, 19] = np.minimum(np.bincount(owner, data == 10, minlength=count) / sizes * 50, 2)
    return out


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, rows: np.ndarray) -> np.ndarray:
        pairs = ((rows @ self.factors) ** 2).sum(1) - (rows**2) @ (self.factors**2).sum(1)
        return self.bias + rows @ self.weights + pairs / 2

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows).astype(np.float64), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 512, seed: int = 5) -> FactorisationMachine:
    """Adam on the logistic loss with a small weight penalty; both labels weigh alike."""
    random = np.random.default_rng(seed)
    width = rows.shape[1]
    values = [np.zeros(1, np.float32), np.zeros(width, np.float32), random.normal(0, 0.05, (width, FACTORS)).astype(np.float32)]
    if not len(rows) or labels.min() == labels.max():
        level = float(labels.mean()) if len(rows) else 1.0
        return FactorisationMachine(8 * level - 4, values[1], values[2] * 0)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        picked = random.integers(0, len(rows), batch)
        x, model = rows[picked], FactorisationMachine(values[0][0], values[1], values[2])
        slope = ((model.score(x) - labels[picked]) * weight[picked] / batch).astype(np.float32)
        inner = x @ values[2]
        gradients = [
            slope.sum(keepdims=True),
            x.T @ slope + 1e-4 * values[1],
            x.T @ (slope[:, None] * inner) - ((x**2).T @ slope)[:, None] * values[2] + 1e-4 * values[2],
        ]
        for value, gradient, m, v in zip(values, gradients, first, second, strict=True):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            value -= 0.03 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(values[0][0]), values[1], values[2])


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from, a quarter of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        texts = [(text or "").encode("utf-8", "replace") for text in batch.column("text").to_pylist()]
        for a, b in slices(np.array([len(text) + 2_000 for text in texts]), 2_000_000):
            yield batch.slice(a, b - a), _features(texts[a:b])


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """The model that tells quality 1 from 0, fitted on at most `sample_rows` labelled documents.

    The sample is the labelled documents outside the held-out quarter with the smallest hashes, so it
    is the same on every run. Labels other than 0 and 1 are ignored. Without any, all scores are high.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _text_features(batches):
            packed = pa.array([row.tobytes() for row in rows.astype(np.float16)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("quality"), packed], ["quality", "row"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
    found = rows.mapInArrow(features, "quality double, row binary").toArrow()
    matrix = np.frombuffer(b"".join(found.column("row").to_pylist()), np.float16).reshape(-1, BUCKETS + _STATISTICS)
    order = np.lexsort((matrix[:, BUCKETS + 13], matrix[:, BUCKETS + 1], matrix[:, BUCKETS + 14]))
    return fit(matrix[order].astype(np.float32), found.column("quality").to_numpy()[order])


def score_quality(documents: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of each document (doc_id, text): one row per input row, with a score from 0 to 1.

    A null text counts as empty; an empty text gets a score as well.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _text_features(batches):
            scores = model.score(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out quarter's labels."""
    documents = table(spark, folder, "documents")
    scores = score_quality(documents, train(documents, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
