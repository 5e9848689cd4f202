"""The corpus pipeline: from raw documents to a training mixture, one stored table per stage.

Each stage takes (spark, docs, folder), where `docs` is what the stage before it kept, and returns a
DataFrame. All but the last return the columns of documents; rows with a null doc_id go through the first
two stages like any other document and are never taken for a copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import cut_lineage, table
from changewatch.llm.contamination import find_contamination
from changewatch.llm.mixing import balanced_weights, mix
from changewatch.llm.near_copies import link_near_copies
from changewatch.llm.quality import score_quality, train
from changewatch.llm.repeats import without_repeats


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` whose doc_id is not among the `rejected`; its columns stay as they are."""
    ids = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(ids, docs.doc_id == ids.rejected_id, "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = score_quality(docs, train(docs, table(spark, folder, "labels")))
    return _without(docs, scores.where("predicted = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest document of each group of near copies."""
    return _without(docs, link_near_copies(docs).where("not kept"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand earlier; a document of which nothing is left goes."""
    return without_repeats(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return _without(docs, find_contamination(docs, table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their places in a mixture that favours small sources."""
    return mix(docs, balanced_weights(docs))


STAGES = [
    ("quality_classifier", keep_good),
    ("near_copies", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_contamination", remove_benchmarks),
    ("source_mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`; each result is stored as Parquet and read again.

    Once a stage has read the result before it, that one is deleted. The last one stays, as the DataFrame returned reads it.
    """
    docs = table(spark, folder, "documents")
    cut_lineage(spark.range(1))  # finds or makes the checkpoint folder
    target = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    done = None
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
        if done:
            path = spark._jvm.org.apache.hadoop.fs.Path(done)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        done = f"{target}/{name}"
    return docs
