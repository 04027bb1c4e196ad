"""From raw documents to the shards of a training corpus.

Each stage takes the documents that the one before it kept. Its result is written and read
again, so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import decontamination, mixing, near_copies, quality, sharding, tables


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.with_scores(docs, tables.read(spark, sf_dir, "labels"), docs.columns)
    return scored.filter(F.col("score") >= quality.THRESHOLD).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    tables.prepared(spark)
    copies = near_copies.near_copy_groups(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.benchmark_matches(docs, tables.read(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix's documents, each as often as the mix takes from it; a part taken counts as the whole.

    Documents that share an id, or have none, are taken alike.
    """
    tables.prepared(spark)
    times = (mixing.mix_documents(docs).filter("taken > 0").groupBy("doc_id")
             .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).alias("_times")).withColumnRenamed("doc_id", "_taken"))
    # Files of texts look small when packed, so Spark would broadcast large ones.
    repeated = docs.hint("merge").join(times, F.col("doc_id").eqNullSafe(F.col("_taken"))).withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    tables.prepared(spark)
    return sharding.shard_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
