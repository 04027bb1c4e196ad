"""Continuous jobs over raw statuses read as a stream: post ingest and region counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrends.operators import ingest
from geotrends.operators.clustering import assign_clusters
from geotrends.plans.common import Tables

from geotrends.sources.schemas import POST
from geotrends.sources.tables import stream_table
from geotrends.streaming.runner import StreamFolders, read_latest, read_output, run, write_updates


def start_ingest(status_stream: DataFrame, keywords: list[str], folders: StreamFolders,
                 available_now: bool = True):
    """Append accepted posts (the batch ingest rule) to a JSON sink. The file sink
    records each committed batch, so a restart neither loses nor repeats rows."""
    posts = ingest.accept_posts(status_stream, keywords)
    writer = (posts.writeStream.format("json").outputMode("append").option("encoding", "UTF-8")
              .option("path", folders.out("posts")))
    return run(writer, folders.checkpoint, available_now)


def ingest_posts_stream(spark: SparkSession, folder: str, set_name: str = "default",
                        target: str | None = None) -> DataFrame:
    """Accepted posts of raw statuses read as a stream, as appended to the sink."""
    t = Tables(spark, folder)
    folders = StreamFolders(spark, "ingest_posts_stream", target)
    start_ingest(stream_table(spark, folder, "raw_statuses"), t.terms(set_name), folders)
    return read_output(spark, folders.out("posts"), POST, "json")


REGION_COUNTS = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("statuses", T.LongType())])


def region_counts(status_stream: DataFrame, centres: list[tuple[int, float, float]]) -> DataFrame:
    """Running count of English, not retweeted, continental statuses per nearest centre."""
    local = assign_clusters(ingest.local_english(status_stream), centres)
    return local.groupBy("cluster").agg(F.count(F.lit(1)).alias("statuses"))


def start_region_counts(status_stream: DataFrame, centres, folders: StreamFolders, available_now: bool = True):
    updates = folders.out("updates")
    writer = region_counts(status_stream, centres).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_updates(batch, updates, batch_id, ["cluster"]))
    return run(writer, folders.checkpoint, available_now)


def stream_region_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    folders = StreamFolders(spark, "stream_region_counts", target)
    start_region_counts(stream_table(spark, folder, "raw_statuses"), t.centres(), folders)
    return read_latest(spark, folders.out("updates"), REGION_COUNTS, ["cluster"])


