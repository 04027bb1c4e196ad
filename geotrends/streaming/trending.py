"""Running token counts of JSON status lines and a live top-k snapshot.

Tokens are the ``text`` of each JSON line cut at line breaks and single spaces, case
and empty tokens kept. Counts run since the stream began and never expire; the state
lives in the checkpoint, so a restarted query continues the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrends.operators import lines
from geotrends.sources import sinks
from geotrends.sources.tables import stream_table
from geotrends.streaming.runner import StreamFolders, per_batch, read_latest, read_output, run, write_updates

TERM_COUNTS = T.StructType([T.StructField("term", T.StringType()), T.StructField("term_count", T.LongType())])


def running_term_counts(line_stream: DataFrame, hashtags_only: bool = False) -> DataFrame:
    """``(term, term_count)`` over all lines so far; with ``hashtags_only`` only tokens
    containing ``#`` anywhere count."""
    tokens = lines.line_text_tokens(line_stream)
    if hashtags_only:
        tokens = tokens.where(F.col("term").contains("#"))
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))


def top_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest counts, ties by term (code-point order)."""
    return counts.orderBy(F.desc("term_count"), F.asc("term")).limit(k)


def previous_top(spark: SparkSession, tops: str, batch_id: int) -> list[tuple[str, int]]:
    """The top-k after the batch before ``batch_id`` as ``(term, count)`` pairs.

    It is empty before the first batch. A missing table of an earlier batch is an error, as
    terms that did not change since would be lost.
    """
    if batch_id == 0:
        return []
    row = spark.read.parquet(f"{tops}/batch_id={batch_id - 1}").first()
    return [] if row is None else list(zip(row.labels, row.counts))


def merged_top(changed: DataFrame, previous: list[tuple[str, int]], k: int) -> DataFrame:
    """The top ``k`` over all counts, from this batch's changed counts and the last top.

    Counts never decrease, so a term that did not change and was not in the last top
    cannot enter it now: the new top lies within the changed terms and the last top.
    The last top's terms that changed take their new counts from ``changed``.
    """
    spark = changed.sparkSession
    terms = [t for t, _ in previous]
    renewed = {r.term for r in changed.where(F.col("term").isin(terms)).select("term").collect()} if terms else set()
    stale = spark.createDataFrame([(t, int(c)) for t, c in previous if t not in renewed],
                                  "term string, term_count bigint")
    return top_terms(changed.select("term", "term_count").unionByName(stale), k)


def start_trending(line_stream: DataFrame, folders: StreamFolders, k: int = 10, hashtags_only: bool = False,
                   keep_all_counts: bool = False, available_now: bool = True):
    """Run the counts in update mode; after each micro-batch, overwrite the snapshot
    table (one row of aligned ``labels`` and ``counts`` arrays in rank order).

    Each batch handles only the terms it changed, plus the ``k`` last published, so its
    cost does not grow with the vocabulary. The top of every batch is kept under its batch id
    and the next one starts from it, so a batch that is run again gives the same snapshot,
    also when the snapshot was being overwritten as it failed.
    With ``keep_all_counts`` the changed counts are also stored by batch id, from which
    :func:`read_all_counts` rebuilds the full table.
    """
    snapshot, tops, updates = folders.out("snapshot"), folders.out("tops"), folders.out("count_updates")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        top = merged_top(batch, previous_top(spark, tops, batch_id), k)
        sinks.write_batch_parquet(sinks.chart_series(top), tops, batch_id)
        sinks.overwrite_snapshot(spark.read.parquet(f"{tops}/batch_id={batch_id}"), snapshot)
        if keep_all_counts:
            write_updates(batch, updates, batch_id, ["term"])

    writer = (running_term_counts(line_stream, hashtags_only).writeStream
              .outputMode("update").foreachBatch(per_batch(publish)))
    return run(writer, folders.checkpoint, available_now)


def read_snapshot(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The published top-k as ``(rank, term, term_count)``."""
    snap = read_output(spark, folders.out("snapshot"), "labels array<string>, counts array<bigint>")
    return (snap.select(F.posexplode(F.arrays_zip("labels", "counts")).alias("pos", "x"))
            .select((F.col("pos") + 1).cast("int").alias("rank"), F.col("x.labels").alias("term"),
                    F.col("x.counts").cast("bigint").alias("term_count")))


def read_all_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Every term with its running count (needs ``keep_all_counts``)."""
    return read_latest(spark, folders.out("count_updates"), TERM_COUNTS, ["term"])


def trending_terms(spark: SparkSession, folder: str, k: int = 10, target: str | None = None) -> DataFrame:
    """Running top ``k`` tokens of the status line stream, as last published."""
    folders = StreamFolders(spark, "trending_terms", target)
    start_trending(stream_table(spark, folder, "status_lines"), folders, k)
    return read_snapshot(spark, folders)


def trending_hashtags(spark: SparkSession, folder: str, k: int = 10, target: str | None = None) -> DataFrame:
    """Running top ``k`` tokens containing ``#``."""
    folders = StreamFolders(spark, "trending_hashtags", target)
    start_trending(stream_table(spark, folder, "status_lines"), folders, k, hashtags_only=True)
    return read_snapshot(spark, folders)


