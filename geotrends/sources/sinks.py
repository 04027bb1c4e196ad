"""Sinks: JSON posts, archive envelopes, per-batch text folders and snapshots.

Every sink is idempotent under retries: batch outputs are named by batch id and
replaced, never appended twice, and batch writes go through Spark's commit protocol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.sources import schemas
from geotrends.sources.tables import flatten_envelopes, read_envelopes


def append_json(posts: DataFrame, path: str) -> None:
    """Append rows as JSON lines. Non-ASCII text is written as UTF-8, not escaped."""
    posts.write.mode("append").option("encoding", "UTF-8").json(path)


def envelope_keys(posts: DataFrame, posts_per_file: int) -> DataFrame:
    """Add ``envelope``: a key shared by at most ``posts_per_file`` posts.

    Posts are numbered within their input partition, so no global ordering or shuffle
    is needed; the numbering is stable when a task is recomputed from the same input.
    """
    mid = F.monotonically_increasing_id()
    return posts.withColumn("envelope", F.struct(F.shiftright(mid, 33).alias("part"),
                                                 F.floor((mid.bitwiseAND((1 << 33) - 1)) / posts_per_file).alias("n")))


def write_envelopes(posts: DataFrame, path: str, posts_per_file: int = 1000) -> None:
    """Write posts as envelope files into the new folder ``path``: each file is one JSON
    object ``{"tweets": [...]}`` with at most ``posts_per_file`` posts. A retried task
    replaces its own attempt's files (the commit protocol keeps one attempt per task),
    so retries never add copies. Ids stay exact integers and text stays UTF-8."""
    if posts_per_file < 1:
        raise ValueError("posts_per_file must be positive")
    post = F.struct(*[F.col(c) for c in schemas.POST_COLUMNS])
    envelopes = (envelope_keys(posts, posts_per_file).groupBy("envelope")
                 .agg(F.collect_list(post).alias("tweets"))
                 .select(F.to_json(F.struct("tweets")).alias("value")))
    envelopes.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path)


def read_envelope_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read envelope files back and flatten them to one row per post."""
    return flatten_envelopes(read_envelopes(spark, path, multi_line=False))


def write_batch_text(batch: DataFrame, folder: str, batch_id: int, column: str = "value") -> None:
    """Write one micro-batch as text files in its own folder named by batch id.

    Overwrite mode makes a retried batch replace its folder instead of duplicating it.
    """
    batch.select(column).write.mode("overwrite").text(f"{folder}/batch_id={batch_id}")


def write_batch_parquet(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch as Parquet in its own folder named by batch id."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot that the same streaming job last wrote at ``path``."""
    df.write.mode("overwrite").parquet(path)


def chart_series(top: DataFrame, term: str = "term", count: str = "term_count") -> DataFrame:
    """One row of aligned ``labels`` and ``counts`` arrays in rank order (count
    descending, then term), built from the top rows in a single aggregate."""
    ordered = F.array_sort(F.collect_list(F.struct((-F.col(count)).alias("neg"), F.col(term).alias("t"))))
    return top.agg(ordered.alias("s")).select(
        F.transform("s", lambda x: x["t"]).alias("labels"),
        F.transform("s", lambda x: -x["neg"]).alias("counts"))
