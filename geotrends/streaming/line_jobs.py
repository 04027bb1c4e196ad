"""Continuous jobs over the raw line stream: archive, parse, windows, counts, dedupe, alerts.

Each job processes the lines that are there and returns its result so far. Called again with
the same ``target`` folder, it continues with the lines that came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrends import session
from geotrends.functions import text
from geotrends.operators import ingest, lines
from geotrends.operators.hashtags import ranked_within
from geotrends.plans.common import Tables
from geotrends.sources import sinks
from geotrends.sources.schemas import PARSED_STATUS
from geotrends.sources.tables import stream_table
from geotrends.streaming.runner import StreamFolders, per_batch, read_latest, read_output, run, write_updates


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return stream_table(spark, folder, "status_lines")


# Archive of English lines --------------------------------------------------------

def start_language_archive(line_stream: DataFrame, folders: StreamFolders, lang: str = "en",
                           available_now: bool = True):
    """Write the kept lines of each micro-batch as text in ``archive/batch_id=N``."""
    archive = folders.out("archive")
    writer = lines.english_lines(line_stream, lang).select("value").writeStream.foreachBatch(
        lambda batch, batch_id: sinks.write_batch_text(batch, archive, batch_id))
    return run(writer, folders.checkpoint, available_now)


def archive_language_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Raw JSON lines of English statuses, archived per micro-batch and read back."""
    folders = StreamFolders(spark, "archive_language_stream", target)
    start_language_archive(_lines(spark, folder), folders)
    return read_output(spark, folders.out("archive"), "value string, batch_id long", "text").select("value")


# Parsing with a quarantine ----------------------------------------------------------

def start_parse(line_stream: DataFrame, folders: StreamFolders, available_now: bool = True):
    """Each micro-batch's status rows go to ``statuses/batch_id=N`` and every other line
    to ``quarantine/batch_id=N``; a replayed batch replaces both folders."""
    good_out, bad_out = folders.out("statuses"), folders.out("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = lines.split_lines(batch)
        sinks.write_batch_parquet(good, good_out, batch_id)
        sinks.write_batch_parquet(bad, bad_out, batch_id)

    parsed = line_stream.select("line_id", "value")
    return run(parsed.writeStream.foreachBatch(per_batch(write)), folders.checkpoint, available_now)


def read_parsed(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    schema = T.StructType(PARSED_STATUS.fields + [T.StructField("batch_id", T.LongType())])
    return read_output(spark, folders.out("statuses"), schema).drop("batch_id")


def read_quarantine(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_output(spark, folders.out("quarantine"), "line_id long, value string, batch_id long").drop("batch_id")


def stream_parse_status_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    folders = StreamFolders(spark, "stream_parse_status_lines", target)
    start_parse(_lines(spark, folder), folders)
    return read_parsed(spark, folders)


# Event-time hashtag windows ----------------------------------------------------------

WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("occurrences", T.LongType()),
])
WINDOW_KEYS = ["window_start", "hashtag"]


def hashtag_windows(line_stream: DataFrame, window: str = "1 hour", lateness: str = "4 days") -> DataFrame:
    """Hashtag occurrences per tumbling event-time window, tolerating ``lateness``.

    The watermark trails the greatest creation time seen by ``lateness``; windows that
    fall behind it are final and their state is dropped.
    """
    statuses = lines.line_hashtags(lines.parse_lines(line_stream)).where(F.col("created_at").isNotNull())
    return (statuses.withWatermark("created_at", lateness)
            .select("created_at", F.explode("tags").alias("hashtag"))
            .groupBy(F.window("created_at", window).alias("w"), "hashtag")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.col("w.start").alias("window_start"), "hashtag", "occurrences"))


def start_hashtag_windows(line_stream: DataFrame, folders: StreamFolders, available_now: bool = True):
    """Update mode: each batch stores the windows it changed, by batch id."""
    updates = folders.out("updates")
    writer = (hashtag_windows(line_stream).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_updates(batch, updates, batch_id, WINDOW_KEYS)))
    return run(writer, folders.checkpoint, available_now)


def stream_hashtag_windows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    folders = StreamFolders(spark, "stream_hashtag_windows", target)
    start_hashtag_windows(_lines(spark, folder), folders)
    return read_latest(spark, folders.out("updates"), WINDOW_COUNTS, WINDOW_KEYS)


def stream_trending_windows(spark: SparkSession, folder: str, k: int = 10, target: str | None = None) -> DataFrame:
    """The ``k`` most used hashtags of each one-hour event-time window of the line
    stream (ties by tag), ranked over the window table the stream keeps up to date.
    Each window is one group, so no group grows beyond one hour's hashtags."""
    folders = StreamFolders(spark, "stream_trending_windows", target)
    start_hashtag_windows(_lines(spark, folder), folders)
    windows = read_latest(spark, folders.out("updates"), WINDOW_COUNTS, WINDOW_KEYS)
    return ranked_within(windows, "window_start", [F.desc("occurrences"), F.asc("hashtag")], k).select(
        "window_start", "rank", "hashtag", "occurrences")


# Running counts per language ---------------------------------------------------------

LANGUAGE_COUNTS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("lines", T.LongType())])


def start_language_counts(line_stream: DataFrame, folders: StreamFolders, available_now: bool = True):
    counts = lines.parse_lines(line_stream).groupBy("lang").agg(F.count(F.lit(1)).alias("lines"))
    updates = folders.out("updates")
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_updates(batch, updates, batch_id, ["lang"]))
    return run(writer, folders.checkpoint, available_now)


def stream_language_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    folders = StreamFolders(spark, "stream_language_counts", target)
    start_language_counts(_lines(spark, folder), folders)
    return read_latest(spark, folders.out("updates"), LANGUAGE_COUNTS, ["lang"])


# First arrival of each status id -------------------------------------------------------

FIRST_ARRIVAL = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("full_text", T.StringType()),
])


def first_arrivals(line_stream: DataFrame) -> DataFrame:
    """Each status id once, at its first (lowest line id) arrival, across all batches.

    The state holds each id's first row with the time of the batch it came in, which is
    recorded with the batch and so stays the same when the batch runs again. A later copy
    leaves that row as it is, and only rows of the current batch are passed on.
    """
    rows = lines.parse_lines(line_stream).select(
        "id", F.struct(F.current_timestamp().alias("batch_time"), "line_id", "created_at", "full_text").alias("row"))
    return (rows.groupBy("id").agg(F.min("row").alias("first"))
            .where(F.col("first.batch_time") == F.current_timestamp())
            .select("first.line_id", "id", "first.created_at", "first.full_text"))


def start_dedupe(line_stream: DataFrame, folders: StreamFolders, available_now: bool = True):
    """Each micro-batch's first arrivals go to ``first_arrivals/batch_id=N``."""
    out = folders.out("first_arrivals")
    writer = first_arrivals(line_stream).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: sinks.write_batch_parquet(batch, out, batch_id))
    return run(writer, folders.checkpoint, available_now)


def stream_dedupe_statuses(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    folders = StreamFolders(spark, "stream_dedupe_statuses", target)
    start_dedupe(_lines(spark, folder), folders)
    schema = T.StructType(FIRST_ARRIVAL.fields + [T.StructField("batch_id", T.LongType())])
    return read_output(spark, folders.out("first_arrivals"), schema).drop("batch_id")


# Keyword alerts ----------------------------------------------------------------------

def keyword_alerts(line_stream: DataFrame, terms: list[str]) -> DataFrame:
    """English, not retweeted status lines mentioning a term, with the terms they match.

    ``terms`` are lowercased already and matched as literal substrings of the
    lowercased full text; an empty term matches any text.
    """
    parsed = lines.parse_lines(line_stream)
    matched = text.matching_terms(F.lower("full_text"), terms)
    return (parsed.where(ingest.language_is("en") & ingest.not_retweeted())
            .select("line_id", "id", "created_at", matched.alias("matched_terms"))
            .where(F.size("matched_terms") > 0))


def start_alerts(line_stream: DataFrame, terms: list[str], folders: StreamFolders, available_now: bool = True):
    writer = (keyword_alerts(line_stream, terms).writeStream.format("parquet").outputMode("append")
              .option("path", folders.out("alerts")))
    return run(writer, folders.checkpoint, available_now)


def stream_keyword_alerts(spark: SparkSession, folder: str, set_name: str = "relief",
                          target: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    folders = StreamFolders(spark, "stream_keyword_alerts", target)
    start_alerts(_lines(spark, folder), t.terms(set_name, lowercase=True), folders)
    return read_output(spark, folders.out("alerts"),
                       "line_id long, id long, created_at timestamp, matched_terms array<string>")


