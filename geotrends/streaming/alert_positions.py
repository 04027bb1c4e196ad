"""Where live calls for help come from: alerts joined with their authors' last known positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrends.functions import text
from geotrends.operators import ingest, lines
from geotrends.plans.common import Tables
from geotrends.sources import sinks
from geotrends.sources.tables import stream_table
from geotrends.streaming.runner import StreamFolders, read_output, run

POSITION = "line_id long, id long, user_id long, created_at timestamp, lon double, lat double, seen_at timestamp"
ALERT_COLUMNS = ["line_id", "id", "user_id", "created_at"]
ALERT = "struct<line_id: long, id: long, created_at: timestamp, arrived: timestamp>"
SIGHTING = "struct<seen_at: timestamp, west: double, south: double, arrived: timestamp>"


def timed_alerts(line_stream: DataFrame, terms: list[str]) -> DataFrame:
    """English, not retweeted status lines with a term, an author and a creation time."""
    alert = ingest.language_is("en") & ingest.not_retweeted() & text.contains_any(F.lower("full_text"), terms)
    return (lines.parse_lines(line_stream).where(alert & F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
            .select(*ALERT_COLUMNS))


def sightings(status_stream: DataFrame) -> DataFrame:
    """Where and when authors were: located statuses in any language, retweets left out."""
    located = ingest.with_location(status_stream.where(ingest.not_retweeted()))
    return (located.select(F.col("user.id").alias("seen_user"), F.col("created_at").alias("seen_at"), "lon", "lat")
            .where("seen_user is not null and seen_at is not null and lon is not null and lat is not null"))


def last_sighting(matches: DataFrame) -> DataFrame:
    """Each alert with its latest sighting; of several at that time, the one with the lowest longitude, then latitude."""
    seen = F.struct("lon", "lat", "seen_at")
    order = F.struct("seen_at", (-F.col("lon")).alias("west"), (-F.col("lat")).alias("south"))
    return (matches.groupBy(*ALERT_COLUMNS).agg(F.max_by(seen, order).alias("seen"))
            .select(*ALERT_COLUMNS, "seen.lon", "seen.lat", "seen.seen_at"))


def author_periods(alerts: DataFrame, seen: DataFrame, within: str, lateness: str) -> DataFrame:
    """(user_id, period, events, batch_time): what is known of each author in each period of length ``within``.

    An alert looks back into its own period and the one before. Of that one only the latest sighting
    can count, so each period holds its own events and the latest sighting of the period before.
    Periods that ended ``lateness`` ago in both streams are dropped.
    """
    length = F.expr(f"interval {within}")
    # The greatest sighting is the latest one, then the one furthest west, then south.
    sighting = F.struct("seen_at", (-F.col("lon")).alias("west"), (-F.col("lat")).alias("south"), F.current_timestamp().alias("arrived"))
    alert = F.struct("line_id", "id", "created_at", F.current_timestamp().alias("arrived"))
    asked = (alerts.select("user_id", F.col("created_at").alias("at"), alert.alias("alert"))
             .withColumns({"sighting": F.lit(None).cast(SIGHTING), "earlier": F.lit(False)}).withWatermark("at", lateness))
    # Sightings also enter the next period, so their greatest time is ahead by one period.
    placed = (seen.select(F.col("seen_user").alias("user_id"), "seen_at", sighting.alias("sighting"),
                          F.explode(F.array(F.lit(False), F.lit(True))).alias("earlier"))
              .select("user_id", F.when(F.col("earlier"), F.col("seen_at") + length).otherwise(F.col("seen_at")).alias("at"),
                      F.lit(None).cast(ALERT).alias("alert"), "sighting", "earlier")
              .withWatermark("at", f"interval {lateness} {within}"))
    event = F.struct("at", "alert", "sighting")
    return (asked.unionByName(placed).groupBy("user_id", F.window("at", within).alias("period"))
            .agg(F.collect_set(F.when(~F.col("earlier"), event)).alias("events"),
                 F.max(F.when(F.col("earlier"), F.col("sighting"))).alias("before"))
            .where(F.exists("events", lambda e: e["alert"].isNotNull()))
            .select("user_id", "period", "events", "before", F.current_timestamp().alias("batch_time")))


def new_positions(periods: DataFrame, within: str) -> DataFrame:
    """The alerts of some authors' periods whose latest sighting, or which themselves, came in this batch."""
    so_far = Window.partitionBy("user_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.greatest(F.max("sighting").over(so_far), "before")
    located = (periods.select("user_id", "period", "before", "batch_time", F.inline("events"))
               .withColumn("last", last).where(F.col("alert").isNotNull()))
    return (located.where(F.col("last.seen_at") >= F.col("at") - F.expr(f"interval {within}"))
            .where(F.greatest("alert.arrived", "last.arrived") == F.col("batch_time"))
            .select("alert.line_id", "alert.id", "user_id", "alert.created_at",
                    (-F.col("last.west")).alias("lon"), (-F.col("last.south")).alias("lat"), "last.seen_at"))


def start_positions(line_stream: DataFrame, status_stream: DataFrame, terms: list[str], folders: StreamFolders,
                    within: str = "24 hours", lateness: str = "4 days", available_now: bool = True):
    """Store, by batch id, the alerts for which a batch found a sighting ``within`` that time before them.

    Either side may come first: both wait in the state of their author's period, until both streams
    are ``lateness`` past it. Within a period, events are sorted by time and read once, so the work
    follows their number, however much one account writes.
    """
    periods = author_periods(timed_alerts(line_stream, terms), sightings(status_stream), within, lateness)
    out = folders.out("positions")
    writer = periods.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: sinks.write_batch_parquet(new_positions(batch, within), out, batch_id))
    return run(writer, folders.checkpoint, available_now)


def read_positions(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The alerts located so far. A later batch may have found a more recent sighting."""
    return last_sighting(read_output(spark, folders.out("positions"), POSITION + ", batch_id long").drop("batch_id"))


def live_alert_positions(spark: SparkSession, folder: str, set_name: str = "relief",
                         target: str | None = None) -> DataFrame:
    """Alerts of the line stream with their author's last position of the day before."""
    folders = StreamFolders(spark, "live_alert_positions", target)
    start_positions(stream_table(spark, folder, "status_lines"), stream_table(spark, folder, "raw_statuses"),
                    Tables(spark, folder).terms(set_name, lowercase=True), folders)
    return read_positions(spark, folders)
