"""How posts move and surge in time: authors between regions, and keyword hits per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def region_moves(clustered: DataFrame) -> DataFrame:
    """Per day and pair of regions: how often authors went from one to the other, and how many did.

    An author's sightings are ordered by time, equal times by region. One author may hold a
    large share of all rows, so sightings are ordered within each hour, and the first of an
    hour follows the last of that author's hour before, from a table with one row for each.
    """
    seen = (clustered.where(F.col("user.id").isNotNull() & F.col("created_at").isNotNull())
            .select(F.col("user.id").alias("user_id"), "created_at", "cluster").distinct()
            .withColumn("hour", F.date_trunc("hour", "created_at")))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("created_at", "cluster")
    last = F.max_by("cluster", F.struct("created_at", "cluster")).alias("last")
    before = (seen.groupBy("user_id", "hour").agg(last)
              .select("user_id", "hour", F.lag("last").over(Window.partitionBy("user_id").orderBy("hour")).alias("before")))
    steps = (seen.withColumn("previous", F.lag("cluster").over(in_hour)).join(before, ["user_id", "hour"])
             .select("user_id", F.to_date("created_at").alias("day"),
                     F.coalesce("previous", "before").alias("from_cluster"), F.col("cluster").alias("to_cluster")))
    return (steps.where(F.col("from_cluster") != F.col("to_cluster")).groupBy("day", "from_cluster", "to_cluster")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users")))


def hourly_statuses(hits: DataFrame) -> DataFrame:
    """Distinct statuses per region and hour."""
    return (hits.where(F.col("created_at").isNotNull())
            .groupBy("cluster", F.date_trunc("hour", "created_at").alias("hour"))
            .agg(F.count_distinct("id").alias("statuses")))


def spikes(hourly: DataFrame, times: int = 3, least: int = 3) -> DataFrame:
    """Hours with at least ``least`` statuses and ``times`` the region's mean over the 24 hours before.

    Hours without statuses count as 0. The first 24 hours of the whole table have no full day
    before them and give no rows.
    """
    first = hourly.agg(F.min("hour")).first()[0]
    number = F.unix_seconds("hour") / 3600
    day_before = Window.partitionBy("cluster").orderBy(number).rangeBetween(-24, -1)
    return (hourly.withColumn("previous_day", F.coalesce(F.sum("statuses").over(day_before), F.lit(0)))
            .where((F.col("statuses") >= least) & (F.col("statuses") * 24 >= F.col("previous_day") * times)
                   & (F.col("hour") >= F.lit(first).cast("timestamp") + F.expr("interval 24 hours")))
            .select("cluster", "hour", "statuses", "previous_day"))
