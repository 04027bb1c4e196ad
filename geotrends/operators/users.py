"""Author reports: activity, display names, most active authors, home regions, bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.operators.ingest import with_location

def _located() -> F.Column:
    return F.col("lon").isNotNull() & F.col("lat").isNotNull()


def user_activity(statuses: DataFrame) -> DataFrame:
    """Per author: rows, distinct ids, first and last creation time, languages used and
    the share of located rows. All aggregates are partial, so a very active author is
    reduced inside each task before the shuffle."""
    df = with_location(statuses).where(F.col("user.id").isNotNull())
    return (df.groupBy(F.col("user.id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("statuses"),
                 F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
                 F.array_sort(F.collect_set("lang")).alias("langs"),
                 F.count(F.when(_located(), F.lit(1))).alias("_located"))
            .select("user_id", "rows", "statuses", "first_seen", "last_seen", "langs",
                    (F.col("_located") / F.col("rows")).alias("located_share")))


def user_name_changes(statuses: DataFrame) -> DataFrame:
    """Authors seen under two or more distinct display names (exact strings)."""
    names = (statuses.where(F.col("user.id").isNotNull() & F.col("user.name").isNotNull())
             .select(F.col("user.id").alias("user_id"), F.col("user.name").alias("name")).distinct())
    return (names.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("name")).alias("names"))
            .where(F.col("name_count") >= 2))


def top_users(candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most distinct statuses, ties by author id."""
    counts = (candidates.where(F.col("user.id").isNotNull())
              .groupBy(F.col("user.id").alias("user_id")).agg(F.count_distinct("id").alias("statuses")))
    order = [F.desc("statuses"), F.asc("user_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "statuses")


def user_home_region(clustered: DataFrame) -> DataFrame:
    """Per author: the cluster with most distinct statuses (ties to the lower cluster),
    that count and the author's distinct statuses over all clusters.

    Each status is reduced to the few clusters it was delivered in; the first of them counts
    it for the total, so both counts come from one pass.
    """
    statuses = (clustered.where(F.col("user.id").isNotNull())
                .groupBy(F.col("user.id").alias("user_id"), "id").agg(F.collect_set("cluster").alias("clusters"))
                .select("user_id", "id", F.posexplode("clusters").alias("pos", "cluster")))
    per_cluster = (statuses.groupBy("user_id", "cluster")
                   .agg(F.count("id").alias("n"), F.count(F.when(F.col("pos") == 0, F.col("id"))).alias("firsts")))
    return (per_cluster.groupBy("user_id")
            .agg(F.max(F.struct("n", (-F.col("cluster")).alias("neg"))).alias("b"),
                 F.sum("firsts").alias("total_statuses"))
            .select("user_id", (-F.col("b.neg")).cast("int").alias("home_cluster"),
                    F.col("b.n").alias("home_statuses"), "total_statuses"))


def status_times(statuses: DataFrame) -> DataFrame:
    """The distinct ``(user_id, id, created_at)`` of statuses with an author and a time."""
    return (statuses.where(F.col("user.id").isNotNull() & F.col("created_at").isNotNull())
            .select(F.col("user.id").alias("user_id"), "id", "created_at").distinct())


def user_bursts(times: DataFrame, gap_seconds: int = 600, bucket_seconds: int = 3600) -> DataFrame:
    """Split each author's statuses into bursts separated by more than ``gap_seconds``.

    ``times`` are the rows of :func:`status_times`; they are read several times, so a large
    table should be stored. A single author may hold a
    large share of all rows, so the per-author timeline is never sorted in one task:
    it is cut into ``bucket_seconds`` time buckets, each bucket is ordered on its own,
    and the only cross-bucket facts (the previous bucket's last time and last burst
    start) come from a small per-bucket summary with one row per author and bucket.
    """
    gap = gap_seconds * 1_000_000
    s = (times.withColumn("t", F.unix_micros("created_at"))
         .withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000))))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("t")
    s = s.withColumn("prev_t", F.lag("t").over(in_bucket))

    bucket_order = Window.partitionBy("user_id").orderBy("bucket")
    last_times = (s.groupBy("user_id", "bucket").agg(F.max("t").alias("last_t"))
                  .withColumn("prev_bucket_t", F.lag("last_t").over(bucket_order))
                  .select("user_id", "bucket", "prev_bucket_t"))
    s = (s.join(last_times, ["user_id", "bucket"])
         .withColumn("prev", F.coalesce("prev_t", "prev_bucket_t"))
         .withColumn("is_start", F.col("prev").isNull() | ((F.col("t") - F.col("prev")) > gap))
         .withColumn("start_here", F.max(F.when(F.col("is_start"), F.col("t")))
                     .over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    carried = (s.groupBy("user_id", "bucket").agg(F.max(F.when(F.col("is_start"), F.col("t"))).alias("last_start"))
               .withColumn("carry", F.last("last_start", ignorenulls=True)
                           .over(bucket_order.rowsBetween(Window.unboundedPreceding, -1)))
               .select("user_id", "bucket", "carry"))
    s = s.join(carried, ["user_id", "bucket"]).withColumn("burst", F.coalesce("start_here", "carry"))
    return (s.groupBy("user_id", "burst")
            .agg(F.min("created_at").alias("burst_start"), F.max("created_at").alias("burst_end"),
                 F.count(F.lit(1)).alias("statuses"))
            .select("user_id", "burst_start", "burst_end", "statuses"))


def approx_distinct_users_daily(statuses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day: rows and an estimate of distinct authors from a mergeable HLL sketch.

    With ``lg_k = 14`` the sketch's relative error is about 1%, and small counts are
    kept as exact coupon lists, so days with few authors come out exact.
    """
    df = statuses.where(F.col("created_at").isNotNull() & F.col("user.id").isNotNull())
    return (df.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user.id"), lg_k)).alias("users_estimate")))
