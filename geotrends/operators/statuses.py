"""Profiles of delivered raw statuses: counts by language, day, place, area and grid.

Every report here is one aggregation with map-side partial aggregation, so a hot key
(a very active account, a popular place) is pre-aggregated in each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.functions import geo, text
from geotrends.operators.ingest import language_is, not_retweeted, with_full_text, with_location
from geotrends.operators.layout import explode_items

def _located() -> F.Column:
    return F.col("lon").isNotNull() & F.col("lat").isNotNull()


def _count_true(c) -> F.Column:
    return F.count(F.when(c, F.lit(1))).cast("bigint")


def count_rows(statuses: DataFrame) -> DataFrame:
    """Delivered rows and distinct status ids."""
    return statuses.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids"))


def resolve_locations(statuses: DataFrame) -> DataFrame:
    """Each row's resolved position, where it came from, and whether it is continental."""
    return with_location(statuses).select("id", "lon", "lat", "source", "in_usa")


def location_sources(statuses: DataFrame) -> DataFrame:
    """Rows and distinct ids per (location source, in continental box)."""
    return (resolve_locations(statuses).groupBy("source", "in_usa")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")))


def language_counts(statuses: DataFrame) -> DataFrame:
    """Per exact language code: rows, distinct ids, retweets, truncations, located rows."""
    df = with_location(statuses)
    return df.groupBy("lang").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        _count_true(F.col("retweeted")).alias("retweeted"),
        _count_true(F.col("truncated")).alias("truncated"),
        _count_true(_located()).alias("located"),
    )


def accepted_flag() -> F.Column:
    """English, not retweeted and continental (the ingest rule without keywords)."""
    return language_is("en") & not_retweeted() & F.col("in_usa")


def daily_activity(statuses: DataFrame) -> DataFrame:
    """Per UTC creation date: rows, distinct ids and authors, located and accepted ids.

    Rows are first reduced to one per day and id, and to one per day and author in a second,
    narrow pass, so no row is copied for each of the distinct counts.
    """
    day = F.to_date("created_at").alias("day")
    per_id = (with_location(statuses).groupBy(day, "id")
              .agg(F.count(F.lit(1)).alias("rows"), F.max(_located()).alias("located"),
                   F.max(accepted_flag()).alias("accepted"))
              .groupBy("day")
              .agg(F.sum("rows").alias("rows"), F.count("id").alias("distinct_ids"),
                   F.lit(0).cast("bigint").alias("distinct_users"),
                   _count_true(F.col("located") & F.col("id").isNotNull()).alias("located"),
                   _count_true(F.col("accepted") & F.col("id").isNotNull()).alias("accepted")))
    zero = F.lit(0).cast("bigint")
    per_user = (statuses.groupBy(day).agg(F.count_distinct("user.id").alias("distinct_users"))
                .select("day", zero.alias("rows"), zero.alias("distinct_ids"), "distinct_users",
                        zero.alias("located"), zero.alias("accepted")))
    counts = ["rows", "distinct_ids", "distinct_users", "located", "accepted"]
    return per_id.unionByName(per_user).groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])


def box_counts(statuses: DataFrame, boxes: list[tuple[int, str, geo.Box]], box_table: DataFrame) -> DataFrame:
    """Rows, distinct ids and authors inside each named area; areas may overlap.

    Each row lists the areas it falls in (the areas are inlined as literal tests), is
    exploded once per area, and the result is aggregated by area. Areas without rows
    come back with zero counts.
    """
    df = with_location(statuses)
    hits = F.array_compact(F.array(*[F.when(geo.in_box("lon", "lat", b), F.lit(bid)) for bid, _, b in boxes]))
    box, keep = explode_items(hits, "box_id")
    counted = (df.select(box, "id", F.col("user.id").alias("user_id")).where(keep)
               .groupBy("box_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
                    F.count_distinct("user_id").alias("distinct_users")))
    return (box_table.select("box_id", "box_name").join(counted, "box_id", "left")
            .select("box_id", "box_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "distinct_ids", "distinct_users")]))


def grid_density(statuses: DataFrame) -> DataFrame:
    """Located rows per one-degree cell ``(floor(lon), floor(lat))``."""
    df = with_location(statuses).where(_located())
    return (df.groupBy(F.floor("lon").cast("int").alias("cell_lon"), F.floor("lat").cast("int").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
                 F.count_distinct("user.id").alias("distinct_users")))


def text_length_stats(statuses: DataFrame) -> DataFrame:
    """Per language: texts, shortest, longest and mean full-text length in code points."""
    df = with_full_text(statuses).withColumn("len", F.length("full_text"))
    return df.groupBy("lang").agg(
        F.count("len").alias("texts"),
        F.min("len").cast("int").alias("min_len"),
        F.max("len").cast("int").alias("max_len"),
        F.avg("len").alias("mean_len"),
    )


def approx_text_length_quantiles(statuses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per language: approximate median, 90th and 99th percentile of full-text length.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so its memory
    does not grow with the rows; its rank error is at most ``1 / accuracy``.
    """
    df = with_full_text(statuses).withColumn("len", F.length("full_text")).where(F.col("len").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), q.alias("q"))
            .select("lang", "texts", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def place_counts(statuses: DataFrame) -> DataFrame:
    """Rows, distinct ids and authors per (place name, country code)."""
    df = statuses.where(F.col("place").isNotNull() & F.col("place.full_name").isNotNull())
    return (df.groupBy(F.col("place.full_name").alias("place_name"), F.col("place.country_code").alias("country_code"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
                 F.count_distinct("user.id").alias("distinct_users")))


def word_count(statuses: DataFrame) -> DataFrame:
    """Occurrences of each whitespace token of the full text; case and punctuation kept."""
    df = with_full_text(statuses)
    word, keep = explode_items(F.split("full_text", text.WS + "+"), "word")
    return (df.select(word).where(keep & (F.col("word") != ""))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
