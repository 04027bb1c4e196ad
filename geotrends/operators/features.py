"""Archived posts to the feature table: cleaned text, hashtag and keyword counts, position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.functions import geo, text
from geotrends.operators.layout import spread
from geotrends.sources.schemas import POST_COLUMNS

FEATURE_COLUMNS = POST_COLUMNS + ["hashtag_count", "keyword_count", "lon", "lat"]


def archive_elements(archive: DataFrame) -> DataFrame:
    """One row per element of ``tweets``: the envelope's id and save time, the element's
    position in the list and its five post fields."""
    return (archive.select("archive_id", "saved_at", F.posexplode("tweets").alias("position", "post"))
            .select("archive_id", "saved_at", "position", "post.*"))


def post_features(posts: DataFrame, keyword: str = "help") -> DataFrame:
    """Add cleaned text, hashtag and ``keyword``-prefix counts, and split coordinates.

    Counts are null for null text. ``lon`` is element 0 and ``lat`` element 1.
    """
    cleaned = text.clean_text("tweet_text")
    lon, lat = geo.split_point("tweet_location")
    return (posts.withColumn("tweet_text", cleaned)
            .withColumn("hashtag_count", text.count_hashtags("tweet_text"))
            .withColumn("keyword_count", text.count_prefixed("tweet_text", keyword))
            .withColumn("lon", lon)
            .withColumn("lat", lat))


def archive_features(archive: DataFrame, keyword: str = "help") -> DataFrame:
    """The feature table of an archive: one row per archived post element.

    Envelopes vary from one post to thousands, so posts are spread after flattening
    when the archive arrives in fewer partitions than there are cores.
    """
    return post_features(spread(archive_elements(archive)), keyword).select(*FEATURE_COLUMNS)


def keyword_hits(features: DataFrame) -> DataFrame:
    """Posts with at least one keyword-prefixed word."""
    return features.where(F.col("keyword_count") >= 1)


def hashtag_stats(features: DataFrame) -> DataFrame:
    """Highest and total hashtag count."""
    return features.agg(F.max("hashtag_count").alias("max_hashtags"),
                        F.coalesce(F.sum("hashtag_count"), F.lit(0)).cast("bigint").alias("total_hashtags"))


def keyword_max(features: DataFrame) -> DataFrame:
    """Highest keyword count of any post."""
    return features.agg(F.max("keyword_count").alias("max_keywords"))


def token_counts(features: DataFrame, stop_words: list[str]) -> DataFrame:
    """Number of non-stop words of each post; 0 for null text."""
    words = text.cleaned_words("tweet_text")
    kept = F.filter(words, lambda w: text.not_stop_word(w, stop_words))
    count = F.when(F.col("tweet_text").isNull(), F.lit(0)).otherwise(F.size(kept))
    return features.select("tweet_id", count.cast("int").alias("token_count"))
