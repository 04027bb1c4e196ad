"""Post store maintenance over archive envelopes: upserts and repeated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.operators.features import archive_elements
from geotrends.operators.quality import all_equal, with_digest
from geotrends.sources.schemas import POST_COLUMNS

STORE_COLUMNS = POST_COLUMNS + ["archive_id", "saved_at"]


def store_candidates(archive: DataFrame) -> DataFrame:
    """Archive elements with an id, with the envelope and position they came from."""
    return archive_elements(archive).where(F.col("tweet_id").isNotNull()).select(*STORE_COLUMNS, "position")


def merge_posts(store: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Upsert ``candidates`` into ``store``: one row per id, the newest version winning.

    The newest version has the latest ``saved_at``, then the highest ``archive_id``,
    then the last position within its envelope. Taking that maximum is associative,
    commutative and idempotent, so merging the same envelopes again, in any order or
    grouping, leaves the store unchanged. It is a partial aggregate, so hot ids are
    reduced in each task first.
    """
    rows = candidates if store is None else store.select(*STORE_COLUMNS, "position").unionByName(candidates)
    newest = F.max(F.struct("saved_at", "archive_id", "position", *POST_COLUMNS))
    return (rows.groupBy("tweet_id").agg(newest.alias("k"))
            .select("tweet_id", "k.tweet_date", "k.tweet_text", "k.tweet_user_name", "k.tweet_location",
                    "k.archive_id", "k.saved_at", "k.position"))


def archive_duplicate_posts(archive: DataFrame) -> DataFrame:
    """Posts carried by more than one archive position, and whether all copies agree."""
    elements = archive_elements(archive).where(F.col("tweet_id").isNotNull())
    return (with_digest(elements, POST_COLUMNS).groupBy("tweet_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("archive_id").alias("envelopes"),
                 F.min("archive_id").alias("first_archive_id"), F.max("archive_id").alias("last_archive_id"),
                 all_equal().alias("identical"))
            .where(F.col("occurrences") >= 2))
