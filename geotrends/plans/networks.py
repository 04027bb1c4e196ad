"""Jobs on how accounts, hashtags and posts are connected."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends import session
from geotrends.operators import communities, hashtags, hot_spots, influence, ingest
from geotrends.plans.common import Tables, write_parquet


def _store(spark: SparkSession, job: str) -> Callable[[DataFrame], DataFrame]:
    """Writes each table of a job with many rounds to a folder of its own and reads it back."""
    folder, numbers = session.run_folder(spark, job), count()
    return lambda df: write_parquet(df, f"{folder}/{next(numbers)}")


def mention_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts ranked by the mentions they get, where a mention by an influential account weighs more."""
    links = influence.mention_links(Tables(spark, folder).raw_statuses)
    return influence.mention_influence(links, _store(spark, "mention_influence"))


def hashtag_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags that are used together, as groups, with the modularity of the whole grouping."""
    pairs = hashtags.hashtag_cooccurrence(Tables(spark, folder).raw_statuses).toDF("a", "b", "weight")
    found = communities.communities(pairs, _store(spark, "hashtag_communities"))
    return found.select(F.col("node").alias("hashtag"), "community", "modularity")


def incident_hot_spots(spark: SparkSession, folder: str, set_name: str = "relief") -> DataFrame:
    """Places and times where several people post a term of ``set_name`` close together."""
    t = Tables(spark, folder)
    hits = ingest.local_english(t.raw_statuses).where(
        ingest.keyword_hit(t.terms(set_name, lowercase=True)) & F.col("created_at").isNotNull() & F.col("user.id").isNotNull())
    posts = hits.select("id", F.col("user.id").alias("user_id"), "created_at", "lon", "lat")
    return hot_spots.hot_spots(posts, _store(spark, "incident_hot_spots"))
