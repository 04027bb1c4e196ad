"""Jobs over post archives: the feature table, keyword hits, counts and the post store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends import session
from geotrends.operators import archive, features
from geotrends.plans.common import Tables, write_parquet
from geotrends.sources.folders import finished_numbers
from geotrends.sources.tables import read_envelopes


def archive_features(t: Tables) -> DataFrame:
    return features.archive_features(t.post_archive)


def post_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of all archived posts, written and read back."""
    t = Tables(spark, folder)
    out = session.run_folder(spark, "post_features") + "/features"
    return write_parquet(archive_features(t), out)


def archive_file_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table of all posts in the archive JSON files under ``path``, written and read back."""
    session.prepare(spark)
    posts = read_envelopes(spark, path).select(F.explode("tweets").alias("post")).select("post.*")
    out = session.run_folder(spark, "archive_file_features") + "/features"
    return write_parquet(features.post_features(posts).select(*features.FEATURE_COLUMNS), out)


def filter_keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    return features.keyword_hits(archive_features(Tables(spark, folder)))


def hashtag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.hashtag_stats(archive_features(Tables(spark, folder)))


def keyword_max(spark: SparkSession, folder: str) -> DataFrame:
    return features.keyword_max(archive_features(Tables(spark, folder)))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return features.token_counts(archive_features(t), t.stop_words())


def archive_duplicate_posts(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_duplicate_posts(Tables(spark, folder).post_archive)


class PostStore:
    """A post table keyed by ``tweet_id``, kept as numbered versions in a folder.

    Each merge reads the newest version, upserts the new envelopes and writes the next
    version, so a failed merge leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = max(finished_numbers(spark, self.folder, "v"), default=0)

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"

    def current(self) -> DataFrame | None:
        return self.spark.read.parquet(self._path(self.version)) if self.version else None

    def merge(self, envelopes: DataFrame) -> DataFrame:
        merged = archive.merge_posts(self.current(), archive.store_candidates(envelopes))
        merged.write.mode("errorifexists").parquet(self._path(self.version + 1))
        self.version += 1
        return self.current()

    def posts(self) -> DataFrame:
        current = self.current()
        if current is None:
            raise ValueError("the store is empty")
        return current.select(*archive.STORE_COLUMNS)


def merge_archive_posts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert all envelopes into the post store at ``target``, or into a new one, and return it."""
    t = Tables(spark, folder)
    store = PostStore(spark, target or session.run_folder(spark, "post_store"))
    store.merge(t.post_archive)
    return store.posts()


