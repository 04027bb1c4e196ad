"""Jobs over delivered raw statuses: ingest, profiles, quality, hashtags and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrends import session
from geotrends.functions import text
from geotrends.operators import hashtags, ingest, lookups, movements, quality, statuses, suggestions, users
from geotrends.operators.clustering import assign_clusters
from geotrends.operators.layout import explode_items
from geotrends.plans.common import Tables, write_parquet
from geotrends.sources import sinks
from geotrends.sources.folders import child_names
from geotrends.sources.tables import read_json_posts


def ingest_posts(spark: SparkSession, folder: str, set_name: str = "default") -> DataFrame:
    """Accepted posts of the raw statuses, appended as JSON lines and read back.

    Keywords are the terms of ``set_name``; the rule is :func:`ingest.accept_posts`.
    """
    t = Tables(spark, folder)
    posts = ingest.accept_posts(t.raw_statuses, t.terms(set_name))
    out = session.run_folder(spark, "ingest_posts") + "/posts"
    sinks.append_json(posts, out)
    return read_json_posts(spark, out)


def preview_posts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` accepted posts by id, then date, text and author (nulls first)."""
    t = Tables(spark, folder)
    posts = ingest.accept_posts(t.raw_statuses, t.terms("default"))
    order = [F.asc_nulls_first(c) for c in ("tweet_id", "tweet_date", "tweet_text", "tweet_user_name")]
    first = posts.orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return first.select(position.alias("position"), "tweet_id", "tweet_date", "tweet_text", "tweet_user_name")


def write_post_envelopes(spark: SparkSession, folder: str, posts_per_file: int = 1000,
                         target: str | None = None) -> DataFrame:
    """Accepted posts stored as archive envelope files, read back and flattened.

    Each write to the same ``target`` is a new numbered version, ``v1``, ``v2`` and so on, that
    takes the place of the one before, so writing again adds no copies and deletes nothing.
    """
    t = Tables(spark, folder)
    posts = ingest.accept_posts(t.raw_statuses, t.terms("default"))
    base = target.rstrip("/") if target else session.run_folder(spark, "post_envelopes")
    # Past unfinished versions too: their folders cannot be written again.
    versions = [name[1:] for name in child_names(spark, base) if name.startswith("v")]
    out = f"{base}/v{max((int(v) for v in versions if v.isdigit()), default=0) + 1}"
    sinks.write_envelopes(posts, out, posts_per_file)
    return sinks.read_envelope_posts(spark, out)


def filter_track_terms(spark: SparkSession, folder: str, set_name: str = "relief", box_name: str = "usa",
                       combine: str = "any") -> DataFrame:
    """Statuses mentioning a term of ``set_name`` or lying in the area ``box_name``."""
    t = Tables(spark, folder)
    box = lookups.named_box(t.geo_boxes, box_name)
    return ingest.track_filter(t.raw_statuses, t.terms(set_name, lowercase=True), box, combine)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.count_rows(Tables(spark, folder).raw_statuses)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.word_count(Tables(spark, folder).raw_statuses)


def resolve_locations(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.resolve_locations(Tables(spark, folder).raw_statuses)


def location_sources(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.location_sources(Tables(spark, folder).raw_statuses)


def language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.language_counts(Tables(spark, folder).raw_statuses)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.daily_activity(Tables(spark, folder).raw_statuses)


def box_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    boxes = t.geo_boxes
    return statuses.box_counts(t.raw_statuses, lookups.box_rows(boxes), boxes)


def grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.grid_density(Tables(spark, folder).raw_statuses)


def text_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.text_length_stats(Tables(spark, folder).raw_statuses)


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.approx_text_length_quantiles(Tables(spark, folder).raw_statuses)


def place_counts(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.place_counts(Tables(spark, folder).raw_statuses)


def validate_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """The rule report, with rows breaking a row-level rule written to a quarantine."""
    t = Tables(spark, folder)
    out = session.run_folder(spark, "validate_statuses")
    quarantine = write_parquet(quality.rule_quarantine(t.raw_statuses), out + "/quarantine")
    return write_parquet(quality.rule_report_from_quarantine(quarantine, t.raw_statuses), out + "/report")


def dedupe_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per status id, written as the deduplicated status table."""
    t = Tables(spark, folder)
    out = session.run_folder(spark, "dedupe_statuses") + "/statuses"
    return write_parquet(quality.dedupe_statuses(t.raw_statuses), out)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_deliveries(Tables(spark, folder).raw_statuses)


def hourly_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hourly_hashtag_counts(Tables(spark, folder).raw_statuses)


def hourly_top_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return hashtags.hourly_top_hashtags(Tables(spark, folder).raw_statuses, k)


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_cooccurrence(Tables(spark, folder).raw_statuses)


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.mention_counts(Tables(spark, folder).raw_statuses)


def approx_top_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return hashtags.top_hashtags(Tables(spark, folder).raw_statuses, k)


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    return users.approx_distinct_users_daily(Tables(spark, folder).raw_statuses)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_activity(Tables(spark, folder).raw_statuses)


def user_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_name_changes(Tables(spark, folder).raw_statuses)


def user_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's bursts of statuses with at most ten minutes between neighbours."""
    times = users.status_times(Tables(spark, folder).raw_statuses)
    return users.user_bursts(write_parquet(times, session.run_folder(spark, "user_bursts") + "/times"))


def top_users(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return users.top_users(ingest.local_english(Tables(spark, folder).raw_statuses), k)


def _local_clustered(t: Tables) -> DataFrame:
    return assign_clusters(ingest.local_english(t.raw_statuses), t.centres())


def user_home_region(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_home_region(_local_clustered(Tables(spark, folder)))


def top_hashtags_by_cluster(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return hashtags.top_hashtags_by_cluster(_local_clustered(Tables(spark, folder)), k)


def keyword_daily_trend(spark: SparkSession, folder: str, set_name: str = "relief") -> DataFrame:
    """Per UTC day and term of ``set_name``: distinct accepted local statuses containing it."""
    t = Tables(spark, folder)
    terms = t.terms(set_name, lowercase=True)
    df = ingest.local_english(t.raw_statuses).where(F.col("created_at").isNotNull())
    matched = text.matching_terms(F.lower("full_text"), terms)
    term, keep = explode_items(matched, "term")
    return (df.select(F.to_date("created_at").alias("day"), "id", term).where(keep)
            .groupBy("day", "term").agg(F.count_distinct("id").alias("statuses")))


def region_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Daily moves of authors between regions, in any language, retweets left out."""
    t = Tables(spark, folder)
    local = ingest.with_location(t.raw_statuses).where(ingest.not_retweeted() & F.col("in_usa"))
    return movements.region_moves(assign_clusters(local, t.centres()))


def regional_keyword_spikes(spark: SparkSession, folder: str, set_name: str = "relief") -> DataFrame:
    """Hours in which a region's statuses with a term of ``set_name`` jump above the day before."""
    t = Tables(spark, folder)
    hits = _local_clustered(t).where(ingest.keyword_hit(t.terms(set_name, lowercase=True)))
    # Written once, as the first hour and the comparison both read it.
    out = session.run_folder(spark, "regional_keyword_spikes") + "/hourly"
    return movements.spikes(write_parquet(movements.hourly_statuses(hits), out))


def suggest_watch_terms(spark: SparkSession, folder: str, set_name: str = "relief", k: int = 50) -> DataFrame:
    """Words that people use in posts with a term of ``set_name`` far more than in other posts."""
    t = Tables(spark, folder)
    counts = suggestions.word_authors(t.raw_statuses, t.terms(set_name, lowercase=True), t.stop_words())
    return suggestions.suggested_terms(write_parquet(counts, session.run_folder(spark, "suggest_watch_terms") + "/words"), k)
