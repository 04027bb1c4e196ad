"""Hashtags and mentions of delivered statuses: per hour, pairs, top lists.

Tags come from the cleaned full text (lowercased, whitespace collapsed, ``.`` and
``,`` deleted), so ``#Fire`` and ``#fire,`` are one tag while ``#fire!`` is another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.functions import text
from geotrends.operators.ingest import with_full_text
from geotrends.operators.layout import explode_items


def with_tags(statuses: DataFrame) -> DataFrame:
    """Add ``tags``: the hashtags of the cleaned full text, repeats kept."""
    return with_full_text(statuses).withColumn("tags", text.hashtags(text.clean_text("full_text")))


def hourly_hashtag_counts(statuses: DataFrame) -> DataFrame:
    """Per creation hour (UTC) and hashtag: occurrences and distinct statuses."""
    df = with_tags(statuses).where(F.col("created_at").isNotNull())
    tag, keep = explode_items(F.col("tags"), "hashtag")
    return (df.select(F.date_trunc("hour", "created_at").alias("hour"), "id", tag).where(keep)
            .groupBy("hour", "hashtag")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("statuses")))


def hourly_top_hashtags(statuses: DataFrame, k: int = 10) -> DataFrame:
    """Per creation hour, the ``k`` hashtags with most occurrences (ties by tag): the
    trending chart over time. Ranks are taken over the hourly counts, whose groups are
    hours, so no group is larger than one hour's hashtags."""
    counts = hourly_hashtag_counts(statuses).select("hour", "hashtag", "occurrences")
    return ranked_within(counts, "hour", [F.desc("occurrences"), F.asc("hashtag")], k).select(
        "hour", "rank", "hashtag", "occurrences")


def tag_pairs(tags: F.Column) -> F.Column:
    """Every unordered pair of different tags of one status, as ``(tag_a, tag_b)`` with
    ``tag_a < tag_b``. A tag repeated in the status pairs only with others."""
    distinct = F.array_sort(F.array_distinct(tags))
    return F.flatten(F.transform(
        distinct,
        lambda a, i: F.transform(F.slice(distinct, i + 2, F.size(distinct)),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))


def hashtag_cooccurrence(statuses: DataFrame) -> DataFrame:
    """Pairs of different hashtags used together, with the distinct statuses using both.

    Pairs are formed within one status only; their number per status is bounded by
    the status's own length.
    """
    df = with_tags(statuses).where(F.size("tags") >= 2)
    return (df.select("id", F.inline(tag_pairs(F.col("tags"))))
            .groupBy("tag_a", "tag_b").agg(F.count_distinct("id").alias("statuses")))


def mention_counts(statuses: DataFrame) -> DataFrame:
    """Per mentioned handle: occurrences and distinct statuses."""
    mention, keep = explode_items(text.mentions(text.clean_text("full_text")), "mention")
    df = with_full_text(statuses).select("id", mention).where(keep)
    return df.groupBy("mention").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("statuses"))


def top_hashtags(statuses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags with their counts, ties by tag.

    Counts are exact: a partial aggregate per task, one shuffle of the per-task
    totals, and a top-``k`` without a global sort. Exact counts meet any error bound.
    """
    tag, keep = explode_items(F.col("tags"), "hashtag")
    counts = (with_tags(statuses).select(tag).where(keep)
              .groupBy("hashtag").agg(F.count(F.lit(1)).alias("est_count")))
    top = counts.orderBy(F.desc("est_count"), F.asc("hashtag")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("est_count"), F.asc("hashtag")))
    return top.select(rank.cast("int").alias("rank"), "hashtag", "est_count")


def ranked_within(df: DataFrame, group: str, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """Top ``k`` rows of each group by ``order``, numbered from 1.

    A ``row_number <= k`` filter plans as a per-task group limit before the shuffle, so
    only ``k`` rows per group and task move.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def top_hashtags_by_cluster(candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used hashtags of each cluster of already clustered statuses."""
    tag, keep = explode_items(text.hashtags(text.clean_text("full_text")), "hashtag")
    counts = (candidates.select("cluster", tag).where(keep)
              .groupBy("cluster", "hashtag").agg(F.count(F.lit(1)).alias("occurrences")))
    return ranked_within(counts, "cluster", [F.desc("occurrences"), F.asc("hashtag")], k).select(
        "cluster", "rank", "hashtag", "occurrences")
