"""From raw statuses to accepted posts: language, retweet, area and keyword filters.

One definition serves batch and stream: :func:`accept_posts` is a pure transform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions import geo, text
from geotrends.sources.schemas import POST_COLUMNS

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def with_full_text(statuses: DataFrame) -> DataFrame:
    """Add ``full_text``: the extended text of a truncated status, else its text."""
    return statuses.withColumn("full_text", text.full_text())


def with_location(statuses: DataFrame, box: geo.Box = geo.USA_BOX) -> DataFrame:
    """Add ``lon``, ``lat``, ``source`` and ``in_usa`` from the point or place box."""
    loc = geo.resolved_location()
    return (statuses.withColumn("_loc", loc)
            .withColumn("lon", F.col("_loc.lon"))
            .withColumn("lat", F.col("_loc.lat"))
            .withColumn("source", F.col("_loc.source"))
            .withColumn("in_usa", geo.in_box("lon", "lat", box))
            .drop("_loc"))


def language_is(lang: str = "en") -> Column:
    """The language code equals ``lang`` exactly (case counts); null fails.

    Written as a plain comparison (null for a null code, which a filter drops) so that
    Parquet can skip row groups on it.
    """
    return F.col("lang") == F.lit(lang)


def not_retweeted() -> Column:
    """Drops rows flagged as retweets; a null flag passes. Pushable to the scan."""
    return F.col("retweeted").isNull() | (F.col("retweeted") == F.lit(False))


def local_english(statuses: DataFrame, box: geo.Box = geo.USA_BOX) -> DataFrame:
    """English, not retweeted statuses located inside ``box``, with text and location."""
    located = with_location(with_full_text(statuses), box)
    return located.where(language_is("en") & not_retweeted() & F.col("in_usa"))


def keyword_hit(keywords: list[str], full_text: Column | str = "full_text") -> Column:
    """Some keyword is a literal substring of the lowercased text.

    Keywords are used as given (not lowercased), so an upper-case keyword never hits.
    """
    ft = F.col(full_text) if isinstance(full_text, str) else full_text
    return text.contains_any(F.lower(ft), keywords)


def project_post(df: DataFrame) -> DataFrame:
    """The five post fields of a located status."""
    return df.select(
        F.col("id").alias("tweet_id"),
        F.date_format("created_at", DATE_FORMAT).alias("tweet_date"),
        F.col("full_text").alias("tweet_text"),
        F.col("user.name").alias("tweet_user_name"),
        geo.point_array("lon", "lat").alias("tweet_location"),
    )


def accept_posts(statuses: DataFrame, keywords: list[str], box: geo.Box = geo.USA_BOX,
                 lang: str = "en") -> DataFrame:
    """Accepted posts: ``lang`` exactly, not retweeted, inside ``box``, some keyword hit.

    Every accepted delivered row is kept, so redeliveries stay.
    """
    located = with_location(with_full_text(statuses), box)
    accepted = located.where(language_is(lang) & not_retweeted() & F.col("in_usa") & keyword_hit(keywords))
    return project_post(accepted).select(*POST_COLUMNS)


def track_filter(statuses: DataFrame, terms: list[str], box: geo.Box | None,
                 combine: str = "any") -> DataFrame:
    """Statuses that mention a tracked term or lie in ``box``, as a feed-side filter would.

    ``terms`` should already be lowercased; they are matched as literal substrings of
    the lowercased full text. ``combine`` is ``any`` (term or box) or ``all`` (both).
    """
    if combine not in ("any", "all"):
        raise ValueError("combine must be 'any' or 'all'")
    df = with_location(with_full_text(statuses))
    term_hit = text.contains_any(F.lower("full_text"), terms)
    box_hit = geo.in_box("lon", "lat", box) if box is not None else F.lit(combine == "all")
    keep = (term_hit | box_hit) if combine == "any" else (term_hit & box_hit)
    return df.where(keep).select("id", F.col("user.id").alias("user_id"), "full_text", "lon", "lat")
