"""Influence of accounts in the network of mentions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.functions import text
from geotrends.operators.ingest import with_full_text
from geotrends.operators.layout import explode_items

# Share of an account's influence that its mentions hand on.
DAMPING = 0.85
# Steps of the ranking between two stored rounds, and the relative change of any score at which it ends.
STEPS, TOLERANCE = 4, 1e-4


def mention_links(statuses: DataFrame) -> DataFrame:
    """Distinct links (source, target) from authors' handles to the other handles they mention.

    Handles are cleaned like texts: in lower case, without ``.`` and ``,``.
    """
    name = F.col("user.screen_name")
    mention, keep = explode_items(text.mentions(text.clean_text("full_text")), "target")
    return (with_full_text(statuses.where(name != ""))
            .select(F.concat(F.lit("@"), text.strip_punctuation(F.lower(name))).alias("source"), mention)
            .where(keep & (F.col("source") != F.col("target"))).distinct())


def passed_on(links: DataFrame, scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """(handle, score) of ``accounts`` and all targets: one, and what the sources of the links hand on."""
    given = links.join(scores.withColumnRenamed("handle", "source"), "source").select(
        F.col("target").alias("handle"), (DAMPING * F.col("score") / F.col("links")).alias("score"))
    return (given.unionByName(accounts.select("handle", F.lit(1.0).alias("score")))
            .groupBy("handle").agg(F.sum("score").alias("score")))


def mention_influence(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(handle, mentioned_by, score) of every account with a link; scores sum to one.

    An account's score is a base share and the scores of those who mention it, each divided among
    all whom they mention. What accounts without mentions hold is dealt to all alike, which
    only changes the scale, so it is left out until the end. An account that mentions nobody
    passes nothing on; the rounds run over the others alone and it is scored once, last.
    ``store`` writes a table and reads it back, so each round starts from files.
    """
    outgoing = links.groupBy("source").agg(F.count(F.lit(1)).alias("links"))
    links = store(links.join(outgoing, "source"))
    sources = store(links.select(F.col("source").alias("handle")).distinct())
    inner = store(links.join(sources.withColumnRenamed("handle", "target"), "target", "left_semi"))
    scores, change = sources.withColumn("score", F.lit(1.0)), 1.0
    while change > TOLERANCE:
        after = scores
        for _ in range(STEPS):
            after = passed_on(inner, after, sources)
        after = store(after)
        moved = after.join(scores.withColumnRenamed("score", "before"), "handle")
        change = moved.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0] or 0.0
        scores = after
    accounts = links.select(F.explode(F.array("source", "target")).alias("handle")).distinct()
    incoming = links.groupBy(F.col("target").alias("handle")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    every = store(passed_on(links, scores, accounts).join(incoming, "handle", "left"))
    total = every.agg(F.sum("score")).first()[0]
    return every.select("handle", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
                        (F.col("score") / F.lit(total)).alias("score"))
