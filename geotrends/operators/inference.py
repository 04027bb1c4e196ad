"""Placing unlocated statuses into a region by the legend words they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.functions import text

# Legends of at most this many words become part of the scoring expression.
LEGEND_LITERAL_ROWS = 5_000


def best_cluster(candidates: DataFrame, legend_words: DataFrame, stop_words: list[str],
                 literal_rows: int = LEGEND_LITERAL_ROWS) -> DataFrame:
    """One row per candidate row: the cluster sharing most distinct words with it.

    ``legend_words`` holds ``(cluster, word)``. The score of a cluster is the number of
    the candidate's distinct non-stop words among its legend words; the best cluster
    wins, ties to the lower id; with no shared word the cluster is null and the score 0.
    A legend of at most ``literal_rows`` words is compared within each row, without any
    shuffle of candidates; a longer one is joined by word.
    """
    words = F.array_distinct(F.filter(text.cleaned_words(text.clean_text("full_text")),
                                      lambda w: text.not_stop_word(w, stop_words)))
    legend = legend_words.limit(literal_rows + 1).collect()
    if len(legend) > literal_rows:
        return joined_scores(candidates, legend_words, words)
    by_cluster: dict[int, list[str]] = {}
    for row in legend:
        by_cluster.setdefault(row.cluster, []).append(row.word)
    if not by_cluster:
        return candidates.select("id", F.lit(None).cast("int").alias("cluster"), F.lit(0).alias("score"))
    scores = [F.struct(F.coalesce(F.size(F.array_intersect("words", F.array(*map(F.lit, own)))), F.lit(0)).alias("score"),
                       F.lit(-cluster).alias("neg")) for cluster, own in sorted(by_cluster.items())]
    best = candidates.select("id", words.alias("words")).select("id", F.array_max(F.array(*scores)).alias("b"))
    return best.select("id", F.when(F.col("b.score") > 0, -F.col("b.neg")).cast("int").alias("cluster"),
                       F.greatest("b.score", F.lit(0)).alias("score"))


def joined_scores(candidates: DataFrame, legend_words: DataFrame, words: F.Column) -> DataFrame:
    """The best cluster of each candidate by a join on words, for legends of any size.

    Identical candidates are scored once per distinct ``(id, full_text)``, and the result is
    joined back to every candidate row, so a group of copies is a skewed join partition
    (split by adaptive execution), never one oversized value.
    """
    keys = candidates.select("id", "full_text").distinct()
    exploded = keys.select("id", "full_text", F.explode_outer(words).alias("word"))
    matched = exploded.join(legend_words, "word", "left")
    scores = matched.groupBy("id", "full_text", "cluster").agg(F.count("cluster").alias("score"))
    best = (scores.groupBy("id", "full_text")
            .agg(F.max(F.when(F.col("score") > 0, F.struct("score", (-F.col("cluster")).alias("neg")))).alias("b"))
            .select(F.col("id").alias("k_id"), F.col("full_text").alias("k_text"), "b"))
    rows = candidates.select("id", "full_text")
    joined = rows.join(best, rows.id.eqNullSafe(best.k_id) & rows.full_text.eqNullSafe(best.k_text), "left")
    return joined.select("id", (-F.col("b.neg")).cast("int").alias("cluster"),
                         F.coalesce(F.col("b.score"), F.lit(0)).cast("int").alias("score"))
