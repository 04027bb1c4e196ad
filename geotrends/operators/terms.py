"""Words per region: counts, ranks, top words with ties, distinctive words, legends.

The heavy step is one aggregation of (cluster, word) pairs, with map-side partial
counts. Everything after it runs on that aggregated table. Ranks come from a count
histogram instead of a window over whole clusters, so a cluster holding a third of
all words is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.functions import text
from geotrends.operators.hashtags import ranked_within
from geotrends.operators.layout import explode_items


def post_words(clustered: DataFrame, stop_words: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per non-stop word of each post's cleaned text, repeats kept.

    Words are filtered after the explode, where the test is generated code.
    """
    keys = keys or ["cluster"]
    word, keep = explode_items(F.split("tweet_text", " "), "word")
    exploded = clustered.select(*keys, word).where(keep)
    return exploded.where((F.col("word") != "") & text.not_stop_word("word", stop_words))


def word_counts(words: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences per (keys, word)."""
    keys = keys or ["cluster"]
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("word_count"))


def ranked_word_counts(counts: DataFrame) -> DataFrame:
    """Add ``word_rank`` = 1 + the number of words in the cluster with a higher count.

    The histogram ``(cluster, word_count) -> words`` is small: a cluster with N words
    has at most about sqrt(2N) distinct counts. The running total over it is cheap, and
    it is joined back on ``(cluster, word_count)``; adaptive execution measures it and
    broadcasts it, so the many words sharing a low count are not gathered in one task.
    """
    hist = counts.groupBy("cluster", "word_count").agg(F.count(F.lit(1)).alias("n"))
    higher = F.sum("n").over(Window.partitionBy("cluster").orderBy(F.desc("word_count"))
                             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select("cluster", "word_count", (F.coalesce(higher, F.lit(0)) + 1).cast("int").alias("word_rank"))
    return counts.join(ranks, ["cluster", "word_count"]).select("cluster", "word", "word_count", "word_rank")


def top_words(counts: DataFrame, keys: list[str] | None = None, ties: str = "all") -> DataFrame:
    """Words whose count equals their group's maximum.

    With ``ties="all"`` every tied word is kept; with ``ties="first"`` only the first
    in code-point order. The maxima have one row per group and are joined back on
    (group, count); the single first word is a partial ``min`` per group.
    """
    keys = keys or ["cluster"]
    if ties not in ("all", "first"):
        raise ValueError("ties must be 'all' or 'first'")
    if ties == "first":
        best = counts.groupBy(*keys).agg(F.max("word_count").alias("max_count"))
        firsts = (counts.join(best, keys).where(F.col("word_count") == F.col("max_count"))
                  .groupBy(*keys).agg(F.min("word").alias("word"), F.max("max_count").alias("max_count")))
        return firsts.select(*keys, "word", "max_count")
    maxima = counts.groupBy(*keys).agg(F.max("word_count").alias("word_count"))
    return (counts.join(maxima, [*keys, "word_count"])
            .select(*keys, "word", F.col("word_count").alias("max_count")))


def attach_top_words(clustered: DataFrame, tops: DataFrame, broadcast_rows: int | None,
                     how: str = "inner") -> DataFrame:
    """One row per (post, top word of its cluster).

    With ``how="inner"`` posts of clusters without words vanish; ``how="left"`` keeps
    them with a null word. ``broadcast_rows`` is the measured size of ``tops``. When it
    is known to be small the table is broadcast, which keeps the (few) cluster keys
    from funnelling all posts into a handful of shuffle partitions. Otherwise a shuffle
    join with adaptive skew splitting runs.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    side = F.broadcast(tops) if broadcast_rows is not None else tops
    return clustered.join(side, "cluster", how)


def sort_results(df: DataFrame, by_count: bool = False) -> DataFrame:
    """Order a word table by cluster and word, or by count (highest first) within each
    cluster. A global sort: use it for presentation, not between steps."""
    if by_count:
        return df.orderBy("cluster", F.desc("word_count"), "word")
    return df.orderBy("cluster", "word")


def clusters_with_words(counts: DataFrame) -> int:
    """Number of clusters with at least one word (a single number to the driver)."""
    return int(counts.agg(F.count_distinct("cluster").alias("n")).first().n)


def distinctive_words(counts: DataFrame, n_clusters: int, k: int = 5) -> DataFrame:
    """Per cluster, the ``k`` words with the highest count times ln(N / clusters with the
    word), N being ``n_clusters``; only scores above 0. The per-word cluster count is a
    window over each word, which spreads over the whole vocabulary."""
    df_word = F.count(F.lit(1)).over(Window.partitionBy("word"))
    scored = (counts.withColumn("df", df_word)
              .withColumn("score", F.col("word_count") * F.log(F.lit(float(n_clusters)) / F.col("df")))
              .where(F.col("score") > 0))
    return ranked_within(scored, "cluster", [F.desc("score"), F.asc("word")], k).select(
        "cluster", "rank", "word", "word_count", "score")


def legend(tops: DataFrame, posts_per_cluster: DataFrame) -> DataFrame:
    """Per cluster with posts: its tied top words (sorted), their count and its posts."""
    words = tops.groupBy("cluster").agg(F.array_sort(F.collect_list("word")).alias("top_words"),
                                        F.max("max_count").alias("max_count"))
    return (posts_per_cluster.join(words, "cluster", "left")
            .select("cluster", F.coalesce("top_words", F.array().cast("array<string>")).alias("top_words"),
                    "max_count", "posts"))


def hover_label(df: DataFrame) -> F.Column:
    """The map label: text, cluster, date and top word with its count; null if any is."""
    return F.concat(F.col("tweet_text"), F.lit("<br>Cluster:"), F.col("cluster").cast("string"),
                    F.lit("<br>Date:"), F.col("tweet_date"), F.lit("<br>Top Cluster Word:"),
                    F.col("word"), F.lit("="), F.col("max_count").cast("string"))


def with_id_ranges(posts: DataFrame, ranges: int) -> DataFrame:
    """Add ``bucket``, the number of the ``tweet_id`` range a post lies in.

    The ranges follow the ids that occur and hold about equally many posts. Their bounds are
    sampled, so store the result before reading it more than once.
    """
    return posts.repartitionByRange(ranges, "tweet_id").withColumn("bucket", F.spark_partition_id())


def fused_document_words(posts: DataFrame) -> DataFrame:
    """Words of each cluster's texts joined with commas in ``tweet_id`` order.

    Joining a cluster's texts into one string would put a whole cluster into one
    value. Instead, the tokens of that document are built in pieces. Cleaned texts
    hold single spaces and no commas, so a document token is either a token strictly
    inside one post, or a run that fuses the tail of one post, every following post
    without a space (whole), and the head of the next post with a space. Posts are
    cut into the ranges of :func:`with_id_ranges`. Each (cluster, range) is ordered on
    its own, and only the ends of each range meet in a summary with one row per
    (cluster, range).

    ``posts`` has ``cluster``, ``tweet_id``, ``bucket`` and non-null cleaned ``tweet_text``.
    Returns ``(cluster, word)`` rows, lowercased, empty pieces dropped.
    """
    pieces = F.split("tweet_text", " ", -1)
    p = (posts.withColumn("spaced", F.instr("tweet_text", " ") > 0)
         .withColumn("pieces", pieces))
    in_bucket = Window.partitionBy("cluster", "bucket").orderBy("tweet_id", "tweet_text")
    p = p.withColumn("seg", F.sum(F.col("spaced").cast("int"))
                     .over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # Tokens strictly inside one post.
    inner = (p.where(F.size("pieces") >= 3)
             .select("cluster", F.explode(F.slice("pieces", 2, F.size("pieces") - 2)).alias("word")))

    # A segment is one post with a space plus the posts without one that follow it
    # inside the range; segment 0 holds the posts without a space that open the range.
    part = F.when(F.col("spaced"), F.element_at("pieces", -1)).otherwise(F.col("tweet_text"))
    segs = (p.groupBy("cluster", "bucket", "seg")
            .agg(F.sort_array(F.collect_list(F.struct("tweet_id", "tweet_text", part.alias("part"),
                                                      F.when(F.col("spaced"), F.element_at("pieces", 1))
                                                      .alias("head")))).alias("items"))
            .select("cluster", "bucket", "seg",
                    F.when(F.col("seg") > 0, F.col("items")[0]["head"]).alias("head"),
                    F.concat_ws(",", F.transform("items", lambda x: x["part"])).alias("chain")))

    seg_order = Window.partitionBy("cluster", "bucket").orderBy("seg")
    within = (segs.where(F.col("seg") > 0)
              .withColumn("next_head", F.lead("head").over(seg_order))
              .where(F.col("next_head").isNotNull())
              .select("cluster", F.concat_ws(",", "chain", "next_head").alias("word")))

    # Range ends: leading chain and first head, and the chain after the last head.
    ends = (segs.groupBy("cluster", "bucket")
            .agg(F.max(F.when(F.col("seg") == 0, F.col("chain"))).alias("lead_chain"),
                 F.max(F.when(F.col("seg") == 1, F.col("head"))).alias("first_head"),
                 F.max_by(F.when(F.col("seg") > 0, F.col("chain")), F.col("seg")).alias("last_chain"),
                 F.max("seg").alias("last_seg")))
    bucket_order = Window.partitionBy("cluster").orderBy("bucket")
    ends = ends.withColumn(
        "g", F.coalesce(F.sum((F.col("last_seg") > 0).cast("int"))
                        .over(bucket_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Each cross-range token gathers: the chain after the last head of a range, the
    # whole chains of ranges without a head, and the lead chain and first head of the
    # next range with a head.
    parts = ends.select("cluster", F.explode(F.array(
        F.struct(F.col("g").alias("g"), F.col("bucket").alias("b"), F.lit(0).alias("o"), F.col("lead_chain").alias("s")),
        F.struct(F.col("g").alias("g"), F.col("bucket").alias("b"), F.lit(1).alias("o"), F.col("first_head").alias("s")),
        F.struct((F.col("g") + 1).alias("g"), F.col("bucket").alias("b"), F.lit(2).alias("o"),
                 F.when(F.col("last_seg") > 0, F.col("last_chain")).alias("s")),
    )).alias("x")).select("cluster", "x.*").where(F.col("s").isNotNull())
    across = (parts.groupBy("cluster", "g")
              .agg(F.sort_array(F.collect_list(F.struct("b", "o", "s"))).alias("xs"))
              .select("cluster", F.concat_ws(",", F.transform("xs", lambda x: x["s"])).alias("word")))

    words = inner.unionByName(within).unionByName(across)
    return words.select("cluster", F.lower("word").alias("word")).where(F.col("word") != "")
