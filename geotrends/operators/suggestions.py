"""Words that could extend a set of watched terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrends.functions import text
from geotrends.operators import ingest
from geotrends.operators.layout import explode_items


def word_authors(statuses: DataFrame, terms: list[str], stop_words: list[str]) -> DataFrame:
    """(word, hit_users, other_users): distinct authors who use a word in posts with a term, and in other posts.

    The null word stands for all posts. Counting authors, not posts, keeps busy accounts from
    deciding. Words that contain a term are left out.
    """
    posts = ingest.with_full_text(statuses).where(
        ingest.language_is("en") & ingest.not_retweeted() & F.col("user.id").isNotNull() & F.col("full_text").isNotNull())
    words = F.filter(text.cleaned_words(text.clean_text("full_text")), lambda word: text.not_stop_word(word, stop_words))
    marked = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(words))
    used = (posts.select(F.col("user.id").alias("user_id"), ingest.keyword_hit(terms).alias("hit"), F.explode(marked).alias("word"))
            .groupBy("word", "user_id").agg(F.max("hit").alias("in_hit"), F.min("hit").alias("only_hits")))
    return (used.groupBy("word").agg(F.count_if("in_hit").alias("hit_users"), F.count_if(~F.col("only_hits")).alias("other_users"))
            .where(F.col("word").isNull() | ~text.contains_any("word", terms)))


def likelihood_ratio(hits: Column, others: Column, all_hits: int, all_others: int) -> Column:
    """How surprising it is that a word's authors divide so among the two kinds of posts."""
    every = (hits + others) / (all_hits + all_others)
    other_part = F.when(others > 0, others * F.log(others / (all_others * every))).otherwise(0.0)
    return 2 * (hits * F.log(hits / (all_hits * every)) + other_part)


def suggested_terms(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` words that posts with a term have most in excess, from the rows of :func:`word_authors`."""
    whole = counts.where(F.col("word").isNull()).first()
    all_hits, all_others = (whole.hit_users, whole.other_users) if whole else (0, 0)
    a, b = F.col("hit_users"), F.col("other_users")
    order = [F.desc("score"), F.asc("word")]
    if not all_hits:
        counts = counts.limit(0)
    top = (counts.where(F.col("word").isNotNull() & (a * all_others > b * all_hits))
           .withColumn("score", likelihood_ratio(a, b, all_hits, all_others)).orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "hit_users", "other_users", "score")
