"""Region word counts, ranks, tied top words, the comma-joined document and legends."""

from __future__ import annotations

import random
from collections import Counter

from geotrends.operators import terms


def posts(spark, rows):
    return spark.createDataFrame(rows, "cluster int, tweet_id bigint, tweet_text string")


def ranged(df, ranges, scratch):
    out = f"{scratch}/ranges-{ranges}"
    terms.with_id_ranges(df, ranges).write.parquet(out)
    return df.sparkSession.read.parquet(out)


def test_ties_are_kept_and_wordless_clusters_vanish(spark):
    df = posts(spark, [(0, 1, "cat dog"), (0, 2, "dog cat"), (1, 3, "the")])
    counts = terms.word_counts(terms.post_words(df, ["the"]))
    tops = terms.top_words(counts)
    assert sorted(tuple(r) for r in tops.collect()) == [(0, "cat", 2), (0, "dog", 2)]
    joined = terms.attach_top_words(df, tops, 2)
    assert joined.count() == 4 and joined.where("cluster = 1").count() == 0


def test_ranks_match_a_brute_force_rank(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(3), i, " ".join(rng.choice("abcdefg") for _ in range(rng.randrange(0, 6))))
            for i in range(200)]
    counts = terms.word_counts(terms.post_words(posts(spark, rows), []))
    got = {(r.cluster, r.word): r.word_rank for r in terms.ranked_word_counts(counts).collect()}
    per = {}
    for c, _, t in rows:
        per.setdefault(c, Counter()).update(w for w in t.split(" ") if w)
    for c, cnt in per.items():
        for w, n in cnt.items():
            assert got[(c, w)] == 1 + sum(1 for m in cnt.values() if m > n)


def brute_fused(rows):
    out = Counter()
    by = {}
    for c, i, t in rows:
        by.setdefault(c, []).append((i, t))
    for c, items in by.items():
        doc = ",".join(t for _, t in sorted(items))
        out.update((c, w) for w in doc.lower().split(" ") if w)
    return out


def test_fused_document_matches_a_joined_string(spark, scratch):
    rng = random.Random(7)
    words = ["red", "fox", "den", "", "a", "b"]
    rows = []
    for i in range(300):
        n = rng.randrange(0, 4)
        t = " ".join(rng.choice(words) for _ in range(n)) if n else rng.choice(["", "solo", "x"])
        if rng.random() < 0.1:
            t = " " + t
        if rng.random() < 0.1:
            t = t + " "
        rows.append((rng.randrange(2), rng.randrange(0, 10_000), t))
    for buckets in (1, 7, 64):
        fused = terms.fused_document_words(ranged(posts(spark, rows), buckets, scratch)).collect()
        got = Counter((r.cluster, r.word) for r in fused)
        assert got == brute_fused(rows), buckets


def test_fused_tokens_join_neighbouring_posts(spark, scratch):
    got = Counter((r.cluster, r.word) for r in
                  terms.fused_document_words(ranged(posts(spark, [(0, 1, "red fox"), (0, 2, "fox den")]), 2, scratch)).collect())
    assert got == Counter({(0, "red"): 1, (0, "fox,fox"): 1, (0, "den"): 1})


def test_a_stray_id_leaves_the_ranges_balanced(spark, scratch):
    df = posts(spark, [(0, i, "a") for i in range(4000)] + [(0, 2**60, "a"), (0, -2**60, "a")])
    sizes = [r["count"] for r in ranged(df, 8, scratch).groupBy("bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000


def test_distinctive_words_score(spark):
    counts = spark.createDataFrame([(0, "a", 5), (0, "b", 2), (1, "a", 1), (1, "c", 4)],
                                   "cluster int, word string, word_count bigint")
    got = {(r.cluster, r.word): (r.rank, round(r.score, 6))
           for r in terms.distinctive_words(counts, terms.clusters_with_words(counts)).collect()}
    import math
    assert got == {(0, "b"): (1, round(2 * math.log(2), 6)), (1, "c"): (1, round(4 * math.log(2), 6))}


def test_legend_lists_sorted_top_words(spark):
    tops = spark.createDataFrame([(0, "dog", 2), (0, "cat", 2)], "cluster int, word string, max_count bigint")
    posts_per = spark.createDataFrame([(0, 2), (1, 1)], "cluster int, posts bigint")
    got = {r.cluster: (r.top_words, r.max_count, r.posts) for r in terms.legend(tops, posts_per).collect()}
    assert got == {0: (["cat", "dog"], 2, 2), 1: ([], None, 1)}


def test_hover_label(spark):
    df = spark.createDataFrame([("hi", 3, "2024-01-01 00:00:07", "cat", 2)],
                               "tweet_text string, cluster int, tweet_date string, word string, max_count bigint")
    assert df.select(terms.hover_label(df).alias("l")).first().l == \
        "hi<br>Cluster:3<br>Date:2024-01-01 00:00:07<br>Top Cluster Word:cat=2"


def test_first_tie_and_left_join_options(spark):
    df = posts(spark, [(0, 1, "cat dog"), (0, 2, "dog cat"), (1, 3, "the")])
    counts = terms.word_counts(terms.post_words(df, ["the"]))
    first = terms.top_words(counts, ties="first").collect()
    assert [tuple(r) for r in first] == [(0, "cat", 2)]
    left = terms.attach_top_words(df, terms.top_words(counts), 2, how="left")
    assert left.where("cluster = 1 and word is null").count() == 1 and left.count() == 5
    ordered = terms.sort_results(counts, by_count=True).collect()
    assert [(r.cluster, r.word) for r in ordered] == [(0, "cat"), (0, "dog")]


def test_tokenize_keeps_or_drops_empty_pieces(spark):
    from geotrends.functions import text
    df = spark.createDataFrame([("a  B ",), (" x",)], "t string")
    assert [r[0] for r in df.select(text.tokenize("t")).collect()] == [["a", "b"], ["x"]]
    assert [r[0] for r in df.select(text.tokenize("t", keep_empty=True)).collect()] == [["a", "", "b"], ["", "x"]]
