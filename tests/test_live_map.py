"""The live legend equals one counted over all accepted posts, also after a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotrends.operators import clustering, features, ingest, terms
from geotrends.plans.common import Tables
from geotrends.sources.tables import read_table
from geotrends.streaming.live_map import live_region_legend


def batch_legend(spark, folder):
    t = Tables(spark, folder)
    posts = features.post_features(ingest.accept_posts(t.raw_statuses, t.terms("default")))
    clustered = clustering.assign_clusters(posts, t.centres())
    tops = terms.top_words(terms.word_counts(terms.post_words(clustered, t.stop_words())))
    return terms.legend(tops, clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("posts")))


def rows(df):
    return sorted((r.cluster, r.top_words, r.max_count, r.posts) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_live_legend_equals_the_batch_legend(spark, scratch, request, scale):
    folder = request.getfixturevalue(scale)
    raw = read_table(spark, folder, "raw_statuses")
    for name in ("region_centres", "watch_terms", "stop_words"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for part in range(2):
        raw.where(F.pmod("id", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/raw_statuses.parquet")
        got = live_region_legend(spark, scratch, target=scratch + "/job")
        assert rows(got) == rows(batch_legend(spark, scratch)) != []
    posts = spark.read.parquet(scratch + "/job/posts")
    assert posts.count() == sum(r.posts for r in got.collect())
