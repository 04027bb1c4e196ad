"""Properties of fitted clusters and of the approximate reports; plan shapes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geotrends.functions import text
from geotrends.operators import clustering, features, ingest
from geotrends.plans import archive, regions, statuses
from geotrends.sources.tables import read_table


def test_fitted_centres_have_consistent_sizes_and_cost(spark, sf0001):
    got = regions.fit_region_centres(spark, sf0001).collect()
    feats = features.archive_features(read_table(spark, sf0001, "post_archive"))
    pts = [(r.lon, r.lat) for r in feats.where("lon is not null and lat is not null").collect()]
    assert 1 <= len(got) <= min(16, len(set(pts)))
    assert sum(r.size for r in got) == len(pts)
    cost = sum(min((x - c.lon) ** 2 + (y - c.lat) ** 2 for c in got) for x, y in pts)
    assert all(math.isclose(r.cost, cost, rel_tol=1e-9) for r in got)
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    assert all(min(xs) <= r.lon <= max(xs) and min(ys) <= r.lat <= max(ys) for r in got)


def test_fitted_flagship_assigns_each_post_to_its_nearest_centre(spark, sf0001):
    rows = regions.regional_top_words(spark, sf0001).collect()
    centres = {(r.cluster, r.centre_lon, r.centre_lat) for r in rows}
    assert len({c for c, _, _ in centres}) == len(centres) <= 16
    for r in rows[:500]:
        mine = (r.lon - r.centre_lon) ** 2 + (r.lat - r.centre_lat) ** 2
        assert all(mine <= (r.lon - x) ** 2 + (r.lat - y) ** 2 + 1e-9 for _, x, y in centres)


def test_cost_curve_falls(spark, sf0001):
    curve = regions.choose_cluster_count(spark, sf0001, ks=(2, 4, 8)).collect()
    assert [r.k for r in curve] == [2, 4, 8] and curve[0].cost >= curve[-1].cost
    assert all(-1.0 <= r.silhouette <= 1.0 for r in curve)


def test_approx_distinct_users_within_bound(spark, sf001):
    raw = read_table(spark, sf001, "raw_statuses").where("created_at is not null and user.id is not null")
    exact = {r.day: r.n for r in raw.groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count_distinct("user.id").alias("n")).collect()}
    for r in statuses.approx_distinct_users_daily(spark, sf001).collect():
        n = exact[r.day]
        assert r.users_estimate == n if n <= 100 else abs(r.users_estimate - n) <= 0.05 * n


def test_approx_quantiles_are_group_values_with_rank_bounds(spark, sf001):
    raw = ingest.with_full_text(read_table(spark, sf001, "raw_statuses"))
    lengths = defaultdict(list)
    for r in raw.select("lang", F.length("full_text").alias("n")).where("n is not null").collect():
        lengths[r.lang].append(r.n)
    for r in statuses.approx_text_length_quantiles(spark, sf001).collect():
        vals = lengths[r.lang]
        assert r.texts == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x < v for x in vals) / len(vals) <= q + 0.01
            assert sum(x <= v for x in vals) / len(vals) >= q - 0.01


def test_top_hashtags_meet_the_error_bound(spark, sf001):
    raw = ingest.with_full_text(read_table(spark, sf001, "raw_statuses"))
    tags = raw.select(F.explode(text.hashtags(text.clean_text("full_text"))).alias("t")).collect()
    true = Counter(r.t for r in tags)
    n, ranked = sum(true.values()), sorted(true.values(), reverse=True)
    c10 = ranked[min(9, len(ranked) - 1)]
    got = statuses.approx_top_hashtags(spark, sf001).collect()
    assert len(got) <= 10 and [r.rank for r in got] == list(range(1, len(got) + 1))
    for tag, c in true.items():
        if c > c10 + 0.002 * n:
            assert tag in {r.hashtag for r in got}
    for r in got:
        assert true[r.hashtag] >= c10 - 0.002 * n and abs(r.est_count - true[r.hashtag]) <= 0.001 * n


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [regions.regional_top_words_supplied, regions.cluster_word_counts,
                                 regions.regional_top_words_fused, statuses.box_counts, statuses.user_home_region,
                                 regions.infer_cluster_unlocated, statuses.hashtag_cooccurrence])
def test_plans_have_no_cartesian_product_or_python_rows(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_scan_prunes_nested_columns(spark, sf0001):
    df = statuses.place_counts(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "coordinates" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_fitted_flagship_words_follow_from_its_assignment(spark, sf0001):
    from geotrends.operators import clustering, terms
    from geotrends.plans.common import Tables
    rows = regions.regional_top_words(spark, sf0001).collect()
    centres = sorted({(r.cluster, r.centre_lon, r.centre_lat) for r in rows})
    t = Tables(spark, sf0001)
    clustered = clustering.assign_clusters(
        clustering.located(features.archive_features(t.post_archive)), centres)
    tops = terms.top_words(terms.word_counts(terms.post_words(clustered, t.stop_words())))
    expected = terms.attach_top_words(clustered, tops, None).select(*regions.RESULT_COLUMNS).collect()
    got = [tuple(getattr(r, c) for c in regions.RESULT_COLUMNS) for r in rows]
    assert sorted(got, key=repr) == sorted(map(tuple, expected), key=repr)


def test_topic_mix_is_a_distribution_per_cluster(spark, sf0001):
    got = regions.cluster_topics(spark, sf0001, topics=4).collect()
    per = defaultdict(list)
    for r in got:
        per[r.cluster].append(r)
    assert per and all(len(v) == 4 for v in per.values())
    for v in per.values():
        assert math.isclose(sum(r.weight for r in v), 1.0, rel_tol=1e-6)
        assert sorted(r.topic for r in v) == [0, 1, 2, 3]
    stops = {r.word for r in read_table(spark, sf0001, "stop_words").collect()}
    assert all(r.top_terms and not set(r.top_terms) & stops for r in got)


@pytest.mark.parametrize("job, hot_key", [(statuses.user_bursts, "user_id"),
                                          (regions.regional_top_words_fused, "cluster")])
def test_row_windows_are_cut_into_ranges(spark, sf0001, job, hot_key):
    """Rows are ordered per (hot key, range); windows over the hot key alone only run on
    the summary with one row per (hot key, range)."""
    import re
    plan = plan_text(job(spark, sf0001))
    specs = [[k.split("#")[0].strip() for k in spec.split(",") if k.strip()]
             for spec in re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)]
    assert [hot_key, "bucket"] in specs


def test_new_posts_take_the_regions_of_a_saved_model(spark, sf0001, scratch):
    points = clustering.located(archive.post_features(spark, sf0001))
    model = clustering.fit_kmeans(points, k=5)
    model.write().save(scratch + "/model")
    centres = {c: (lon, lat) for c, lon, lat in clustering.model_centres(model)}
    rows = regions.label_new_posts(spark, sf0001, model=scratch + "/model").collect()
    assert len(rows) == statuses.ingest_posts(spark, sf0001).count() > 0
    for row in rows:
        far = {c: (row.lon - lon) ** 2 + (row.lat - lat) ** 2 for c, (lon, lat) in centres.items()}
        assert centres[row.cluster] == (row.centre_lon, row.centre_lat)
        assert far[row.cluster] <= min(far.values()) * (1 + 1e-9)
