"""Redeliveries, deduplication, data rules and author reports on hand-built rows."""

from __future__ import annotations

import datetime
import random

from geotrends.operators import archive, quality, users
from geotrends.sources.schemas import POST_ARCHIVE, RAW_STATUS
from tests.test_geo_ingest import status

T0 = datetime.datetime(2026, 3, 1)


# Statuses, authors and envelopes below are made up for the test.
def test_identical_copies_compare_nulls_and_lists(spark):
    a = status(1, point=[-100.0, 40.0], text=None)
    b = dict(a)
    c = status(2, point=[-100.0, 40.0])
    d = status(2, point=[-100.0, 40.5])
    df = spark.createDataFrame([a, b, c, d, status(3)], RAW_STATUS)
    got = {r.id: (r.copies, r.identical) for r in quality.duplicate_deliveries(df).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_dedupe_prefers_latest_creation_time(spark):
    old, new, none = status(1, text="old"), status(1, text="new"), status(1, text="none")
    old["created_at"], new["created_at"], none["created_at"] = T0, T0 + datetime.timedelta(hours=1), None
    df = spark.createDataFrame([old, new, none], RAW_STATUS)
    r = quality.dedupe_statuses(df).first()
    assert (r.copies, r.full_text, r.created_at) == (3, "new", T0 + datetime.timedelta(hours=1))


def test_rule_report_counts_each_rule(spark):
    rows = [status(1, lang=None, text=None), status(2, lang="EN", point=[0.0, 0.0]), status(2, point=[-100.0, 40.0])]
    report = {r.rule: (r.failing, r.share) for r in quality.rule_report(spark.createDataFrame(rows, RAW_STATUS)).collect()}
    assert len(report) == 10
    assert report["lang_null"] == (1, 1 / 3) and report["lang_not_lower"][0] == 1
    assert report["no_location"][0] == 1 and report["outside_usa"][0] == 1 and report["redelivered"][0] == 1
    quarantine = quality.rule_quarantine(spark.createDataFrame(rows, RAW_STATUS)).collect()
    assert sorted(sorted(r.broken_rules) for r in quarantine) == [
        ["lang_not_lower", "outside_usa"], ["lang_null", "no_location", "text_null"]]


def brute_bursts(rows, gap=600):
    out = []
    by = {}
    for u, i, t in set(rows):
        by.setdefault(u, []).append(t)
    for u, ts in by.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > gap:
                out.append((u, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((u, start, last, n))
    return sorted(out)


def test_bursts_match_a_sequential_scan(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        u = 1 if rng.random() < 0.5 else rng.randrange(2, 6)
        t = T0 + datetime.timedelta(seconds=rng.choice([0, 600, 601, 1200]) * rng.randrange(0, 40) + rng.randrange(0, 3))
        rows.append((u, i, t))
    rows += rows[:50]
    data = [dict(status(i), user={"id": u, "screen_name": None, "name": None}, created_at=t) for u, i, t in rows]
    df = spark.createDataFrame(data, RAW_STATUS)
    for bucket in (60, 600, 3600, 86400):
        got = sorted(tuple(r) for r in users.user_bursts(users.status_times(df), bucket_seconds=bucket).collect())
        assert got == brute_bursts(rows), bucket


def test_home_region_ties_to_lower_cluster(spark):
    df = spark.createDataFrame([(1, 10, 3), (1, 11, 2), (1, 11, 2), (2, 12, 5)],
                               "user_id bigint, id bigint, cluster int")
    df = df.selectExpr("named_struct('id', user_id) as user", "id", "cluster")
    got = {r.user_id: (r.home_cluster, r.home_statuses, r.total_statuses)
           for r in users.user_home_region(df).collect()}
    assert got == {1: (2, 1, 2), 2: (5, 1, 1)}


def test_merge_is_idempotent_and_newest_wins(spark):
    def env(aid, saved, posts):
        return (aid, saved, [(pid, None, txt, name, None) for pid, txt, name in posts])
    e1 = env(1, T0, [(1, "a", "x"), (2, "b", "y")])
    e2 = env(2, T0 + datetime.timedelta(days=1), [(2, "b", "Y"), (3, "c", "z"), (3, "c2", "z")])
    envelopes = spark.createDataFrame([e1, e2], POST_ARCHIVE)
    once = archive.merge_posts(None, archive.store_candidates(envelopes))
    twice = archive.merge_posts(once, archive.store_candidates(envelopes))
    got = {r.tweet_id: (r.tweet_text, r.tweet_user_name, r.archive_id) for r in once.collect()}
    assert got == {1: ("a", "x", 1), 2: ("b", "Y", 2), 3: ("c2", "z", 2)}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    back = archive.merge_posts(archive.merge_posts(None, archive.store_candidates(envelopes.where("archive_id = 2"))),
                               archive.store_candidates(envelopes.where("archive_id = 1")))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, once.collect()))


def test_dedupe_job_keeps_one_copy_per_id(spark, sf001):
    from pyspark.sql import functions as F

    from geotrends.operators import ingest
    from geotrends.plans import statuses
    from geotrends.sources.tables import read_table
    raw = ingest.with_full_text(read_table(spark, sf001, "raw_statuses"))
    copies = {}
    for r in raw.select("id", "created_at", "lang", F.col("user.id").alias("user_id"), "full_text").collect():
        copies.setdefault(r.id, []).append(tuple(r))
    got = statuses.dedupe_statuses(spark, sf001).collect()
    assert len(got) == len(copies)
    for r in got:
        rows = copies[r.id]
        assert r.copies == len(rows)
        assert (r.id, r.created_at, r.lang, r.user_id, r.full_text) in rows
        times = [t[1] for t in rows if t[1] is not None]
        assert r.created_at == (max(times) if times else None)


def test_report_from_quarantine_equals_one_pass_report(spark, sf001):
    from geotrends.sources.tables import read_table
    raw = read_table(spark, sf001, "raw_statuses")
    one_pass = sorted(map(tuple, quality.rule_report(raw).collect()))
    stored = sorted(map(tuple, quality.rule_report_from_quarantine(quality.rule_quarantine(raw), raw).collect()))
    assert one_pass == stored


def test_post_store_reopens_at_its_newest_version(spark, sf0001, scratch):
    from geotrends.plans.archive import PostStore
    from geotrends.sources.tables import read_table
    envelopes = read_table(spark, sf0001, "post_archive")
    first = PostStore(spark, scratch + "/store")
    first.merge(envelopes)
    before = sorted(map(tuple, first.posts().collect()), key=repr)
    again = PostStore(spark, scratch + "/store")
    assert again.version == 1
    again.merge(envelopes)
    assert again.version == 2
    assert sorted(map(tuple, again.posts().collect()), key=repr) == before


def test_copies_are_compared_in_every_field(spark):
    """Null and empty structs, microseconds and the order of nulls all count."""
    rows = [(1, "a", None, T0), (1, "a", None, T0), (2, "a", None, T0), (2, None, "a", T0),
            (3, "a", "b", T0), (3, "a", "b", T0 + datetime.timedelta(microseconds=1)), (4, "a", "b", T0)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, at timestamp")
    got = {r.id: (r.copies, r.identical) for r in quality.duplicate_deliveries(df).collect()}
    assert got == {1: (2, True), 2: (2, False), 3: (2, False)}
    nested = df.selectExpr("1 as id", "case when id = 1 then named_struct('x', cast(null as int)) end as s").where("id = 1")
    assert quality.duplicate_deliveries(nested).first().identical is False


def test_unlocated_statuses_score_alike_with_short_and_long_legends(spark):
    from geotrends.operators import inference
    legend = spark.createDataFrame([(0, "storm"), (1, "storm"), (1, "coast"), (2, "the"), (2, "hill")],
                                   "cluster int, word string")
    texts = [(1, "Storm storm"), (2, "coast, storm"), (2, "coast, storm"), (3, "the"), (4, None), (5, ""), (6, "hill coast")]
    df = spark.createDataFrame(texts, "id bigint, full_text string")
    expected = [(1, 0, 1), (2, 1, 2), (2, 1, 2), (3, None, 0), (4, None, 0), (5, None, 0), (6, 1, 1)]
    for literal_rows in (100, 2):
        got = inference.best_cluster(df, legend, ["the"], literal_rows).collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == expected
    none = inference.best_cluster(df, legend.limit(0), ["the"]).collect()
    assert {(r.cluster, r.score) for r in none} == {(None, 0)}
