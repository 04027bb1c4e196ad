"""Sinks keep every value through a round trip and never duplicate a retried write."""

from __future__ import annotations

import glob
import json
import os

from geotrends.sources import sinks
from geotrends.sources.schemas import POST
from geotrends.sources.tables import read_json_posts

# Made-up posts for the test: a large id, non-ASCII text and nulls.
POSTS = [(2**60 + 1, "2024-01-01 00:00:07", "héllo İ 🌧️ “q”", "Ünal", [-100.5, 40.25]),
         (2**53 + 1, None, None, None, None),
         (3, "2024-01-01 00:00:08", "plain", "  padded ", [-90.0, 30.0])]


def test_envelopes_round_trip_and_bound_file_size(spark, scratch):
    df = spark.createDataFrame(POSTS * 5, POST).repartition(2)
    out = os.path.join(scratch, "env")
    sinks.write_envelopes(df, out, posts_per_file=4)
    files = glob.glob(out + "/*.txt")
    docs = [json.loads(open(f, encoding="utf-8").read()) for f in files]
    assert all(set(d) == {"tweets"} and 1 <= len(d["tweets"]) <= 4 for d in docs)
    assert any("héllo" in open(f, encoding="utf-8").read() for f in files)
    back = sinks.read_envelope_posts(spark, out).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_json_posts_round_trip(spark, scratch):
    df = spark.createDataFrame(POSTS, POST)
    out = os.path.join(scratch, "posts")
    sinks.append_json(df, out)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(out + "/*.json"))
    assert "héllo" in text and str(2**60 + 1) in text
    assert sorted(map(tuple, read_json_posts(spark, out).collect()), key=repr) == sorted(map(tuple, POSTS), key=repr)


def test_batch_folders_replace_on_retry(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",)], "value string")
    for _ in range(2):
        sinks.write_batch_text(df, scratch, 0)
    assert spark.read.text(scratch).count() == 2


def test_chart_series_orders_by_count_then_term(spark):
    top = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "term string, term_count bigint")
    r = sinks.chart_series(top).first()
    assert r.labels == ["c", "a", "b"] and r.counts == [5, 2, 2]


def test_multi_line_envelope_file_reads_back(spark, scratch):
    from geotrends.sources.tables import flatten_envelopes, read_envelopes
    path = os.path.join(scratch, "archive.json")
    doc = {"tweets": [{"tweet_id": 2**60 + 1, "tweet_date": "2024-01-01 00:00:07", "tweet_text": "héllo İ",
                       "tweet_user_name": "Ünal", "tweet_location": [-100.5, 40.25]},
                      {"tweet_id": 3, "tweet_date": None, "tweet_text": None, "tweet_user_name": None,
                       "tweet_location": None}]}
    with open(path, "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False, indent=2)
    got = flatten_envelopes(read_envelopes(spark, path)).collect()
    assert [tuple(r) for r in got] == [(2**60 + 1, "2024-01-01 00:00:07", "héllo İ", "Ünal", [-100.5, 40.25]),
                                       (3, None, None, None, None)]


def test_text_line_stream_reads_new_files(spark, scratch):
    from geotrends.sources.tables import stream_text_lines
    from geotrends.streaming.runner import run
    landing = os.path.join(scratch, "lines")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.txt"), "w", encoding="utf-8") as f:
        f.write("one\ntwo\n\nthree\n")
    writer = (stream_text_lines(spark, landing).groupBy().count().writeStream.outputMode("complete")
              .format("memory").queryName("line_stream_case"))
    run(writer, os.path.join(scratch, "cp"))
    assert spark.sql("select * from line_stream_case").first()[0] == 4


def test_envelopes_written_again_replace_the_earlier_ones(spark, sf0001, scratch):
    from geotrends.plans import archive, statuses
    target = os.path.join(scratch, "envelopes")
    first, second = (sorted(map(tuple, statuses.write_post_envelopes(spark, sf0001, target=target).collect()), key=repr)
                     for _ in range(2))
    assert first == second and sorted(os.listdir(target)) == ["v1", "v2"]
    # An unfinished version is passed over, and jobs on archive files read the newest one once.
    os.makedirs(os.path.join(target, "v3"))
    features = archive.archive_file_features(spark, target)
    assert sorted(r.tweet_id for r in features.collect()) == sorted(row[0] for row in second)
