"""Streams equal batch results, also when stopped and restarted from their checkpoint."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import functions as F

from geotrends.operators import ingest, lines
from geotrends.sources.schemas import RAW_STATUS, STATUS_LINE
from geotrends.sources.tables import read_table, stream_folder
from geotrends.streaming import line_jobs, status_jobs, trending
from geotrends.streaming.runner import StreamFolders

T0 = datetime.datetime(2026, 3, 1)


# The status lines in these tests are made up for the test, broken JSON included.
def line_rows(values, start=1):
    return [(start + i, T0 + datetime.timedelta(minutes=start + i), v) for i, v in enumerate(values)]


def land(spark, folder, rows, schema=STATUS_LINE):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def status_line(i, text, lang="en", created="2026-03-01T00:00:00Z", retweeted=False):
    return json.dumps({"id": i, "created_at": created, "lang": lang, "retweeted": retweeted,
                       "truncated": False, "text": text, "user": {"id": 1, "name": "n"}})


def test_running_counts_resume_after_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    land(spark, landing, line_rows([status_line(1, "#a b #a"), status_line(2, "c#  #A"), "plain", "{bad", ""]))
    trending.start_trending(stream_folder(spark, landing, STATUS_LINE), folders, keep_all_counts=True)
    first = {r.term: r.term_count for r in trending.read_all_counts(spark, folders).collect()}
    assert first == {"#a": 2, "": 1, "#A": 1, "b": 1, "c#": 1}
    land(spark, landing, line_rows([status_line(3, "b #a")], start=10))
    trending.start_trending(stream_folder(spark, landing, STATUS_LINE), folders, keep_all_counts=True)
    second = {r.term: r.term_count for r in trending.read_all_counts(spark, folders).collect()}
    assert second == {"#a": 3, "": 1, "#A": 1, "b": 2, "c#": 1}
    top = trending.read_snapshot(spark, folders).collect()
    assert [(r.rank, r.term, r.term_count) for r in top[:3]] == [(1, "#a", 3), (2, "b", 2), (3, "", 1)]


def test_hashtag_only_counts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    land(spark, landing, line_rows([status_line(1, "#a b #a"), status_line(2, "c#  #A # x")]))
    trending.start_trending(stream_folder(spark, landing, STATUS_LINE), folders, hashtags_only=True)
    got = [(r.term, r.term_count) for r in trending.read_snapshot(spark, folders).collect()]
    assert got == [("#a", 2), ("#", 1), ("#A", 1), ("c#", 1)]


def test_ingest_stream_equals_batch_across_restarts(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "raw_statuses")
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    keywords = ["help"]
    for part in range(3):
        raw.where(F.pmod("id", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(landing)
        status_jobs.start_ingest(stream_folder(spark, landing, RAW_STATUS, max_files_per_trigger=1), keywords, folders)
    streamed = spark.read.schema(ingest.accept_posts(raw, keywords).schema).json(folders.out("posts"))
    batch = ingest.accept_posts(raw, keywords)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_parse_stream_routes_every_line_once(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "status_lines")
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    for part in range(2):
        table.where(F.pmod("line_id", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(landing)
        line_jobs.start_parse(stream_folder(spark, landing, STATUS_LINE), folders)
    good = line_jobs.read_parsed(spark, folders)
    bad = line_jobs.read_quarantine(spark, folders)
    batch_good, batch_bad = lines.split_lines(table)
    assert sorted(map(tuple, good.collect()), key=repr) == sorted(map(tuple, batch_good.collect()), key=repr)
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, batch_bad.collect()))
    ids = [r.line_id for r in good.select("line_id").union(bad.select("line_id")).collect()]
    assert sorted(ids) == sorted(r.line_id for r in table.select("line_id").collect())


def test_dedupe_keeps_first_arrival_across_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    land(spark, landing, line_rows([status_line(1, "x"), status_line(2, "y"), status_line(1, "later copy")]))
    line_jobs.start_dedupe(stream_folder(spark, landing, STATUS_LINE), folders)
    land(spark, landing, line_rows([status_line(2, "again"), status_line(3, "z")], start=10))
    line_jobs.start_dedupe(stream_folder(spark, landing, STATUS_LINE), folders)
    got = sorted((r.id, r.line_id, r.full_text) for r in
                 spark.read.schema(line_jobs.FIRST_ARRIVAL).parquet(folders.out("first_arrivals")).collect())
    assert got == [(1, 1, "x"), (2, 2, "y"), (3, 11, "z")]


def test_hashtag_windows_equal_batch_counts(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "status_lines")
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    median = table.agg(F.percentile("line_id", 0.5)).first()[0]
    for part in (F.col("line_id") <= median, F.col("line_id") > median):
        table.where(part).coalesce(1).write.mode("append").parquet(landing)
        line_jobs.start_hashtag_windows(stream_folder(spark, landing, STATUS_LINE), folders)
    got = line_jobs.read_latest(spark, folders.out("updates"), line_jobs.WINDOW_COUNTS, ["window_start", "hashtag"])
    parsed = lines.line_hashtags(lines.parse_lines(table)).where(F.col("created_at").isNotNull())
    batch = (parsed.select(F.date_trunc("hour", "created_at").alias("window_start"), F.explode("tags").alias("hashtag"))
             .groupBy("window_start", "hashtag").count())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_language_counts_and_archive_resume(spark, scratch):
    landing = os.path.join(scratch, "landing")
    counts = StreamFolders(spark, "t", base=os.path.join(scratch, "counts"))
    archive = StreamFolders(spark, "t", base=os.path.join(scratch, "archive"))
    first = [status_line(1, "a"), status_line(2, "b", lang="EN"), '{"lang": "en"}', "{bad"]
    land(spark, landing, line_rows(first))
    for _ in range(2):
        line_jobs.start_language_counts(stream_folder(spark, landing, STATUS_LINE), counts)
        line_jobs.start_language_archive(stream_folder(spark, landing, STATUS_LINE), archive)
        land(spark, landing, line_rows([status_line(3, "c")], start=20))
    line_jobs.start_language_counts(stream_folder(spark, landing, STATUS_LINE), counts)
    line_jobs.start_language_archive(stream_folder(spark, landing, STATUS_LINE), archive)
    got = {r.lang: r.lines for r in line_jobs.read_latest(spark, counts.out("updates"), line_jobs.LANGUAGE_COUNTS,
                                                          ["lang"]).collect()}
    assert got == {"en": 3, "EN": 1}
    kept = spark.read.schema("value string, batch_id long").text(archive.out("archive")).collect()
    assert sorted(r.value for r in kept) == sorted([first[0], first[2], status_line(3, "c"), status_line(3, "c")])


def test_keyword_alerts_list_matching_terms(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    land(spark, landing, line_rows([status_line(1, "Need HELP now"), status_line(2, "help", retweeted=True),
                                    status_line(3, "nothing"), status_line(4, "help", lang="es")]))
    line_jobs.start_alerts(stream_folder(spark, landing, STATUS_LINE), ["help", "need", "rescue"], folders)
    got = spark.read.parquet(folders.out("alerts")).collect()
    assert [(r.id, r.matched_terms) for r in got] == [(1, ["help", "need"])]


def test_a_batch_error_fails_the_query(spark, scratch):
    import pytest
    from pyspark.errors import StreamingQueryException

    from geotrends.streaming.runner import run
    landing = os.path.join(scratch, "landing")
    land(spark, landing, line_rows([status_line(1, "a")]))

    def broken(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    writer = stream_folder(spark, landing, STATUS_LINE).writeStream.foreachBatch(broken)
    with pytest.raises(StreamingQueryException):
        run(writer, os.path.join(scratch, "checkpoint"))


def test_processing_time_trigger_keeps_running(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    land(spark, landing, line_rows([status_line(1, "x y x")]))
    query = trending.start_trending(stream_folder(spark, landing, STATUS_LINE), folders, available_now=False)
    try:
        query.processAllAvailable()
        land(spark, landing, line_rows([status_line(2, "y")], start=5))
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.term: r.term_count for r in trending.read_snapshot(spark, folders).collect()}
    assert got == {"x": 2, "y": 2}


def test_running_counts_with_rocksdb_state(spark, scratch):
    from geotrends.streaming.runner import use_rocksdb_state
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    land(spark, landing, line_rows([status_line(1, "a b a")]))
    try:
        use_rocksdb_state(spark)
        for start in (10, 20):
            trending.start_trending(stream_folder(spark, landing, STATUS_LINE), folders, keep_all_counts=True)
            land(spark, landing, line_rows([status_line(start, "a")], start=start))
    finally:
        spark.conf.set(key, before)
    trending.start_trending(stream_folder(spark, landing, STATUS_LINE), folders, keep_all_counts=True)
    got = {r.term: r.term_count for r in trending.read_all_counts(spark, folders).collect()}
    assert got == {"a": 4, "b": 1}


def test_top_k_over_many_batches_matches_a_full_count(spark, scratch):
    import random
    from collections import Counter
    rng = random.Random(11)
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(spark, "t", base=os.path.join(scratch, "job"))
    vocab = [f"w{i}" for i in range(40)]
    texts = []
    for part in range(6):
        batch = [" ".join(rng.choice(vocab[part * 5:part * 5 + 15]) for _ in range(rng.randrange(1, 8)))
                 for _ in range(30)]
        texts += batch
        land(spark, landing, line_rows([status_line(i, t) for i, t in enumerate(batch)], start=part * 100))
    trending.start_trending(stream_folder(spark, landing, STATUS_LINE, max_files_per_trigger=1), folders, k=5)
    counts = Counter(w for t in texts for w in t.split(" "))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r.term, r.term_count) for r in trending.read_snapshot(spark, folders).collect()]
    assert got == expected


def test_streams_without_input_read_back_empty(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    counts = StreamFolders(spark, "t", base=os.path.join(scratch, "counts"))
    parse = StreamFolders(spark, "t", base=os.path.join(scratch, "parse"))
    trending.start_trending(stream_folder(spark, landing, STATUS_LINE), counts, keep_all_counts=True)
    line_jobs.start_parse(stream_folder(spark, landing, STATUS_LINE), parse)
    assert trending.read_snapshot(spark, counts).count() == 0
    assert trending.read_all_counts(spark, counts).count() == 0
    assert line_jobs.read_parsed(spark, parse).count() == 0


def test_each_batch_and_console_preview(spark, scratch):
    from geotrends.sources import sinks
    from geotrends.sources.tables import read_files
    from geotrends.streaming.runner import each_batch, preview_batches
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    land(spark, landing, line_rows([status_line(1, "a"), "plain"]))
    each_batch(stream_folder(spark, landing, STATUS_LINE),
               lambda batch, batch_id: sinks.write_batch_text(batch, out, batch_id), os.path.join(scratch, "c1"))
    assert sorted(r.value for r in read_files(spark, out, "text", "value string, batch_id long").collect()) == \
        sorted([status_line(1, "a"), "plain"])
    query = preview_batches(stream_folder(spark, landing, STATUS_LINE), os.path.join(scratch, "c2"), rows=1)
    assert query.lastProgress["numInputRows"] == 2


def test_jobs_continue_in_their_target(spark, scratch):
    table, target = os.path.join(scratch, "status_lines.parquet"), os.path.join(scratch, "job")
    land(spark, table, line_rows([status_line(1, "a"), status_line(2, "b")]))
    assert [(r.term, r.term_count) for r in trending.trending_terms(spark, scratch, target=target).collect()] == \
        [("a", 1), ("b", 1)]
    land(spark, table, line_rows([status_line(3, "b")], start=5))
    assert [(r.term, r.term_count) for r in trending.trending_terms(spark, scratch, target=target).collect()] == \
        [("b", 2), ("a", 1)]


def test_a_folder_with_other_files_is_no_target(spark, scratch):
    import pytest
    land(spark, os.path.join(scratch, "other"), line_rows(["x"]))
    with pytest.raises(ValueError):
        StreamFolders(spark, "t", base=scratch)


def test_updates_are_folded_and_replays_change_nothing(spark, scratch):
    from geotrends.streaming.runner import read_latest, write_updates
    schema = line_jobs.LANGUAGE_COUNTS
    batches = [[("en", 1), ("es", 1)], [("en", 2)], [("fr", 1)], [], [("es", 5)]]
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        write_updates(spark.createDataFrame(batches[batch_id], schema), scratch, batch_id, ["lang"], batches_per_fold=2)
    assert sorted(os.listdir(scratch + "/folded")) == ["until=1", "until=3"]
    got = read_latest(spark, scratch, schema, ["lang"])
    assert sorted(map(tuple, got.collect())) == [("en", 2), ("es", 5), ("fr", 1)]
    read = {f.split("/")[-2] for f in got.inputFiles()}
    assert read == {"until=3", "batch_id=4"}


def test_dedupe_runs_without_python(spark, scratch):
    land(spark, scratch, line_rows([status_line(1, "x")]))
    plan = line_jobs.first_arrivals(stream_folder(spark, scratch, STATUS_LINE))._jdf.queryExecution().toString()
    assert "Pandas" not in plan and "Python" not in plan
