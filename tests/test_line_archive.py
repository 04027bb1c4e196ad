"""The store of archived lines by day, over several runs, and positions of alerts across restarts."""

from __future__ import annotations

import datetime
import os

from geotrends.plans import line_archive
from geotrends.sources import sinks
from geotrends.streaming import alert_positions
from geotrends.streaming.runner import StreamFolders

# Made-up lines, with odd spaces and a carriage return inside.
LINES = ['{"created_at":"2026-03-01T23:59:59Z","lang":"en"}', ' {"created_at":"2026-03-02T00:00:00Z"}  ', '{"lang":"en"}',
         '{"created_at":"2026-03-01T10:00:00Z","text":"é \\u00e9"}\r', "no object"]


def batch(spark, archive, number, lines):
    sinks.write_batch_text(spark.createDataFrame([(line,) for line in lines], "value string"), archive, number)


def stored(spark, archive, target):
    return sorted(map(tuple, line_archive.compact_line_archive(spark, archive, target).collect()), key=repr)


def test_runs_take_in_new_batches_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(line_archive, "PARTS_PER_WHOLE", 2)
    archive, target = f"{scratch}/archive", f"{scratch}/store"
    assert stored(spark, archive, target) == []
    day = [datetime.date(2026, 3, 1), datetime.date(2026, 3, 2), None, datetime.date(2026, 3, 1), None]
    expected = []
    for number in range(4):
        batch(spark, archive, number, LINES + LINES[:number])
        expected += zip(day + day[:number], LINES + LINES[:number])
        assert stored(spark, archive, target) == sorted(expected, key=repr)
        before = os.listdir(target)
        assert stored(spark, archive, target) == sorted(expected, key=repr) and os.listdir(target) == before
        # As after a run that stopped halfway: its part has no success mark.
        os.makedirs(f"{target}/part-{len(before) + 1}/day=2026-03-01")
        # An unfinished batch folder is left for later.
        os.makedirs(f"{archive}/batch_id={number + 1}")
        assert stored(spark, archive, target) == sorted(expected, key=repr)
    assert any(name.startswith("whole-") for name in os.listdir(target))


def time(text):
    return datetime.datetime.fromisoformat(f"2026-03-{text}+00:00")


STATUS = ("id long, created_at timestamp, retweeted boolean, user struct<id long>, coordinates struct<coordinates array<double>>, "
          "place struct<bounding_box struct<coordinates array<array<array<double>>>>>")


def test_sightings_may_come_before_or_after_the_alert(spark, scratch):
    """Made-up alerts and sightings that arrive in four runs, each continuing the one before."""
    folders = StreamFolders(spark, "alerts", f"{scratch}/job")

    def arrive(alerts=(), seen=()):
        lines = [(number, f'{{"id":{number},"created_at":"2026-03-{at}Z","lang":"en","text":"help","user":{{"id":{user}}}}}')
                 for number, user, at in alerts]
        spark.createDataFrame(lines, "line_id long, value string").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        rows = [(1, time(at), None, (user,), ([lon, 1.0],), None) for user, at, lon in seen]
        spark.createDataFrame(rows, STATUS).coalesce(1).write.mode("append").parquet(f"{scratch}/statuses")
        alert_positions.start_positions(spark.readStream.schema("line_id long, value string").parquet(f"{scratch}/lines"),
                                        spark.readStream.schema(STATUS).parquet(f"{scratch}/statuses"), ["help"], folders)
        return {row.line_id: row.lon for row in alert_positions.read_positions(spark, folders).collect()}

    assert arrive(alerts=[(1, 7, "05T12:00:00"), (2, 8, "05T12:00:00")]) == {}
    assert arrive(seen=[(7, "05T10:00:00", 1.0), (7, "05T12:00:01", 2.0), (8, "04T11:59:59", 3.0)]) == {1: 1.0}
    assert arrive(seen=[(7, "05T11:00:00", 5.0), (7, "05T11:00:00", 4.0), (8, "04T12:00:00", 6.0)]) == {1: 4.0, 2: 6.0}
    assert arrive(alerts=[(3, 7, "05T10:30:00"), (4, 9, "05T10:30:00")]) == {1: 4.0, 2: 6.0, 3: 1.0}


def test_a_busy_account_is_held_by_period(spark, scratch):
    """One made-up account with 300 alerts, each a second after a sighting, of one day."""
    folders = StreamFolders(spark, "alerts", f"{scratch}/job")
    at = [time("05T12:00:00") + datetime.timedelta(seconds=20 * i) for i in range(300)]
    lines = [(i, f'{{"id":{i},"created_at":"{(t + datetime.timedelta(seconds=1)).strftime("%Y-%m-%dT%H:%M:%SZ")}","lang":"en",'
                 f'"text":"help","user":{{"id":7}}}}') for i, t in enumerate(at)]
    spark.createDataFrame(lines, "line_id long, value string").write.parquet(f"{scratch}/lines")
    spark.createDataFrame([(1, t, None, (7,), ([float(i), 1.0],), None) for i, t in enumerate(at)], STATUS).write.parquet(f"{scratch}/statuses")
    query = alert_positions.start_positions(spark.readStream.schema("line_id long, value string").parquet(f"{scratch}/lines"),
                                            spark.readStream.schema(STATUS).parquet(f"{scratch}/statuses"), ["help"], folders)
    assert {row.line_id: row.lon for row in alert_positions.read_positions(spark, folders).collect()} == {i: float(i) for i in range(300)}
    # Its day and the next one, which starts from its last sighting.
    assert max(state["numRowsTotal"] for step in query.recentProgress for state in step["stateOperators"]) == 2
