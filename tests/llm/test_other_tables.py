"""Operators on vectors, web pages and chats. All rows are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotrends.llm import neighbours, preferences, tables, warc


@pytest.fixture(scope="module", autouse=True)
def prepared(spark):
    tables.prepared(spark)


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    steps = np.diff(cells[np.argsort(neighbours.hilbert_keys(cells, 3))], axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 12)).astype(np.float32)
    vectors[100:180] = vectors[100]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [None] * 12, "x"), (904, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    found = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    scores = vectors.astype(float) @ vectors.astype(float).T
    assert sorted(found) == list(range(0, 400, 20))
    for query, near in found.items():
        want = sorted((i for i in range(400) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:20]
        assert [i for i, _ in near] == want
        assert [s for _, s in near] == pytest.approx([scores[query, i] for i in want])


@pytest.mark.parametrize("inner", [2, 24])
def test_neighbours_are_found_in_tables_of_many_blocks(spark, monkeypatch, inner):
    """Vectors near a plane need few blocks, vectors without structure need all."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(3000, inner)) @ np.linalg.qr(random.normal(size=(24, inner)))[0].T
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -2
    true = {(20 * q, int(i)) for q, near in enumerate(np.argsort(-scores, axis=1)[:, :20]) for i in near}
    assert len(rows) == 3000 and len(true & {(r.query_id, r.vec_id) for r in rows}) >= 0.9 * len(true)


@pytest.mark.parametrize("count", [300, 1200])
def test_only_blocks_that_may_hold_a_neighbour_are_compared(spark, monkeypatch, count):
    """Small and large tables are searched alike: along the curve, and to the same neighbours as by comparing all."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    compared, inner = [], neighbours.further_blocks
    monkeypatch.setattr(neighbours, "further_blocks", lambda *given: compared.append(inner(*given)) or compared[-1])
    random = np.random.default_rng(3)
    # Groups of 30 vectors in far-apart directions.
    vectors = np.repeat(random.normal(size=(count // 30, 24)), 30, axis=0) + random.normal(size=(count, 24)) / 50
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -2)
    near = np.argsort(-scores, axis=1)[:, :20]
    assert found == {(query, rank + 1): near[query, rank] for query in range(0, count, 20) for rank in range(20)}
    assert compared[0].count() < count // 20 * (count // 16) / 2


def test_neighbours_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, F.col("vec_id") % 20 == 0).collect() == []


def test_archives_round_trip_over_small_splits(spark, scratch):
    long = "é" * 800 + "text \x1f\x08"
    pages = [(1, "http://a.example/ä b", long), (2, None, long), (3, "u\r\nX: y", "short"), (4, "u", "short"), (5, "u", None)]
    pages += [(i, f"http://b.example/{i}", str(i) + "".join(chr(97 + (i * j) % 23) for j in range(3000))) for i in range(10, 60)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch}/warc")
    for split in (700, 1 << 20):
        rows = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc", split).collect()}
        assert len(rows) == len(pages)
        assert (rows[1].record_type, rows[1].refers_to, rows[1].payload) == ("revisit", 2, None)
        assert {r.record_type for i, r in rows.items() if i != 1} == {"response"}
        for page_id, _, html in pages:
            assert rows[page_id].payload_bytes == len((html or "").encode())
            assert page_id == 1 or rows[page_id].payload == (html or "").encode()


def test_archives_of_other_writers(spark, scratch):
    """Records written by hand as the format's standard shows them, on a made-up site."""
    digest = base64.b32encode(hashlib.sha1(b"<p>hi</p>").digest()).decode()
    page = "HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n<p>hi</p>"
    records = [
        ("warcinfo", "urn:uuid:1", "Content-Type: application/warc-fields", "software: made-up/1.0\r\nformat: WARC"),
        ("request", "urn:uuid:2", "Content-Type: application/http; msgtype=request", "GET / HTTP/1.1\r\nHost: site.example\r\n\r\n"),
        ("response", "urn:uuid:3", f"WARC-Payload-Digest: sha1:{digest}\r\ncontent-type:application/http;msgtype=response\r\n"
                                   "WARC-Target-URI: http://site.example/\r\nWARC-Warcinfo-ID:\r\n <urn:uuid:1>", page),
        ("response", "urn:uuid:4", "Content-Type: application/http", page),
        ("revisit", "urn:uuid:5", "WARC-Refers-To: <urn:uuid:3>\r\nContent-Type: application/http", "HTTP/1.1 304 Not Modified\r\n\r\n"),
        ("metadata", "urn:uuid:6", "WARC-Payload-Digest: md5:00", "")]
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        for kind, name, more, body in records:
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{more}\r\nContent-Length: {len(body)}"
            file.write(gzip.compress(f"{head}\r\n\r\n{body}\r\n\r\n".encode()))
    for split in (50, 1 << 20):
        rows = {row.record_id: row for row in warc.read_archives(spark, scratch, split).collect()}
        assert [(name, rows[name].record_type) for name in sorted(rows)] == [(name, kind) for kind, name, *_ in records]
        assert {row.page_id for row in rows.values()} == {None}
        assert rows["urn:uuid:3"].payload == rows["urn:uuid:4"].payload == b"<p>hi</p>"
        assert rows["urn:uuid:3"].payload_digest == rows["urn:uuid:4"].payload_digest == hashlib.sha1(b"<p>hi</p>").hexdigest()
        assert rows["urn:uuid:3"].url == "http://site.example/" and rows["urn:uuid:1"].payload_bytes == 35
        assert (rows["urn:uuid:5"].refers_to_id, rows["urn:uuid:5"].payload, rows["urn:uuid:5"].payload_bytes) == ("urn:uuid:3", None, None)


def test_preferences_split_where_sides_differ(spark):
    turns = [(1, side, 0, "user", "hi") for side in ("chosen", "rejected")]
    turns += [(1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", "bad"), (1, "chosen", 2, "user", None)]
    turns += [(2, side, 0, "user", "same") for side in ("chosen", "rejected")] + [(3, "chosen", 0, None, "alone"), (None, "chosen", 0, "user", "x")]
    table = spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")
    rows = preferences.format_preferences(table).orderBy("pair_id", "part", "turn").collect()
    assert [(r.pair_id, r.part, r.turn) for r in rows] == [
        (1, "chosen", 1), (1, "chosen", 2), (1, "prompt", 0), (1, "rejected", 1), (2, "prompt", 0), (3, "chosen", 0)]
    assert [r.starts_at for r in rows] == [0, len(rows[0].rendered), 0, 0, 0, 0]
    assert [r.rendered[r.trained_from:r.trained_to] for r in rows] == ["good<|end|>\n", "", "", "bad<|end|>\n", "", ""]


def test_positions_of_turns_give_the_mask_of_a_completion(spark):
    # Made-up turns; one number is taken twice, and there are more than are summed at once.
    turns = [(1, "chosen", i, ("user", "assistant")[i % 2], "é" * (i % 7)) for i in range(2500)] + [(1, "chosen", 6, "user", "again")]
    table = spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")
    rows = preferences.format_preferences(table).orderBy("starts_at").collect()
    whole = "".join(r.rendered for r in rows)
    assert [r.turn for r in rows] == sorted(turn[2] for turn in turns)
    assert all(whole.startswith(r.rendered, r.starts_at) for r in rows)
    masked = "".join(whole[r.starts_at + r.trained_from:r.starts_at + r.trained_to] for r in rows)
    assert masked == "".join(f"{text}<|end|>\n" for _, _, _, role, text in turns if role == "assistant")
