"""Location resolution, area tests, nearest centres and the ingest filters."""

from __future__ import annotations

import datetime


from geotrends.functions import geo
from geotrends.operators import ingest
from geotrends.sources.schemas import RAW_STATUS

RING = [[[-101.0, 39.0], [-101.0, 41.0], [-98.0, 41.0], [-98.0, 39.0]]]
T0 = datetime.datetime(2024, 1, 1, 0, 0, 7)


# Statuses built here are made up for the test.
def status(i, lang="en", retweeted=False, truncated=False, text="help me", full=None, point=None, ring=None,
           name="n"):
    ext = {"full_text": full} if full is not None else None
    return {"id": i, "created_at": T0, "lang": lang, "retweeted": retweeted, "truncated": truncated, "text": text,
            "extended_tweet": ext, "user": {"id": 7, "screen_name": "s", "name": name},
            "coordinates": {"coordinates": point} if point is not None else None,
            "place": {"full_name": "P", "country_code": "US", "bounding_box": {"coordinates": ring}}
            if ring is not None else None}


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_STATUS)


def test_resolved_location_cases(spark):
    rows = [status(1, point=[-100.0, 40.0], ring=RING), status(2, ring=RING), status(3), status(4, ring=[]),
            status(5, ring=[[[-101.0, 39.0]]]), status(6, point=[-100.0])]
    got = {r.id: (r.lon, r.lat, r.source) for r in ingest.with_location(frame(spark, rows)).collect()}
    assert got[1] == (-100.0, 40.0, "point")
    assert got[2] == (-99.5, 40.0, "place")
    assert got[3] == (None, None, "none")
    assert got[4] == (None, None, "none")
    assert got[5] == (None, None, "none")
    assert got[6] == (None, None, "none")


def test_box_is_inclusive_and_null_safe(spark):
    df = spark.createDataFrame([(-126.9, 25.6), (-127.0, 30.0), (None, 30.0)], "lon double, lat double")
    got = [r.b for r in df.select(geo.in_box("lon", "lat", geo.USA_BOX).alias("b")).collect()]
    assert got == [True, False, False]


def test_nearest_centre_ties_go_to_lower_id(spark):
    centres = [(0, -120.0, 28.0), (1, -105.0, 28.0)]
    df = spark.createDataFrame([(-112.5, 28.0), (-104.0, 28.0), (None, 1.0)], "lon double, lat double")
    got = [r.c for r in df.select(geo.nearest_centre("lon", "lat", centres)["cluster"].alias("c")).collect()]
    assert got == [0, 1, None]


def test_full_text_falls_back_to_text(spark):
    rows = [status(1, truncated=True, text="a"), status(2, truncated=True, text="a", full="abc"),
            status(3, truncated=False, text="a", full="abc"), status(4, truncated=None, text="a", full="abc")]
    got = {r.id: r.full_text for r in ingest.with_full_text(frame(spark, rows)).collect()}
    assert got == {1: "a", 2: "abc", 3: "a", 4: "a"}


def test_accept_posts_rules(spark):
    inside = [-100.0, 40.0]
    rows = [
        status(1, point=inside),                          # kept
        status(2, point=inside, retweeted=True),          # retweet
        status(3, point=inside, retweeted=None),          # null flag passes
        status(4, point=inside, lang="EN"),               # case counts
        status(5, point=[-127.0, 30.0]),                  # outside the box
        status(6),                                        # no location
        status(7, point=inside, text="HELPFUL"),          # lowercased text matches
        status(8, point=inside, text=None),               # null text never matches
        status(9, point=inside),                          # redelivery of 1 stays
    ]
    rows[-1]["id"] = 1
    posts = ingest.accept_posts(frame(spark, rows), ["help"]).collect()
    assert sorted(p.tweet_id for p in posts) == [1, 1, 3, 7]
    p = [p for p in posts if p.tweet_id == 3][0]
    assert p.tweet_date == "2024-01-01 00:00:07" and p.tweet_location == inside and p.tweet_user_name == "n"


def test_keywords_are_not_lowercased(spark):
    df = frame(spark, [status(1, point=[-100.0, 40.0], text="Big WHELP")])
    assert ingest.accept_posts(df, ["Help"]).count() == 0
    assert ingest.accept_posts(df, [""]).count() == 1
    assert ingest.accept_posts(df, ["big", "help"]).count() == 1
    assert ingest.accept_posts(df, []).count() == 0


def test_track_filter_any_and_all(spark):
    rows = [status(1, point=[-100.0, 40.0], text="x"), status(2, text="Need rescue"), status(3, text="x")]
    df = frame(spark, rows)
    any_ids = sorted(r.id for r in ingest.track_filter(df, ["rescue"], geo.USA_BOX, "any").collect())
    all_ids = sorted(r.id for r in ingest.track_filter(df, ["rescue"], geo.USA_BOX, "all").collect())
    assert any_ids == [1, 2] and all_ids == []
