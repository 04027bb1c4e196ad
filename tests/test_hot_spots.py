"""Hot spots against a plain version that compares all pairs of posts."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from geotrends.operators import hot_spots
from geotrends.plans import networks

START = dt.datetime(2026, 3, 1)
POSTS = "id long, user_id long, created_at timestamp, lon double, lat double"


def plain_hot_spots(posts):
    posts = sorted(set(posts))
    ids, users, times, lon, lat = (np.array(column) for column in zip(*posts))
    seconds = np.array([(t - START).total_seconds() for t in times])
    x, y = np.radians(lon), np.radians(lat)
    cosine = np.sin(y)[:, None] * np.sin(y) + np.cos(y)[:, None] * np.cos(y) * np.cos(x[:, None] - x)
    near = (6371 * np.arccos(np.clip(cosine, -1, 1)) <= 25) & (abs(seconds[:, None] - seconds) <= 3 * 3600)
    dense = np.array([len(set(users[row])) >= 3 for row in near])
    left, found = set(np.flatnonzero(dense)), []
    while left:
        spot = grown = {left.pop()}
        while grown:
            grown = {i for i in left if near[i, list(spot)].any()}
            left -= grown
            spot = spot | grown
        inner = sorted(spot)
        around = near[inner].any(axis=0)
        found.append((times[inner].min(), times[inner].max(), round(lon[inner].mean(), 6), round(lat[inner].mean(), 6),
                      len(set(ids[around])), len(set(users[around]))))
    return sorted(found)


def rows(frame):
    return sorted((r.started_at, r.ended_at, round(r.lon, 6), round(r.lat, 6), r.statuses, r.authors) for r in frame.collect())


def made_up_posts(seed, count, width, hours, authors):
    """Posts around a few places; some authors write much from one area."""
    pick = random.Random(seed)
    places = [(-100 + pick.uniform(0, width), 40 + pick.uniform(0, width)) for _ in range(6)]
    found = []
    for i in range(count):
        lon, lat = pick.choice(places)
        spread = pick.choice([0, 0.01, 0.2])
        found.append((i, int(authors * pick.random() ** 3), START + dt.timedelta(seconds=pick.randrange(hours * 3600)),
                      lon + pick.uniform(-spread, spread), lat + pick.uniform(-spread, spread)))
    return found + found[:5]


@pytest.mark.parametrize("seed, count, width, hours, authors, few", [
    (1, 300, 1.0, 30, 12, 32), (2, 300, 1.0, 30, 12, 2), (3, 400, 0.6, 60, 4, 4)])
def test_crowds_equal_the_plain_version(spark, seed, count, width, hours, authors, few):
    posts = made_up_posts(seed, count, width, hours, authors)
    found = hot_spots.hot_spots(spark.createDataFrame(posts, POSTS), networks._store(spark, "hot_spots"), few)
    assert rows(found) == plain_hot_spots(posts)


def test_limits_of_time_and_authors(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    # Exactly three hours apart is near; the middle post alone has three authors around it.
    posts = [(1, 1, at(0), -90.0, 40.0), (2, 2, at(3), -90.0, 40.0), (3, 3, at(6), -90.0, 40.0),
             (4, 4, at(100), -90.0, 40.0), (5, 4, at(100), -90.0, 40.0), (6, 5, at(100), -90.0, 40.0)]
    found = hot_spots.hot_spots(spark.createDataFrame(posts, POSTS), networks._store(spark, "hot_spots"))
    assert rows(found) == [(at(3), at(3), -90.0, 40.0, 3, 3)]
    assert hot_spots.hot_spots(spark.createDataFrame([], POSTS), networks._store(spark, "hot_spots")).collect() == []


def test_a_crowd_is_linked_without_comparing_all_its_posts(spark):
    """A made-up crowd over several cells: what is stored on the way follows the number of posts."""
    pick, stored, keep = random.Random(5), [], networks._store(spark, "hot_spots")
    posts = [(i, i % 40, START + dt.timedelta(seconds=pick.randrange(6 * 3600)), -90 + pick.uniform(0, 0.4), 40 + pick.uniform(0, 0.4))
             for i in range(2000)]

    def store(table):
        stored.append(keep(table))
        return stored[-1]

    found = hot_spots.hot_spots(spark.createDataFrame(posts, POSTS), store)
    assert rows(found) == plain_hot_spots(posts)
    assert sum(table.count() for table in stored) < 5 * len(posts)
