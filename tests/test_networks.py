"""Influence and communities against plain versions on whole matrices."""

from __future__ import annotations

import numpy as np
import pytest

from geotrends.operators import communities, influence
from geotrends.plans import networks, statuses


def exact_influence(links):
    names = sorted({name for link in links for name in link})
    source, target = (np.array([names.index(link[i]) for link in links]) for i in (0, 1))
    size, out = len(names), np.bincount(source, minlength=len(names))
    matrix = np.zeros((size, size))
    matrix[target, source] = 1 / out[source]
    matrix[:, out == 0] = 1 / size
    return dict(zip(names, np.linalg.solve(np.eye(size) - 0.85 * matrix, np.full(size, 0.15 / size))))


@pytest.mark.parametrize("links", [
    [("@a", "@b"), ("@b", "@a"), ("@c", "@a"), ("@d", "@c")],
    # Two accounts that mention only each other, fed by a long chain: the slowest case to settle.
    [("@a", "@b"), ("@b", "@a"), *[(f"@{i}", f"@{i + 1}") for i in range(30)], ("@30", "@a")],
    [("@a", "@b")]])
def test_influence_equals_the_exact_solution(spark, links):
    frame = spark.createDataFrame(links, "source string, target string")
    got = influence.mention_influence(frame, networks._store(spark, "influence")).collect()
    exact = exact_influence(links)
    assert {row.handle for row in got} == set(exact)
    assert all(abs(row.score / exact[row.handle] - 1) < 1e-3 for row in got)
    assert all(row.mentioned_by == sum(row.handle == target for _, target in links) for row in got)


def test_influence_of_accounts(spark, sf0001):
    links = [tuple(row) for row in influence.mention_links(statuses.Tables(spark, sf0001).raw_statuses).collect()]
    exact = exact_influence(links)
    got = networks.mention_influence(spark, sf0001).collect()
    assert len(got) == len(exact) and all(abs(row.score / exact[row.handle] - 1) < 1e-3 for row in got)
    assert len(set(links)) == len(links) and all(a != b for a, b in links)


def test_handles_are_cleaned_alike(spark):
    # Made-up statuses.
    rows = [("x", "A.b", "hi @ab @C,d. @ @"), ("x", None, "@q"), ("x", "", "@q"), ("x", "cd", None), ("x", "ÀB", "@àb @AB")]
    frame = spark.createDataFrame([(text, (None, name, None), False, None) for _, name, text in rows],
                                  "text string, user struct<id long, screen_name string, name string>, truncated boolean, "
                                  "extended_tweet struct<full_text string>")
    assert sorted(map(tuple, influence.mention_links(frame).collect())) == [("@ab", "@cd"), ("@àb", "@ab")]


def no_links(spark):
    return spark.createDataFrame([], "a string, b string, weight long")


def matrix_of(pairs):
    names = sorted({name for pair in pairs for name in pair[:2]})
    matrix = np.zeros((len(names),) * 2)
    for a, b, weight in pairs:
        matrix[names.index(a), names.index(b)] += weight
        matrix[names.index(b), names.index(a)] += weight
    return names, matrix


def shares(matrix, groups):
    """Link weight between groups less the share expected by chance; the diagonal sums to the modularity."""
    member = np.eye(max(groups) + 1)[groups]
    between, total = member.T @ matrix @ member / matrix.sum(), member.T @ matrix.sum(1) / matrix.sum()
    return between - np.outer(total, total)


def greedy_modularity(matrix):
    """Always merge the two groups whose merger raises modularity most."""
    groups = np.arange(len(matrix))
    while True:
        groups = np.unique(groups, return_inverse=True)[1]
        gains = shares(matrix, groups)
        value = np.trace(gains)
        np.fill_diagonal(gains, -1)
        a, b = np.unravel_index(gains.argmax(), gains.shape)
        if gains[a, b] <= 0:
            return value
        groups = np.where(groups == b, a, groups)


def check_communities(pairs, rows):
    names, matrix = matrix_of(pairs)
    found = {row[0]: row[1] for row in rows}
    assert sorted(found) == names and len(rows) == len(names)
    assert all(found[name] == min(other for other in names if found[other] == found[name]) for name in names)
    groups = np.unique([found[name] for name in names], return_inverse=True)[1]
    gains = shares(matrix, groups)
    value = np.trace(gains)
    assert all(abs(row[2] - value) < 1e-9 for row in rows)
    assert value >= 0.9 * greedy_modularity(matrix)
    assert 2 * (gains - np.diag(np.diag(gains))).max() <= 1e-3
    for node in range(len(names)):
        for group in range(groups.max() + 2):
            moved = groups.copy()
            moved[node] = group
            assert np.trace(shares(matrix, moved)) <= value + 1e-3


def test_communities_of_hashtags(spark, sf0001):
    pairs = [tuple(row) for row in statuses.hashtag_cooccurrence(spark, sf0001).collect()]
    check_communities(pairs, networks.hashtag_communities(spark, sf0001).collect())


def test_communities_of_small_graphs(spark):
    two = [("a", "b", 5), ("b", "c", 5), ("a", "c", 5), ("x", "y", 5), ("y", "z", 5), ("x", "z", 5), ("c", "x", 1)]
    for pairs in (two, [("a", "b", 1)]):
        frame = spark.createDataFrame(pairs, "a string, b string, weight long")
        check_communities(pairs, communities.communities(frame, networks._store(spark, "communities")).collect())
    assert communities.communities(no_links(spark), networks._store(spark, "communities")).collect() == []
