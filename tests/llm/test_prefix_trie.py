"""The tree of shared conversation beginnings, against a plain version in Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from geotrends.llm import prefix_trie, tables
from geotrends.llm.prefix_trie import ordered_turns, prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


@pytest.fixture(autouse=True)
def prepared(spark):
    tables.prepared(spark)


def plain_version(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns) == depth))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    name = {node: min(found)[0] for node, found in members.items()}
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
    return sorted((name[node], len(node), name[node[:-1]] if node else None, len(found), len(children[node]), *totals[node],
                   sha256(",".join(map(str, sorted(i for i, last in found if last))).encode()).hexdigest())
                  for node, found in members.items())


def check(spark, conversations):
    rows = spark.createDataFrame([(i, turns, "x") for i, turns in conversations], SCHEMA).repartition(5)
    got = sorted(map(tuple, trie(rows).collect()), key=lambda row: row[:2])
    assert got == plain_version(conversations)


def made_up(count, seed=3):
    """Made-up chats: many alike, some empty, some that branch late."""
    chance = random.Random(seed)
    for number in range(count):
        length = chance.choice([0, 1, 2, 5, 9])
        kinds = 1 if number % 3 == 0 else 4
        yield number * 7 - 50, [(chance.choice("ua"), "é" * chance.randrange(kinds)) for _ in range(length)]


def test_every_node_equals_the_plain_version(spark):
    check(spark, list(made_up(700)))


def test_few_odd_conversations(spark):
    check(spark, [(5, None), (3, []), (9, [(None, None)]), (10, [("", "")]), (11, [("a", "b")]), (12, [("ab", "")])])
    assert [tuple(row)[:7] for row in trie(spark.createDataFrame([(4, [], "")], SCHEMA)).collect()] == [(4, 0, None, 1, 0, 1, 0)]
    assert trie(spark.createDataFrame([], SCHEMA)).collect() == []
    assert trie(spark.createDataFrame([(None, [("a", "b")], "")], SCHEMA)).collect() == []


def test_a_full_sketch_only_costs_work(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CELLS_A_PREFIX", 0)
    monkeypatch.setattr(prefix_trie, "PARTS", 3)
    alone = [(number, [("u", f"{number}-{turn}") for turn in range(40)]) for number in range(2000)]
    check(spark, alone)


def test_tails_of_single_conversations_are_not_grouped(spark):
    alone = [(number, [("u", "same"), *[("u", f"{number}-{turn}") for turn in range(20)]], "") for number in range(300)]
    found = prefix_trie.screened(prefix_trie.with_digests(spark.createDataFrame(alone, SCHEMA)))
    assert {row.length for row in found.collect()} == {21}
    assert sum(len(row.prefixes) for row in found.collect()) < 300 * 3


def test_turns_are_put_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "u", "c"), (1, None, "u", "a"), (1, 1, None, None), (2, 1, "a", "x")],
                                 "conv_id long, turn int, role string, text string")
    got = {row.conv_id: [tuple(turn) for turn in row.turns] for row in ordered_turns(rows).collect()}
    assert got == {1: [("u", "a"), ("", ""), ("u", "c")], 2: [("a", "x")]}
