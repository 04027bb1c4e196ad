"""Operators on documents, against brute force, planted cases and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotrends.llm import (decontamination, language, mixing, near_copies, personal_data, quality, sharding, tables)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, shard string"


@pytest.fixture(scope="module", autouse=True)
def prepared(spark):
    tables.prepared(spark)


def documents(spark, texts, langs=None, sources=None):
    """Documents with numbers as ids and with columns whose names the operators use themselves."""
    rows = [(i, text, langs and langs[i], sources and sources[i], None if text is None else len(text), "x", "y", "z")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(seed, count, letters="abcdefghij"):
    source = random.Random(seed)
    return ["".join(source.choices(letters, k=source.randint(2, 7))) for _ in range(count)]


def odd_texts():
    return [None, "", " \n ", "one", "one", "...", " ".join(words(1, 30_000))]


def brute_groups(texts):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_copies_equal_brute_force(spark):
    source, texts = random.Random(3), odd_texts()
    for family in range(6):
        base = words(family, 60)
        for edits in (0, 0, 1, 1, 2, 3, 4):
            copy = list(base)
            for _ in range(edits):
                copy[source.randrange(len(copy))] = "edited" + str(source.randrange(999))
            texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    rows = near_copies.near_copy_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(row) for row in rows] == brute_groups(texts)


def test_near_copies_of_nothing(spark):
    assert near_copies.near_copy_groups(documents(spark, [])).collect() == []


def test_benchmark_items_are_found_in_any_dress(spark):
    item, other = " ".join(words(50, 25)), " ".join(words(51, 40))
    filler = " ".join(words(52, 300))
    texts = [f"{filler} {item}. {filler}", f"{filler} {item.upper().replace(' ', ', ')}!!", filler, None, "", item, other[:60]]
    benchmark = spark.createDataFrame([(7, item, "x"), (8, other, "x"), (9, "too short", "x"), (10, None, "x")],
                                      "item_id long, text string, length string")
    found = decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(0, 7, 1.0), (1, 7, 1.0), (5, 7, 1.0)]


def test_benchmark_items_are_found_in_shorter_documents(spark):
    item = words(21, 50)
    texts = [item[:-1], item[1:], item[4:-5], item[:20] + item[21:], item[:40], item[:25]]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, [" ".join(text) for text in texts]), benchmark).collect()
    # Of the item's 46 shingles; a word left out inside takes five and adds four.
    want = {0: 45 / 46, 1: 45 / 46, 2: 37 / 46, 3: 41 / 50}
    assert {r.doc_id: r.similarity for r in found} == pytest.approx(want)
    assert {r.start_word for r in found} == {0}


def test_benchmark_items_are_found_with_many_words_changed(spark):
    items = [words(1000 + i, 22 + i % 100) for i in range(600)]
    # As many changed words at the end as a similarity of 0.8 allows.
    texts = [item[:-((len(item) - 4) // 9)] + words(5000 + i, (len(item) - 4) // 9, "klmnop") for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, [" ".join(text) for text in texts]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(600)]


def test_fingerprints_within_the_radius_share_a_block(spark):
    source = random.Random(5)
    rows = []
    for _ in range(200):
        left = source.getrandbits(63)
        right = left
        for bit in source.sample(range(63), decontamination.RADIUS):
            right ^= 1 << bit
        rows.append((left, right))
    shared = F.arrays_overlap(decontamination.blocks("left"), decontamination.blocks("right"))
    assert all(r[0] for r in spark.createDataFrame(rows, "left long, right long").select(shared).collect())


def test_shards_are_as_small_as_the_order_allows():
    sizes, shards = np.array([5, 9, 1, 1, 7, 3, 3, 8, 2, 6]), 4
    starts = [0, *sharding.cuts(sizes, shards)]
    largest = max(part.sum() for part in np.split(sizes, starts[1:]))

    def parts(limit):
        count, room = 1, limit
        for size in sizes:
            if size > room:
                count, room = count + 1, limit
            room -= size
        return count

    assert len(starts) <= shards
    assert largest == next(limit for limit in range(max(sizes), sum(sizes) + 1) if parts(limit) <= shards)


@pytest.mark.parametrize("share", [0.1, 0.2, 0.33, 0.9])
@pytest.mark.parametrize("place", [0, 1, 700, 2000])
def test_a_large_group_leaves_no_shard_empty(share, place):
    sizes = np.random.default_rng(4).integers(50, 150, 2000)
    others = sizes.sum()
    sizes = np.insert(sizes, place, int(others * share / (1 - share)))
    parts = [part.sum() for part in np.split(sizes, sharding.cuts(sizes, 16))]
    assert len(parts) == 16 and min(parts) > 0 and max(parts) == sizes[place]
    # One group alone before the large one takes a whole shard.
    assert sorted(parts)[-2] <= 1.1 * others / (14 if place == 1 else 15)


def test_shards_are_all_used_within_the_smallest_capacity():
    source = np.random.default_rng(6)
    for _ in range(300):
        sizes = source.integers(1, source.choice([3, 20, 1000]), source.integers(1, 30))
        sizes[source.integers(0, len(sizes), 2)] *= source.integers(1, 50)
        shards = int(source.integers(1, 12))
        parts = [part.sum() for part in np.split(sizes, sharding.cuts(sizes, shards))]
        assert len(parts) == min(shards, len(sizes)) and min(parts) > 0
        assert max(parts) == sharding.capacity(sizes, shards)


def test_shards_keep_equal_texts_together(spark):
    texts = odd_texts()[:-1] + ["copy"] * 40 + [" ".join(words(i, 20)) for i in range(300)]
    rows = sharding.shard_documents(documents(spark, texts), 4).collect()
    assert len(rows) == len(texts) and len({r.shard for r in rows if r.text == "copy"}) == 1
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.size == len((r.text or "").encode()) + 1 for r in rows)
    assert sharding.shard_documents(documents(spark, [])).collect() == []


def test_mix_meets_its_targets(spark):
    source = random.Random(9)
    sources = [source.choice(["a", "a", "a", "b", "c", None]) for _ in range(400)]
    texts = [" ".join(words(i, source.randint(0, 300))) for i in range(400)]
    rows = mixing.mix_documents(documents(spark, texts, sources=sources)).collect()
    total = sum(len(text.split()) for text in texts)
    by_source = {}
    for row in rows:
        assert row["size"] == len(texts[row.doc_id].split()) and row.taken <= 2 * row["size"]
        part = by_source.setdefault(sources[row.doc_id], [row.target, row.source_size, 0])
        part[2] += row.taken
    assert sum(target for target, _, _ in by_source.values()) == pytest.approx(1.5 * total)
    for target, size, taken in by_source.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 0.5
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_documents(documents(spark, texts, sources=sources)).collect()))
    assert mixing.mix_documents(documents(spark, [])).collect() == []


def plain_targets(sizes):
    """Deal 150% of all words by weight, again and again, until no source has more than twice its own."""
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name or "")))}
    left, targets = 1.5 * sum(sizes.values()), {}
    while True:
        open_sources = [name for name in sizes if name not in targets]
        share = left / (sum(weights[name] for name in open_sources) or 1)
        full = [name for name in open_sources if share * weights[name] > 2 * sizes[name]]
        if not full:
            return targets | {name: share * weights[name] for name in open_sources}
        for name in full:
            targets[name] = 2.0 * sizes[name]
            left -= targets[name]


def test_small_sources_get_their_share(spark):
    sizes = {"a": 20_000, "b": 1, "c": 7, "d": 20, "e": 65, "f": 100, "g": 9_000, None: 3}
    texts = [" ".join(words(i, size)) for i, size in enumerate(sizes.values())]
    rows = mixing.mix_documents(documents(spark, texts, sources=list(sizes))).collect()
    expected = plain_targets(sizes)
    for row in rows:
        target = expected[list(sizes)[row.doc_id]]
        assert row.target == pytest.approx(target) and abs(row.taken - target) <= 0.5


def test_languages_of_single_and_mixed_texts(spark):
    letters = {"xx": "abcde", "yy": "klmno", "zz": "uvwxy"}
    langs = [list(letters)[i % 3] for i in range(60)]
    texts = [" ".join(words(i, 80, letters[lang])) for i, lang in enumerate(langs)]
    mixed = " ".join(words(90, 70, letters["xx"]) + words(91, 30, letters["zz"]))
    rows = language.with_languages(documents(spark, [*texts, mixed, *odd_texts()[:3], "12 34"], [*langs, *[None] * 5]))
    rows = {r.doc_id: r for r in rows.collect()}
    assert [rows[i].lang_pred for i in range(60)] == langs
    assert rows[60].languages == ["xx", "zz"] and rows[60].score == pytest.approx(0.7, abs=0.05)
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0) for i in range(61, 65))
    assert rows[3].held_out == (zlib.crc32(b"3") % 5 == 0)
    assert {r.lang_pred for r in language.with_languages(documents(spark, ["no labels"])).collect()} == {"und"}


def test_quality_is_learnt_from_words_and_structure(spark):
    texts = [" ".join(words(i, 60)) + ("" if i % 3 else " | $$$ | ### | %%%" * 8) for i in range(300)] + odd_texts()
    labels = spark.createDataFrame([(i, int(i % 3 > 0), "x") for i in range(300)] + [(None, 1, "x"), (5, None, "x")],
                                   "doc_id long, quality int, score string")
    rows = quality.with_scores(documents(spark, texts), labels, ["doc_id"]).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id < 300 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in held) / len(held) > 0.95


def test_pair_scores_equal_the_sum_over_pairs():
    random_numbers = np.random.default_rng(2)
    model = {"bias": np.array([0.5]), "weights": random_numbers.normal(size=quality.FEATURES),
             "vectors": random_numbers.normal(size=(quality.FEATURES, quality.RANK))}
    feature, value = np.array([3, 8, 20, 500]), np.array([0.5, 1.0, 2.0, 0.1])
    pairs = sum(model["vectors"][feature[i]] @ model["vectors"][feature[j]] * value[i] * value[j]
                for i in range(4) for j in range(i))
    scores, _ = quality.pair_scores(model, np.zeros(4, int), feature, value)
    assert scores[0] == pytest.approx(0.5 + model["weights"][feature] @ value + pairs)


def test_personal_data_positions(spark):
    # Made-up addresses and numbers; 4111 1111 1111 1111 is a well-known test card number.
    texts = ["ä mail a.b@c-d.example.com, a@b", "ip 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +49 (30) 1234-567 now", None, "", "x@y.z@w.v"]
    rows = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    strict = ["email:7:26", "ip:3:13", "card:5:24", "phone:5:22", "", "", "email:0:5"]
    assert [r.base_sha256 for r in rows] == [hashlib.sha256(spans.encode()).hexdigest() for spans in strict]
    assert all(set(spans.split(",")) <= set(r.spans.split(",")) for r, spans in zip(rows, strict))
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows[:4]] == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1)]


def test_order_numbers_are_no_cards(spark):
    # Made-up numbers, most with a valid check digit.
    def number(i):
        return next(card for card in (f"4111 1111 1{i:03d} 000{last}" for last in range(10))
                    if personal_data.passes_luhn(personal_data.digits_of(card)))

    texts = [f"paid by card {number(i)} today" for i in range(30)] + ["paid by card 3782 822463 10005 today"] * 3
    texts += ["order number 4111 1111 1111 1112 was sent", "see 4111 1111 1111 1112 there", "serial 4111 1111 1111 1"]
    rows = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["card:13:32"] * 30 + ["card:13:30"] * 3 + [""] * 3


def test_labelers_are_weighed_by_agreement():
    votes = np.array([[1, 1, 0], [0, 0, 1], [1, 1, 1], [0, 0, 0]], dtype=float)
    truth = personal_data.labeler_estimates(votes, np.ones_like(votes), np.array([40.0, 45, 42, 43]))
    assert truth[0] > 0.9 > 0.1 > truth[1] and truth[2] > 0.9 > 0.1 > truth[3]
