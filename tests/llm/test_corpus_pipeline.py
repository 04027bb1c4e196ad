"""The corpus pipeline stage by stage, on made-up documents with null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
from geotrends.llm import tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, count):
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghij") for _ in range(6)) for _ in range(count))


def test_each_stage_keeps_the_columns_and_what_is_clean(spark, scratch):
    tables.prepared(spark)
    item = prose(1, 40)
    texts = {1: prose(2, 60), 2: prose(2, 60), 3: prose(3, 60), 4: f"{prose(4, 30)} {item} {prose(5, 30)}", 5: prose(6, 80), 6: None}
    rows = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in texts.items()]
    rows += [(None, prose(7, 50), "en", "a", 300), (None, prose(8, 50), "en", None, 300), (5, prose(6, 80), "en", "b", 500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def ids(frame):
        assert frame.columns == docs.columns
        return sorted((row.doc_id or 0 for row in frame.collect()))

    single = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert ids(single) == [0, 0, 1, 3, 4, 5, 5, 6]
    clean = corpus_pipeline.without_benchmark_items(spark, single, scratch)
    assert ids(clean) == [0, 0, 1, 3, 5, 5, 6]
    mixed = corpus_pipeline.mixed_sources(spark, clean, scratch)
    assert set(ids(mixed)) == {0, 1, 3, 5}
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    shards = corpus_pipeline.sharded(spark, mixed, scratch)
    assert shards.count() == mixed.count() and "shard" in shards.columns


def test_the_whole_pipeline_runs(spark, sf0001):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near copies", "benchmark", "mix", "shards"]
    docs = corpus_pipeline.run(spark, sf0001)
    assert docs.count() > 0 and docs.filter("shard is null").isEmpty()
