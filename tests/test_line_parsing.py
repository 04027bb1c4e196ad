"""Strict parsing of status lines, and streams over tables stored in different ways."""

from __future__ import annotations

from pyspark.sql import functions as F

from geotrends.operators import lines
from geotrends.sources.tables import stream_table
from geotrends.streaming import trending
from geotrends.streaming.runner import StreamFolders


def parse(spark, *values):
    rows = [(i, value) for i, value in enumerate(values)]
    return lines.parse_lines(spark.createDataFrame(rows, "line_id long, value string")).orderBy("line_id").collect()


def test_fields_of_another_type_are_null(spark):
    # Made-up lines with wrong types.
    rows = parse(spark, '{"id":1,"lang":5,"text":7,"user":{"name":3}}', '{"id":2,"lang":"en","text":"x","user":{"name":"n"}}')
    assert [(r.id, r.lang, r.full_text, r.user_name) for r in rows] == [(1, None, None, None), (2, "en", "x", "n")]


def test_a_line_must_be_exactly_one_object(spark):
    # Made-up broken lines.
    assert parse(spark, '{"id":1} junk', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '[{"id":1}]', '{"id":1', "", None) == []


def test_text_after_the_object_is_refused_in_every_form(spark):
    # Made-up lines that close more brackets than they open, or hold more than one value.
    endings = ["]", "] junk", "]]", "}", "}]", "}} junk", '],[{"id":2}', ",", ",5", ',{"end_of_line":"x"}', '],"a":[{"id":2}',
               ',{"end_of_line":"x"}] junk', "//", "/* note */", " x", "\\", '"']
    assert parse(spark, *['{"id":1,"text":"a"}' + ending for ending in endings]) == []
    assert [r.id for r in parse(spark, '{"id":1}  ', ' \t{"id":2}', '{"id":3,"end_of_line":"x"}')] == [1, 2, 3]
    # A key that repeats takes its last value, and a field named like the marker is a field.
    assert [r.id for r in parse(spark, '{"id":1,"id":2}')] == [2]


def test_text_that_is_no_string_has_no_tokens(spark):
    rows = spark.createDataFrame([('{"text":7}',), ('{"text":{"a":1}}',), ('{"text":"a b"}',)], "value string")
    assert sorted(r.term for r in lines.line_text_tokens(rows).collect()) == ["a", "b"]


def test_one_parse_serves_filter_and_columns(spark):
    frame = lines.parse_lines(spark.createDataFrame([(1, "{}")], "line_id long, value string"))
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.count("jsontostructs") <= 1


def test_streams_read_one_file_and_part_files_alike(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/status_lines.parquet")
    table.repartition(3).write.parquet(f"{scratch}/status_lines.parquet")
    table.write.parquet(f"{scratch}/status_lines_old.parquet")
    counts = []
    for number, folder in enumerate((sf0001, scratch)):
        stream = stream_table(spark, folder, "status_lines")
        query = stream.writeStream.format("memory").queryName(f"lines_{number}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"lines_{number}").agg(F.count("*"), F.sum("line_id")).first())
    assert counts[0] == counts[1] and counts[0][0] == table.count()


def test_top_terms_survive_a_lost_snapshot(spark, scratch):
    folders = StreamFolders(spark, "lost-snapshot")
    schema = "value string"
    source = f"{scratch}/lines"

    def arrive(text):
        spark.createDataFrame([(f'{{"text":"{text}"}}',)], schema).coalesce(1).write.mode("append").parquet(source)
        trending.start_trending(spark.readStream.schema(schema).parquet(source), folders)

    arrive("a a a b b")
    # As after an overwrite that was interrupted: the snapshot holds nothing.
    spark.createDataFrame([], "labels array<string>, counts array<bigint>").write.mode("overwrite").parquet(folders.out("snapshot"))
    arrive("c")
    top = trending.read_snapshot(spark, folders).orderBy("rank").collect()
    assert [(r.term, r.term_count) for r in top] == [("a", 3), ("b", 2), ("c", 1)]
