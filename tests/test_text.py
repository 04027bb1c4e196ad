"""Text cleaning, tokenizing and counting on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotrends.functions import text


# Texts in these cases are made up for the test.
def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_python_whitespace_class_matches_str_split(spark):
    chars = [chr(c) for c in range(0x3001) if chr(c).isspace() and len(("a" + chr(c) + "b").split()) == 2]
    sample = "x".join(chars) + "x"
    got = one(spark, text.whitespace_tokens("t"), sample)
    assert got == sample.split()
    assert len(chars) == 29


@pytest.mark.parametrize("raw, cleaned", [
    (" A\tB C ", "a b c"),
    ("A , b 3.5", "a  b 35"),
    ("Big, WHELP.", "big whelp"),
    (", lead", " lead"),
    ("trail ,", "trail "),
    ("line\nbreak　wide", "line break wide"),
    ("", ""),
])
def test_clean_text(spark, raw, cleaned):
    got = one(spark, text.clean_text("t"), raw)
    assert got == cleaned
    assert got == " ".join(raw.lower().split()).replace(".", "").replace(",", "")


def test_clean_text_keeps_null(spark):
    assert one(spark, text.clean_text("t"), None) is None


def test_unicode_lowercase_like_python(spark):
    for word in ["İstanbul", "ΟΔΟΣ", "STRASSE ß", "ÀÉÎ"]:
        assert one(spark, text.clean_text("t"), word) == word.lower()


def test_hashtag_and_prefix_counts(spark):
    assert one(spark, text.count_hashtags("t"), "#a # c# #a") == 3
    assert one(spark, text.count_prefixed("t", "help"), "help helpful whelp #help") == 2
    assert one(spark, text.count_hashtags("t"), None) is None


def test_hashtags_need_a_character_after_the_mark(spark):
    assert one(spark, text.hashtags("t"), "#a # c# #a #b!") == ["#a", "#a", "#b!"]
    assert one(spark, text.mentions("t"), "@ @bob x@y @al") == ["@bob", "@al"]


def test_line_tokens_keep_empty_tokens_and_case(spark):
    assert one(spark, text.line_tokens("t"), "#a b #a") == ["#a", "b", "#a"]
    assert one(spark, text.line_tokens("t"), "c#  #A") == ["c#", "", "#A"]
    assert one(spark, text.line_tokens("t"), "a\r\nb\n\nc") == ["a", "b", "", "c"]


def test_stop_words_drop_repeats_kept(spark):
    stops = ["the", "i'm", "i´m", "@"]
    words = F.filter(text.cleaned_words(text.clean_text("t")), lambda w: text.not_stop_word(w, stops))
    got = one(spark, words, "The cat cat @ @bob i'm i´m i’m")
    assert got == ["cat", "cat", "@bob", "i’m"]


def test_contains_any_is_literal(spark):
    t = F.lower(F.col("t"))
    assert one(spark, text.contains_any(t, ["help"]), "Big WHELP") is True
    assert one(spark, text.contains_any(t, ["Help"]), "Big WHELP") is False
    assert one(spark, text.contains_any(t, [""]), "Big WHELP") is True
    assert one(spark, text.contains_any(t, ["b.g"]), "Big WHELP") is False
    assert one(spark, text.contains_any(t, [""]), None) is False
    assert one(spark, text.contains_any(t, []), "x") is False
    assert one(spark, text.matching_terms(t, ["whelp", "big", "zz", "big"]), "Big WHELP") == ["big", "whelp"]


def test_whitespace_and_punctuation_steps(spark):
    assert one(spark, text.normalize_whitespace("t"), " A\tB C ") == "a b c"
    assert one(spark, text.normalize_whitespace("t"), None) is None
    assert one(spark, text.strip_punctuation(text.normalize_whitespace("t")), "A , b 3.5") == "a  b 35"
    assert one(spark, text.strip_punctuation("t"), "https://t.example/x,1.200") == "https://texample/x1200"


def test_long_lists_of_terms_find_the_same_as_short_ones(spark):
    # Made-up terms, some with signs that SQL gives a meaning to.
    odd = ["it's", "back\\slash", "\\n", "line\nbreak", "%", "é😀", "a_b", "''", "${x}", "x" * 300]
    texts = ["has term19999x", "it's", "a back\\slash", "n", "a\\nb", "a line\nbreak", "5%", "see é😀!", "axb", "a_b", "''", "${x}",
             "x" * 299, "x" * 301, "", None, "term20000x"]
    rows = spark.createDataFrame([(i, value) for i, value in enumerate(texts)], "id int, value string")
    many = [f"term{i}x" for i in range(20_000)] + odd
    got = rows.select("id", text.contains_any("value", many).alias("hit")).orderBy("id").collect()
    assert [row.hit for row in got] == [value is not None and any(term in value for term in many) for value in texts]
    assert rows.where(text.contains_any("value", ["", *many])).count() == len(texts) - 1
    for terms in (many, ["", *many]):
        matched = rows.select("id", text.matching_terms("value", terms).alias("terms")).orderBy("id").collect()
        assert [row.terms for row in matched] == [sorted(term for term in terms if value is not None and term in value)
                                                  for value in texts]
