"""Cutting texts for filling gaps, against a plain version with a regular expression."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from geotrends.llm import tables
from geotrends.llm.fill_in_middle import (Texts, WaveletMatrix, document_fill_in_middle, fill_in_middle, restored)

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(words), "plain", None, None, text
    a, b = sorted(x % (len(words) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (words[:a], words[a:b], words[b:]))
    if h[3] % 100 < 80:
        return len(words), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(words), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts with odd spaces, letters of several bytes, markers and parts of markers.
TEXTS = ["", None, " ", "a", " a", "a ", "a b", "\n\na  b\t\tc \r\n", "é ü  ßß 漢字 😀 x", "no break 　 wide", "x <P> y",
         "a <S b <", "<S <S> x", "<P <M <S", "\x00 a \x1f b", "word " * 3000, "ab" * 5000, " " * 700, "😀" * 300 + " end"]


def test_every_text_is_cut_like_the_plain_version(spark):
    tables.prepared(spark)
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(40 * len(TEXTS))]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = made.withColumn("restored", restored()).collect()
    assert len(got) == len(rows) and {row.form for row in got} == {"plain", "spm", "psm"}
    for row in got:
        text = rows[row.doc_id][1]
        assert tuple(row)[1:6] == plain_version(row.doc_id, text)
        assert row.restored == (text or "")


def test_documents_keep_their_text(spark, sf0001):
    got = {row.doc_id: row for row in document_fill_in_middle(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc_id, text in docs:
        expected = plain_version(doc_id, text)
        assert tuple(got[doc_id])[1:5] == expected[:4]
        assert got[doc_id].output_sha256 == hashlib.sha256(expected[4].encode()).hexdigest()
        assert got[doc_id].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table_null_and_repeated_ids(spark):
    tables.prepared(spark)
    schema = "doc_id long, text string"
    assert fill_in_middle(spark.createDataFrame([], schema)).collect() == []
    rows = fill_in_middle(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "x"), (1, "x")], schema))
    assert rows.count() == 4 and rows.distinct().count() == 2
    assert rows.filter(F.col("doc_id").isNull()).count() == 2


def test_ranks_of_a_wavelet_matrix():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    at = np.arange(1001)
    matrix = WaveletMatrix(symbols, 3)
    for symbol in range(8):
        assert (matrix.rank(symbol, at) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()


def test_cuts_at_every_word():
    text = " ab  cd\n😀 e  "
    ends = np.cumsum([0, *[len(word.encode()) for word in WORD.findall(text)]])
    found = Texts([text.encode()] * len(ends))
    assert (found.cut(np.arange(len(ends))) - found.start == ends).all()
