"""Scoring texts for toxicity with a weighted lexicon that is learnt from labels.

Texts are folded first: letters that look alike become one letter, accents go, and digits
and signs that stand in for letters are read as those letters. Lexicon entries are words and
word beginnings that toxic texts use far more often than others. An Aho-Corasick automaton
finds them all in one pass. A longer entry takes the place of a shorter one inside it, and
exceptions are longer entries that weigh nothing: words and phrases in which a match is
harmless. What was found counts against the length of the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import tables

THRESHOLD = 0.3
# The lexicon is fitted on at most this many labelled texts, chosen by a hash of their id.
TRAINING_ROWS = 12_000
# Letters of the word beginnings that may enter the lexicon.
STEMS = range(3, 11)
# An entry needs this log-likelihood ratio and must be this many times as frequent in toxic texts.
EVIDENCE, RATIO = 24.0, 3.0
# A longer word or phrase is an exception when this many harmless texts hold it and it is not as frequent as that.
HARMLESS_TEXTS = 5
MOST_ENTRIES = 20_000
PIECE = 1 << 18

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used as letters. The letter l
# reads as i, as the digit 1 stands for both.
LOOKALIKES = str.maketrans(
    "авеһіјкмнорԛѕтуԝхԁ" "αβεικνορτυχ" "ıł" "0134578@$" "l",
    "abehijkmhopqstywxd" "abeikvoptux" "ii" "oieastbas" "i")
MARKS = re.compile("[̀-ͯ­​-‏⁠﻿]+")
NO_WORD = re.compile(r"[\W_]+")


def folded(text: str) -> str:
    """The text's words in a common spelling, with one space before and after each."""
    text = text.lower()
    if not text.isascii():
        text = MARKS.sub("", unicodedata.normalize("NFKD", text))
    return f" {NO_WORD.sub(' ', text.translate(LOOKALIKES)).strip()} "


def pieces(text: str) -> Iterator[tuple[str, int, int]]:
    """A text folded in pieces, each with the bounds within which its matches count.

    Neighbouring pieces share two words, so that every word is seen with the words around it.
    """
    before, start = " ", 0
    while True:
        end = min(start + PIECE, len(text))
        if end < len(text):
            # A piece ends after a space, unless a word is longer than a whole piece.
            end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
        words = before + folded(text[start:end])[1:]
        last = len(words) - 1 if end == len(text) else words.rfind(" ", 0, len(words) - 1)
        yield words, before.rfind(" ", 0, max(len(before) - 1, 1)), last
        if end == len(text):
            return
        before, start = f" {' '.join(words.rsplit(' ', 3)[-3:-1]).strip()} ", end


def beginnings(text: str) -> set[str]:
    """The text's words and their beginnings, each after a space; whole words also end with one."""
    found = set()
    for words, first, last in pieces(text):
        for word in set(words[first:last].split()):
            found.update(f" {word[:size]}" for size in STEMS if size <= len(word))
            if len(word) < STEMS.stop:
                found.add(f" {word} ")
    return found


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    for entry, weight in weights.items():
        made.add_word(entry, (len(entry), weight))
    made.make_automaton()
    return made


def matches(lexicon: ahocorasick.Automaton, words: str, first: int, last: int) -> dict[int, tuple[int, float]]:
    """The longest entry at each word that begins with one: its length and weight, by the word's place.

    A phrase that weighs nothing also covers the entries at its other words.
    """
    longest, covered = {}, []
    for end, (length, weight) in lexicon.iter(words):
        start = end - length + 1
        if length > longest.get(start, (0, 0))[0]:
            longest[start] = length, weight
        if not weight and " " in words[start + 1:end]:
            covered.append((start, end))
    return {start: found for start, found in longest.items()
            if first <= start < last and not any(a <= start < b for a, b in covered)}


def measures(lexicon: ahocorasick.Automaton, text: str) -> tuple[float, int]:
    """The weight of all matches in a text, and its number of words."""
    weight = count = 0
    for words, first, last in pieces(text):
        count += words.count(" ", first, last)
        weight += sum(found[1] for found in matches(lexicon, words, first, last).values())
    return weight, count


def phrases(lexicon: ahocorasick.Automaton, text: str) -> set[str]:
    """Each matched word of a text together with the word before it, and with the one after it."""
    found = set()
    for words, first, last in pieces(text):
        for start in matches(lexicon, words, first, last):
            before, end = words.rfind(" ", 0, start), words.find(" ", start + 1)
            after = words.find(" ", end + 1)
            found |= {words[a:b + 1] for a, b in ((before, end), (start, after)) if a >= 0 and b >= 0}
    return found


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document by a checksum of its id; these are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def text_counts(training: DataFrame, parts) -> DataFrame:
    """(entry, toxic, harmless): how many texts of each kind hold each string that ``parts`` finds in a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter(), Counter()

        def flushed() -> pa.RecordBatch:
            entries = list(totals[0] | totals[1])
            made = pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *[
                pa.array([totals[kind][entry] for entry in entries], pa.int64()) for kind in (1, 0)]],
                ["entry", "toxic", "harmless"])
            totals[0].clear(), totals[1].clear()
            return made

        find = parts()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                totals[toxic].update(find(text or ""))
                if len(totals[0]) + len(totals[1]) > 200_000:
                    yield flushed()
        yield flushed()

    return (training.mapInArrow(count, "entry string, toxic long, harmless long").groupBy("entry")
            .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")))


def learnt_lexicon(training: DataFrame) -> dict[str, float]:
    """Weights of the lexicon's entries, with 0 for exceptions, from rows (text, toxic)."""
    toxic, harmless = training.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not toxic or not harmless:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (F.col("harmless") + 0.5) * F.lit((harmless + 1) / (toxic + 1)))
    texts, share = F.col("toxic") + F.col("harmless"), toxic / (toxic + harmless)

    def surprise(count: str, expected: float) -> Column:
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (texts * expected))).otherwise(0.0)

    evidence = 2 * (surprise("toxic", share) + surprise("harmless", 1 - share))
    counts = tables.stored(text_counts(training, lambda: beginnings).withColumns({"weight": odds, "evidence": evidence}),
                           "toxic-words")
    is_entry = (F.col("weight") > float(np.log(RATIO))) & (F.col("evidence") >= EVIDENCE)
    entries = tables.stored(counts.filter(is_entry).orderBy(F.desc("evidence"), "entry").limit(MOST_ENTRIES)
                            .select("entry", "weight"), "toxic-entries")
    weights = {row["entry"]: row["weight"] for row in entries.collect()}

    usual = (F.col("harmless") >= HARMLESS_TEXTS) & ~is_entry
    start = F.explode(F.expr(f"transform(sequence({STEMS.start + 1}, length(entry) - 1), n -> left(entry, n))"))
    longer = (counts.filter(usual & (F.length("entry") > STEMS.start + 1)).select("entry", "harmless", start.alias("start"))
              .join(F.broadcast(entries.select(F.col("entry").alias("start"))), "start", "left_semi"))
    around = text_counts(training, lambda: lambda text, lexicon=automaton(weights): phrases(lexicon, text))
    around = around.withColumns({"weight": odds, "evidence": evidence}).filter(usual)
    exceptions = (longer.select("entry", "harmless").unionByName(around.select("entry", "harmless")).distinct()
                  .orderBy(F.desc("harmless"), "entry").limit(MOST_ENTRIES))
    return weights | {row["entry"]: 0.0 for row in exceptions.collect()}


def inputs(measured: np.ndarray) -> np.ndarray:
    """What the score depends on: the matches' weight, and that weight for each hundred words."""
    weight, words = measured[:, 0], np.maximum(measured[:, 1], 1)
    return np.stack([np.ones(len(measured)), np.log1p(weight), np.log1p(100 * weight / words)], axis=1)


def fitted_curve(measured: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on :func:`inputs`, by Newton's method."""
    x, curve = inputs(measured), np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ curve))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(3)
        curve += np.linalg.solve(bend, x.T @ (toxic - chance) - 1e-3 * curve)
    return curve


def measured_texts(docs: DataFrame, weights: dict[str, float], kept: list[str]) -> DataFrame:
    """The columns ``kept`` with the ``weight`` of the matches in each text and its number of ``words``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = automaton(weights)
        for batch in batches:
            found = [measures(lexicon, text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array([float(weight) for weight, _ in found], pa.float64()),
                 pa.array([words for _, words in found], pa.int64())], [*kept, "weight", "words"])

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(
        measure, docs.select(*kept).schema.add("weight", "double").add("words", "long"))


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document; the score is from 0 to 1, higher for toxic texts.

    Null and empty texts score like a text without a match. Repeated rows are scored each.
    Where no text is labelled, or all alike, every score is 0. Columns other than ``doc_id``
    and ``text`` are ignored.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS))
    training = tables.stored(docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic"), "toxic-training")
    weights = learnt_lexicon(training)
    if not weights:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    rows = np.array(measured_texts(training, weights, ["toxic"]).collect(), dtype=float)
    bias, total, rate = map(float, fitted_curve(rows[:, 1:], rows[:, 0]))
    value = bias + total * F.log1p("weight") + rate * F.log1p(100 * F.col("weight") / F.greatest("words", F.lit(1)))
    return measured_texts(docs, weights, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(-value))).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether it is toxic."""
    scored = with_toxicity(tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
