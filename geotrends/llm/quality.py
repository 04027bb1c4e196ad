"""A quality classifier: a factorisation machine over words and the structure of a text.

Features are hashed words, levels of structure statistics (shares of capitals, digits, marks
and line feeds, word length, repetition) and the stored length. Every feature has a weight
and a short vector; the inner product of two vectors scores that pair of features. The sum
over all pairs comes from the square of the sum minus the sum of squares, so scoring a text
takes time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import tables
from geotrends.llm.hashing import Block, blocks

WORD_FEATURES = 1 << 14
LEVELS = 16
STATISTICS = 8
FEATURES = WORD_FEATURES + STATISTICS * LEVELS
RANK = 4
# The model is fitted on at most this many labelled texts, chosen by a hash of their id.
TRAINING_ROWS = 12_000
# Passes over the rows, more if they make too few steps.
EPOCHS, BATCH, LEAST_STEPS = 12, 256, 400
THRESHOLD = 0.3

CAPITALS, DIGITS, MARKS, FEEDS = 0, 1, 2, 3
BYTE_KINDS = np.full(256, 4)
BYTE_KINDS[33:127] = MARKS
BYTE_KINDS[48:58] = DIGITS
BYTE_KINDS[65:91] = CAPITALS
BYTE_KINDS[97:123] = 4
BYTE_KINDS[10] = FEEDS


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id; these are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def features(texts: list[bytes | None], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of a block of texts: (text number, feature, value), ordered by text."""
    block = Block(texts)
    count, words = len(texts), block.counts
    text = np.repeat(np.arange(count), words)
    keys, times = np.unique(text * WORD_FEATURES + (block.word_hashes() % np.uint64(WORD_FEATURES)).astype(np.int64),
                            return_counts=True)
    text, feature = keys // WORD_FEATURES, keys % WORD_FEATURES
    distinct = np.bincount(text, minlength=count)
    value = np.log1p(times)
    value /= np.sqrt(np.bincount(text, value ** 2, minlength=count))[text]
    size = np.diff(block.bounds)
    of_byte = np.repeat(np.arange(count), size)
    kinds = np.bincount(of_byte * 5 + BYTE_KINDS[block.data], minlength=5 * count).reshape(-1, 5)
    shares = np.concatenate([
        np.sqrt(kinds[:, :4] / size[:, None]),
        (np.minimum(size / np.maximum(words, 1), 32) / 32)[:, None],
        (distinct / np.maximum(words, 1))[:, None],
        (np.log2(size) / 32)[:, None],
        np.where(lengths < 0, 1, np.log2(np.maximum(lengths, 0) + 1) / 32)[:, None]], axis=1)
    level = np.minimum(shares * LEVELS, LEVELS - 1).astype(np.int64)
    statistic = WORD_FEATURES + np.arange(STATISTICS) * LEVELS + level
    text = np.concatenate([text, np.repeat(np.arange(count), STATISTICS)])
    order = np.argsort(text, kind="stable")
    feature = np.concatenate([feature, statistic.ravel()])[order]
    value = np.concatenate([value, np.full(count * STATISTICS, 0.5)])[order]
    return text[order], feature, value


def pair_scores(model: dict[str, np.ndarray], text: np.ndarray, feature: np.ndarray, value: np.ndarray):
    """Raw scores of the texts and the vector sums that the gradient needs too."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    vectors = model["vectors"][feature] * value[:, None]
    sums = np.add.reduceat(vectors, first)
    pairs = 0.5 * (sums ** 2 - np.add.reduceat(vectors ** 2, first)).sum(axis=1)
    return model["bias"][0] + np.add.reduceat(model["weights"][feature] * value, first) + pairs, sums


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> dict[str, np.ndarray]:
    """Fit on (features, values, label) rows by Adam on small batches."""
    random = np.random.default_rng(seed)
    model = {"bias": np.zeros(1), "weights": np.zeros(FEATURES), "vectors": random.normal(0, 0.05, (FEATURES, RANK))}
    first = {name: np.zeros_like(part) for name, part in model.items()}
    second = {name: np.zeros_like(part) for name, part in model.items()}
    step = 0
    batches = -(-len(rows) // BATCH)
    for _ in range(max(EPOCHS, -(-LEAST_STEPS // batches)) if rows else 0):
        for chosen in np.array_split(random.permutation(len(rows)), batches):
            feature = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            scores, sums = pair_scores(model, text, feature, value)
            error = (1 / (1 + np.exp(-scores)) - np.array([rows[i][2] for i in chosen])) / len(chosen)
            pull = error[text] * value
            towards = pull[:, None] * (sums[text] - model["vectors"][feature] * value[:, None])
            slopes = {"bias": np.array([error.sum()]),
                      "weights": np.bincount(feature, pull, minlength=FEATURES),
                      "vectors": np.stack([np.bincount(feature, towards[:, k], minlength=FEATURES)
                                           for k in range(RANK)], axis=1)}
            step += 1
            for name, slope in slopes.items():
                slope = slope + 1e-6 * model[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope ** 2
                model[name] -= 0.02 * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
    return {name: part.astype(np.float32) for name, part in model.items()}


def _inputs(batch: pa.RecordBatch) -> tuple[list[bytes | None], np.ndarray]:
    lengths = batch.column("n_chars").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
    return batch.column("text").cast(pa.binary()).to_pylist(), lengths


def training_rows(docs: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features and labels of the labelled texts to learn from."""
    known = (labels.filter(F.col("quality").isNotNull() & ~held_out())
             .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lengths = _inputs(batch)
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            for start, end in blocks(texts):
                text, feature, value = features(texts[start:end], lengths[start:end])
                cut = np.flatnonzero(np.diff(text)) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.astype(np.int32).tobytes() for part in np.split(feature, cut)], pa.binary()),
                     pa.array([part.astype(np.float32).tobytes() for part in np.split(value, cut)], pa.binary()),
                     pa.array(quality[start:end], pa.int32())], ["feature", "value", "quality"])

    made = (docs.select("doc_id", "text", "n_chars").join(known, "doc_id")
            .mapInArrow(extract, "feature binary, value binary, quality int"))
    return sorted(((np.frombuffer(f, np.int32), np.frombuffer(v, np.float32), q) for f, v, q in made.collect()),
                  key=lambda row: (row[0].tobytes(), row[1].tobytes(), row[2]))


def with_scores(docs: DataFrame, labels: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of every document and its ``score`` from 0 to 1; higher is better.

    Null and empty texts are scored by their length alone. Repeated rows are scored each,
    and without any usable label all scores are 0.5. ``lang``, ``source``, ``doc_id`` and
    further columns are never used for a score.
    """
    model = fit(training_rows(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lengths = _inputs(batch)
            raw = [pair_scores(model, *features(texts[start:end], lengths[start:end]))[0]
                   for start, end in blocks(texts)]
            scores = 1 / (1 + np.exp(-np.concatenate(raw, dtype=np.float64))) if raw else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(scores)], [*kept, "score"])

    needed = docs.select(*dict.fromkeys([*kept, "text", "n_chars"]))
    return needed.mapInArrow(score, docs.select(*kept).schema.add("score", "double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = tables.read(spark, folder, "documents")
    return with_scores(docs, tables.read(spark, folder, "labels"), ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
