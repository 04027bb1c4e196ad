"""Language identification of texts that may mix languages.

Each language has a model of three-byte sequences, counted over all labelled texts. A word's
likelihood in a language is the product of its sequences' probabilities. For each document,
expectation-maximisation estimates which share of the words each language wrote. Languages
are then taken away one at a time for as long as the likelihood, less a penalty for every
language in the set, does not fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import tables
from geotrends.llm.hashing import BYTE_VALUES, MULTIPLIER, Block, blocks
from geotrends.llm.quality import held_out

GRAMS = 1 << 15
ITERATIONS = 6
PENALTY = 3.0
UNKNOWN = "und"


def gram_numbers(data: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes around each position; capital letters A-Z count as small."""
    values = BYTE_VALUES[data]
    before, after = np.concatenate([values[-1:], values[:-1]]), np.concatenate([values[1:], values[:1]])
    return (((before * MULTIPLIER + values) * MULTIPLIER + after) >> np.uint64(64 - 15)).astype(np.int64)


def gram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all labelled documents that are not held out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = np.array(batch.column("lang").to_pylist(), dtype=object), batch.column("text").to_pylist()
            for lang in set(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                total = totals.setdefault(lang, np.zeros(GRAMS, dtype=np.int64))
                for start, end in blocks(own):
                    total += np.bincount(gram_numbers(Block(own[start:end]).data), minlength=GRAMS)
        for lang, total in totals.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram),
                                              pa.array(total[gram])], ["lang", "gram", "n"])

    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    return (known.select("lang", F.encode("text", "UTF-8").alias("text"))
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def shares(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language shares and log-likelihood, using only its ``allowed`` languages.

    ``likelihood`` has a row for each word, relative to the word's best language, and
    ``first`` says where each text's words start.
    """
    words = np.diff(np.append(first, len(likelihood)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ITERATIONS):
        joint = likelihood * np.repeat(share, words, axis=0)
        total = joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint / total, first) / words[:, None]
    total = (likelihood * np.repeat(share, words, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(total), first)


def mixtures(block: Block, model: np.ndarray) -> np.ndarray:
    """Language shares of each text of a block; zeros for a text without words."""
    out = np.zeros((len(block.counts), model.shape[1]))
    full = np.flatnonzero(block.counts)
    if not len(full):
        return out
    sums = np.add.reduceat(model[gram_numbers(block.data)], np.stack([block.starts, block.ends], axis=1).ravel())[::2]
    likelihood = np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -30)).astype(np.float64)
    first, each = block.first[full], np.arange(len(full))
    allowed = np.ones((len(full), model.shape[1]))
    share, fit = shares(likelihood, first, allowed)
    cost = PENALTY * np.log(block.counts[full] + 1)
    for _ in range(model.shape[1] - 1):
        fewer = allowed.copy()
        fewer[each, np.where(allowed > 0, share, 2).argmin(axis=1)] = 0
        fewer = np.where(fewer.any(axis=1, keepdims=True), fewer, allowed)
        less, worse = shares(likelihood, first, fewer)
        better = worse + cost >= fit
        allowed[better], share[better], fit[better] = fewer[better], less[better], worse[better]
    out[full] = share
    return out


def with_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, languages) of every document.

    ``lang_pred`` is the language with the largest share and ``score`` that share;
    ``languages`` lists the selected languages, largest share first. A text that is null or
    has no letter is ``und`` with score 0, as is every text when no document is labelled.
    Repeated rows are judged each; further columns are ignored.
    """
    rows = gram_counts(docs).collect()
    names = sorted({row["lang"] for row in rows})
    counts = np.full((GRAMS, len(names)), 0.5)
    for row in rows:
        counts[row["gram"], names.index(row["lang"])] += row["n"]
    model = np.log(counts / counts.sum(axis=0)).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if letters else None for text, letters in
                     zip(batch.column("text").to_pylist(), batch.column("letters").to_pylist())]
            made = [mixtures(Block(texts[start:end]), model) for start, end in blocks(texts)] if names else []
            share = np.concatenate(made) if made else np.zeros((len(texts), 1))
            order = np.argsort(-share, axis=1, kind="stable")
            found = [[names[i] for i in best if row[i] > 0] for row, best in zip(share, order)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[0] if names else UNKNOWN for names in found], pa.string()),
                 pa.array(np.clip(share.max(axis=1), 0, 1)), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "lang_pred", "score", "languages"])

    kind = dict(docs.dtypes)["doc_id"]
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", F.encode("text", "UTF-8").alias("text"), letters.alias("letters"))
            .mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, languages array<string>")
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document."""
    return with_languages(tables.read(spark, folder, "documents"))
