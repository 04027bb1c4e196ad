"""Training texts whose middle is asked for last, so that a model learns to fill gaps.

A text is cut at two random word ends into prefix, middle and suffix, and the parts are put
in another order behind markers. The bytes of many texts are classed into spaces after a
word, other spaces, first bytes of other characters and the rest. A wavelet matrix over the
classes counts any of them up to a position: word ends place the cuts by bisection, and the
three kinds of first bytes together give positions in characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import tables
from geotrends.llm.hashing import IS_SPACE, blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED = 42
# Of 100 texts, how many are cut, and of 100 cut ones how many begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80

# Classes of bytes: the rest of a character, its first byte, a space that ends a word, another space.
REST, FIRST, WORD_END, SPACE = range(4)


class WaveletMatrix:
    """How often each symbol occurs before any position, in two bits of memory for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1
            words = np.zeros(len(ones) // 64 + 1, dtype=np.uint64)
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((level, words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before each position of ``at``."""
        at = np.append(at, 0)
        for level, words, before, zeros in self.levels:
            inside = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[at >> 6] + np.bitwise_count(inside)
            at = zeros + ones if symbol >> level & 1 else at - ones
        return at[:-1] - at[-1]


class Texts:
    """Several texts, each as a sequence of words with the spaces before them.

    Spaces at the end of a text are a word of their own.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.data, dtype=np.uint8)
        space = IS_SPACE[data]
        after_word = space & ~np.concatenate([[True], space[:-1]])
        classes = np.where(data & 0xC0 == 0x80, REST, FIRST).astype(np.uint8)
        classes[space] = SPACE
        classes[after_word] = WORD_END
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.start = np.cumsum(lengths + 1) - lengths - 1
        self.end = self.start + lengths
        self.matrix = WaveletMatrix(classes, 2)
        self.ended = self.matrix.rank(WORD_END, self.start)
        ends_in_space = (lengths > 0) & space[np.maximum(self.end - 1, 0)]
        self.words = self.words_before(self.end) + ends_in_space

    def words_before(self, at: np.ndarray) -> np.ndarray:
        """Words of each text that end at or before its position ``at``."""
        return self.matrix.rank(WORD_END, at + 1) - self.ended

    def cut(self, words: np.ndarray) -> np.ndarray:
        """The position after the first ``words`` words of each text."""
        low, high = self.start, self.end
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.words_before(middle) >= words
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return high

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Characters between two positions of each text."""
        return sum(self.matrix.rank(kind, end) - self.matrix.rank(kind, start) for kind in (FIRST, WORD_END, SPACE))


def arranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its parts in the order of ``form``."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    prefix, middle, suffix = PREFIX.encode() + prefix, MIDDLE.encode() + middle, SUFFIX.encode() + suffix
    return {PREFIX_FIRST: prefix + suffix + middle, SUFFIX_FIRST: suffix + prefix + middle}[form]


def draws(doc_id: str, seed: int = SEED) -> Column:
    """Four random integers below 2^32 that follow from the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    ``n`` is the text's number of words and ``output`` the training text. A text stays as it is
    (``plain``, without lengths) when it is empty or holds a marker, or when its draw says so. A
    null text is empty. Repeated rows give equal rows, and a null id draws like an empty one.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("text").cast(pa.binary()).to_pylist()
            drawn = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            may_cut = batch.column("may_cut").to_numpy(zero_copy_only=False)
            for start, end in blocks(every):
                texts, draw = every[start:end], drawn[start:end]
                found = Texts(texts)
                cut = may_cut[start:end] & (draw[:, 2] % 100 < cut_percent)
                form = np.where(cut, np.where(draw[:, 3] % 100 < suffix_first_percent, SUFFIX_FIRST, PREFIX_FIRST), PLAIN)
                places = np.sort(draw[:, :2] % (found.words[:, None] + 1), axis=1)
                first, second = found.cut(places[:, 0]), found.cut(places[:, 1])
                output = [arranged(text, a, b, kind) if kind != PLAIN else text
                          for text, a, b, kind in zip(texts, first - found.start, second - found.start, form)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(found.words), pa.array(form.tolist(), pa.string()),
                     pa.array(found.characters(found.start, first), mask=~cut),
                     pa.array(found.characters(first, second), mask=~cut), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", text.alias("text"), draws("doc_id", seed).alias("draws"),
                       ((text != "") & ~marked).alias("may_cut")).mapInArrow(
        transform, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``output`` was made from."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substr(output, F.lit(len(first) + 1))
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.length(one) + len(second) + 1)
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substr(rest, F.length(two) + len(MIDDLE) + 1)

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    suffix_first = parts(SUFFIX, PREFIX)
    return (F.when(F.col(form) == PREFIX_FIRST, F.concat(prefix, middle, suffix))
            .when(F.col(form) == SUFFIX_FIRST, F.concat(suffix_first[1], suffix_first[2], suffix_first[0]))
            .otherwise(F.col(output)))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's training text."""
    made = fill_in_middle(tables.read(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(), 256).alias("restored_sha256"))
