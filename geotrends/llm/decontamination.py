"""Finding benchmark items inside documents.

Items and documents are compared as words in lower case without punctuation. A window as long
as an item is fingerprinted with a 64-bit SimHash of its words. The fingerprint is cut into
one block more than the allowed number of differing bits, so two fingerprints within that
radius agree in at least one block and meet in a join on it. What meets is then compared
exactly, by the weighted Jaccard similarity of its five-word shingles. A document shorter than
an item is one window as a whole.

A window can only be as similar as wanted when most of its shingles occur in some item of its
length, so only such windows are fingerprinted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import tables

SHINGLE = 5
SIMILARITY = 0.8
# A changed word moves several bits of a short item's fingerprint. Of random texts just similar
# enough, fewer than one in 10,000 differ in more bits than this.
RADIUS = 23
BLOCK_EDGES = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
LANES = 0x0001000100010001


def word_hashes(text: str | Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def shingles(words: str) -> Column:
    """Hashes of all runs of five words of an array column; null for a shorter or null array."""
    count = F.size(words) - SHINGLE + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                                         lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))


def simhash(words: str) -> Column:
    """SimHash of the array column ``words``: each bit is the majority of that bit over the words.

    Four counters of 16 bits share one long while summing, which holds up to 32,767 words.
    """
    lanes = (f"transform(sequence(0, 15), s -> aggregate({words}, 0L, (total, word) -> "
             f"total + (shiftrightunsigned(word, s) & {LANES}L)))")
    bit = f"if(2 * (shiftrightunsigned(lanes[b % 16], 16 * (b div 16)) & 65535) > size({words}), shiftleft(1L, b), 0L)"
    return F.expr(f"aggregate(transform(array({lanes}), lanes -> aggregate(sequence(0, 63), 0L, (print, b) -> "
                  f"print | {bit})), 0L, (all, one) -> one)")


def blocks(print_column: str) -> Column:
    """The fingerprint's blocks as (number, bits); any two prints within the radius share one."""
    return F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned(print_column, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
        for i, (low, high) in enumerate(zip(BLOCK_EDGES, BLOCK_EDGES[1:]))])


def first_agreement(left: str, right: str) -> Column:
    """Number of the first block in which two fingerprints agree, so that a pair is compared once."""
    differing = F.col(left).bitwiseXOR(F.col(right))
    return F.coalesce(*[F.when(F.shiftrightunsigned(differing, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) == 0, i)
                        for i, (low, high) in enumerate(zip(BLOCK_EDGES, BLOCK_EDGES[1:]))])


def similarity(left: str, right: str) -> Column:
    """Weighted Jaccard similarity of two shingle arrays; a shingle weighs its occurrences."""
    # Where no shingle of one side repeats, each shared one counts once.
    shared = (f"if(size(array_distinct({right})) = size({right}), size(array_intersect({left}, {right})), "
              f"aggregate(array_distinct({right}), 0, (n, s) -> n + least("
              f"size(filter({left}, x -> x = s)), size(filter({right}, x -> x = s)))))")
    return F.expr(f"transform(array({shared}), n -> n / (size({left}) + size({right}) - n))[0]")


def windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Item-sized windows of the documents whose shingles mostly occur in items of that length.

    Returns (doc_id, length, start, words), where words are hashes and length is the item's. A
    document with fewer words has one window, which holds them all.
    """
    known = items.select("length", F.explode("shingles").alias("shingle")).distinct()
    # Explode_outer: the inner form would hash every text a second time to drop empty arrays.
    places = (docs.select("doc_id", word_hashes("text").alias("words"))
              .select("doc_id", F.posexplode_outer(shingles("words")).alias("at", "shingle"))
              .join(known, "shingle").groupBy("doc_id", "length")
              .agg(F.sort_array(F.collect_set("at")).alias("at")))
    # Positions i to i + least - 1 of the sorted list must fit into one window.
    least = F.expr(f"cast(ceil({SIMILARITY} * (length - {SHINGLE - 1})) as int)")
    starts = F.expr(
        f"array_distinct(flatten(transform(filter(sequence(1, size(at) - least + 1), i -> "
        f"at[i + least - 2] - at[i - 1] <= length - {SHINGLE}), i -> "
        f"sequence(greatest(0, at[i + least - 2] - length + {SHINGLE}), at[i - 1]))))")
    hits = tables.stored(places.withColumn("least", least).filter("size(at) >= least")
                         .select("doc_id", "length", starts.alias("starts")).filter("size(starts) > 0"),
                         "benchmark-windows")
    return (docs.select("doc_id", "text").join(hits, "doc_id")
            .withColumn("all", word_hashes("text"))
            .select("doc_id", "length", F.explode_outer(F.expr(
                "transform(filter(starts, s -> s = 0 or s + length <= size(all)), s -> "
                "struct(s as start, slice(all, s + 1, length) as words))")).alias("window"))
            .select("doc_id", "length", "window.*").filter("start is not null"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, start_word, similarity).

    One row per document and item, with the most similar window, the first one if several
    tie. Texts that are null, empty or shorter than five words match nothing, on either
    side. Repeated rows give no repeated matches. Columns other than the ids and ``text``
    are ignored.
    """
    items = (benchmark.select("item_id", word_hashes("text").alias("words"))
             .withColumns({"length": F.size("words"), "shingles": shingles("words")})
             .filter(f"length >= {SHINGLE}"))
    items = tables.stored(items.withColumn("print", simhash("words")), "benchmark-items")
    found = windows(docs, items).withColumn("print", simhash("words"))
    left = found.withColumn("key", F.explode(blocks("print"))).select(
        "doc_id", "length", "start", "key", "words", F.col("print").alias("window_print"))
    right = items.select("item_id", "length", "print", "shingles", F.explode(blocks("print")).alias("key"))
    return (left.join(right, ["length", "key"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("window_print"))) <= RADIUS)
            .filter(F.col("key.block") == first_agreement("print", "window_print"))
            .withColumn("window", shingles("words"))
            .withColumn("similarity", similarity("window", "shingles"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .filter(F.col("best.similarity") >= SIMILARITY)
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.similarity"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return benchmark_matches(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
