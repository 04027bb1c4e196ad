"""Mixing sources so that each gives its share of the words.

The mix is a sequence of slots of equal length, but for the last one of each source. A low-discrepancy sequence (multiples of the
golden ratio) says which source fills a slot, so every stretch of the mix holds the sources
in nearly the wanted proportions. The documents of a source lie end to end in shuffled order,
repeated when more words are wanted than it has, and the n-th slot of a source takes the n-th
block of that row of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrends.llm import tables
from geotrends.llm.totals import with_totals_before

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 64
CELLS = 1024
SLOT_CHUNK = 1 << 16
GOLDEN = (5 ** 0.5 - 1) / 2
# Sources are looked up by the part of the unit interval that a point falls into.
PARTS = 1024


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   passes: int = MOST_PASSES) -> DataFrame:
    """Words wanted of each source, from rows (source, source_size) with one row per source.

    Sources in code point order, null last, take the weights in turn. Together they give
    ``share`` of all words, but none more than ``passes`` times its own; what a capped
    source cannot give is shared among the rest by weight. Adds ``source_no``, ``target``
    and the source's part ``low`` to ``high`` of the unit interval.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    filled = Window.orderBy("full_at", "source_no")
    before, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    return (sizes.select("source", "source_size", turn.alias("source_no"), weight.alias("weight"),
                         (F.sum("source_size").over(everything) * share).alias("total"),
                         (F.col("source_size") * passes).alias("most"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .withColumn("high", F.sum("target").over(upto) / F.sum("target").over(everything))
            .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
            .select("source", "source_no", "source_size", "target", "low", "high"))


def slot_sources(spark: SparkSession, slots: int, targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The source of every slot and the slot's rank among those of its source.

    The sequence gives each source about as many slots as its target takes. Surplus ones stay
    empty, and what a source lacks, such as the only slot of a very small one, follows at the end.
    """
    slot = F.col("slot")
    # The product is split so that a large slot number keeps the digits after the point.
    far = (F.floor(slot / SLOT_CHUNK) * (SLOT_CHUNK * GOLDEN % 1)) % 1
    point = (far + (slot % SLOT_CHUNK) * GOLDEN) % 1
    wanted = targets.filter("target > 0").select("source_no", "low", "high", F.ceil(F.round("target") / block).alias("wanted"))
    parts = wanted.withColumn("part", F.explode(F.sequence(F.floor(F.col("low") * PARTS), F.floor(F.col("high") * PARTS))))
    chosen = (spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
              .withColumn("part", F.floor(F.col("point") * PARTS))
              .join(parts, "part").filter("point >= low and point < high").select("slot", "source_no", "wanted"))
    ranked = tables.stored(with_totals_before(chosen, "source_no", F.floor(slot / SLOT_CHUNK), ["slot"], {"block": F.lit(1)})
                           .filter("block < wanted").select("slot", "source_no", "block"), "mix-slots")
    given = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    sources = targets.count()
    late = (wanted.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).filter("given < wanted")
            .withColumn("block", F.explode(F.sequence("given", F.col("wanted") - 1)))
            .withColumn("slot", slots + (F.col("block") - F.col("given")) * sources + F.col("source_no")))
    return ranked.unionByName(late.select("slot", "source_no", "block"))


def mix_schedule(placed: DataFrame, slots: DataFrame, block: int = BLOCK_WORDS, passes: int = MOST_PASSES) -> DataFrame:
    """What fills each slot: rows (slot, source_no, place, doc_id, first_word, words).

    ``placed`` has the documents with their ``place`` and first word position ``start`` in
    the shuffled row of their source. A source's last block ends at its target.
    """
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    first = F.greatest("begin", F.col("block") * block)
    return (placed.filter("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
            .withColumn("begin", begin)
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block),
                                                      F.floor((F.col("begin") + F.col("size") - 1) / block))))
            .join(slots, ["source_no", "block"])
            .select("slot", "source_no", "place", "doc_id", (first - F.col("begin")).alias("first_word"),
                    (F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block, F.round("target").cast("long"))
                     - first).alias("words")).filter("words > 0"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes.

    Texts that are null or without words have size 0 and give nothing. Repeated rows are
    documents of their own. Columns other than ``doc_id``, ``text`` and ``source`` are
    ignored.
    """
    spark = docs.sparkSession
    sized = tables.stored(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    targets = tables.stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    wanted = targets.agg(F.sum("target")).first()[0] or 0
    slots = slot_sources(spark, -int(-wanted // BLOCK_WORDS), targets)
    known = (sized.withColumnRenamed("source", "_source")
             .join(targets.select("source", "source_no", "source_size", "target"),
                   F.col("_source").eqNullSafe(F.col("source"))).drop("_source"))
    placed = tables.stored(with_totals_before(
        known, "source_no", F.pmod(F.xxhash64("doc_id", "size"), F.lit(CELLS)), ["doc_id", "size"],
        {"start": F.col("size"), "place": F.lit(1)}), "mix-places")
    taken = mix_schedule(placed, slots).groupBy("source_no", "place").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["source_no", "place"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_documents(tables.read(spark, folder, "documents"))
