"""Groups of documents whose sets of five-word shingles are similar.

Two sets are linked when their Jaccard similarity is at least 0.8. The links are found
exactly, without comparing all pairs:

1. Equal sets are searched once.
2. A set that is linked to another shares many of its shingles with smallest hash with it.
   Sets with too few such shared shingles are put aside.
3. The others enter inverted lists, under the few rarest of their shingles of which every
   linked set shares one. Sets are first compared with a few pivots of each list.
4. A list whose sets are connected by these answers is finished. In the rest, what is known of
   a pivot tells much about the sets that are close to it, as one minus the Jaccard similarity
   is a metric: two sets whose distances to the pivot differ by more than 0.2 are not
   linked. Lists are further cut into blocks by set size, and a pair is skipped when too few
   shingles are left after its positions. Only what remains is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import tables
from geotrends.llm.components import least_connected
from geotrends.llm.hashing import Block, blocks, mix, shingle_hashes

WORDS = 5
# A link needs 100 * shared >= SIMILARITY * all.
SIMILARITY = 80
# Pivots of each list by round. The first round has all sets to compare, later ones few.
PIVOTS = ((0,), (1, 2))


def needed(count):
    """Shingles that a set of ``count`` shares with every linked set, at least."""
    return (count * SIMILARITY + 99) // 100


def spare(count):
    """Shared shingles that the compared zone of a set of ``count`` is longer for."""
    return np.maximum(1, count // 10)


def distinct_shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in order, and the bounds of its part."""
    hashes, bounds = shingle_hashes(Block(texts), WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], np.concatenate([[0], np.cumsum(np.bincount(text[keep], minlength=len(texts)))])


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set; equal sets have equal keys."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, whole: bool, kept: list[str] | None = None) -> DataFrame:
    """(doc_id, size, key, shingles) of every document, and its columns ``kept``.

    Unless ``whole``, only the zone with the smallest hashes is returned of each set.
    """
    kept = ["doc_id", *(kept or [])]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in blocks(texts):
                hashes, bounds = distinct_shingles(texts[start:end])
                size, keys = np.diff(bounds), set_keys(hashes, bounds)
                if not whole:
                    zone = np.where(size > 0, size - needed(size) + spare(size), 0)
                    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], size)
                    hashes, bounds = hashes[place < np.repeat(zone, size)], np.concatenate([[0], np.cumsum(np.minimum(zone, size))])
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(name).slice(start, end - start) for name in kept], pa.array(size), pa.array(keys),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
                    [*kept, "size", "key", "shingles"])

    columns = ", ".join(f"{name} {kind}" for name, kind in docs.select(*kept).dtypes)
    return docs.select(*kept, F.encode("text", "UTF-8").alias("text")).mapInArrow(
        build, f"{columns}, size long, key long, shingles array<long>")


def may_have_links(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(key, doc_id): one document for each different set with enough shared shingles in its zone."""
    # Zones are built from the text twice, which takes less than keeping them.
    zones = shingle_sets(docs, whole=False).select("key", F.explode_outer("shingles").alias("shingle"))
    shared = tables.stored(zones.groupBy("shingle").agg(F.min("key").alias("least"), F.max("key").alias("most"))
                           .filter("least <> most").select("shingle"), "shared-shingles")
    found = zones.join(shared, "shingle").groupBy("key").agg(F.count("*").alias("shared"))
    least = F.expr(f"greatest(1, least(size div 10, (size * {SIMILARITY} + 99) div 100 div 10))")
    return (sets.filter("size > 0").groupBy("key")
            .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.count("*").alias("copies"))
            .join(found, "key").filter(F.col("shared") >= least * F.col("copies")).select("key", "doc_id"))


def inverted_lists(members: DataFrame) -> DataFrame:
    """(shingle, key, size, place, common): each set under the rarest shingles that a linked set must share.

    ``common`` is the mean number of sets that hold the set's shingles.
    """
    shingles = members.select("key", "size", F.explode("shingles").alias("shingle"))
    shared = tables.stored(shingles.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1"),
                           "shingle-counts")
    need = f"((size * {SIMILARITY} + 99) div 100)"
    # Shingles of no other set come first in the order by rarity, and need no list.
    return (shingles.join(shared, "shingle").groupBy("key", "size")
            .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("listed"))
            .filter(f"size(listed) >= {need}")
            .select("key", "size", F.expr("size - size(listed)").alias("unique"),
                    F.expr("aggregate(listed, 0L, (sum, s) -> sum + s.sets) / size").alias("common"),
                    F.posexplode(F.expr(f"slice(listed, 1, cast(size(listed) - {need} + 1 as int))")).alias("at", "entry"))
            .select("entry.shingle", "key", "size", "common", (F.col("unique") + F.col("at")).alias("place")))


def sizes_allow(left: str, right: str) -> Column:
    return F.least(left, right) * 100 >= F.greatest(left, right) * SIMILARITY


def compared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b, distance): the exact Jaccard distance of each pair, and whether it is ``linked``."""
    left = members.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    right = members.select(F.col("key").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", F.size(F.array_intersect("left", "right")).alias("both"),
                    (F.size("left") + F.size("right")).alias("sizes"))
            .select("a", "b", (1 - F.col("both") / (F.col("sizes") - F.col("both"))).alias("distance"),
                    (F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * SIMILARITY).alias("linked")))


def open_entries(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of lists whose sets are not all connected yet, with each set's component."""
    entries = (lists.join(groups.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    still = (entries.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .filter("least <> most").select("shingle"))
    return entries.join(still, "shingle")


def pivot_order(number: int) -> Column:
    chosen = F.pmod(F.xxhash64("key", F.lit(number)), F.lit(number + 1)) == 0
    return F.struct(chosen.alias("chosen"), "common", "key")


def pivot_pairs(entries: DataFrame, number: int) -> DataFrame:
    """Pairs (a, b) of each list's sets with its pivot ``number``, unless they are connected.

    Sets whose shingles are common are close to most others, like an original to its edited
    copies. Later pivots are such sets of a random part of the list. Lists that hold the
    same sets agree on their pivots, so their pairs are the same.
    """
    pivots = entries.groupBy("shingle").agg(F.max_by(F.struct("key", "size", "component"), pivot_order(number)).alias("pivot"))
    return (entries.join(pivots, "shingle")
            .filter((F.col("component") != F.col("pivot.component")) & sizes_allow("size", "pivot.size"))
            .select(F.col("key").alias("a"), F.col("pivot.key").alias("b")).distinct())


def links(members: DataFrame) -> DataFrame:
    """(a, b): enough links between sets to connect all sets that are connected."""
    lists = tables.stored(inverted_lists(members), "shingle-lists")
    entries, found = lists.withColumn("component", F.col("key")), []
    first = answers = None
    for numbers in PIVOTS:
        pairs = reduce(DataFrame.unionByName, [pivot_pairs(entries, number) for number in numbers]).distinct()
        answers = tables.stored(compared(pairs, members), "pivot-answers")
        first = first or answers
        found.append(answers.filter("linked").select("a", "b"))
        groups = least_connected(reduce(DataFrame.unionByName, found))
        found = [groups.select(F.col("node").alias("a"), F.col("component").alias("b"))]
        entries = tables.stored(open_entries(lists, groups), "open-lists")
    return found[0].unionByName(tables.stored(remaining_links(entries, lists, first, members), "further-links"))


def remaining_links(entries: DataFrame, lists: DataFrame, answers: DataFrame, members: DataFrame) -> DataFrame:
    """Links between the components of open lists that pivots have not shown.

    ``answers`` has the distances to the first pivot of each list.
    """
    pivots = lists.groupBy("shingle").agg(F.max_by("key", pivot_order(PIVOTS[0][0])).alias("b"))
    entries = (entries.join(pivots, "shingle")
               .join(answers.select(F.col("a").alias("key"), "b", "distance"), ["key", "b"], "left")
               .withColumn("distance", F.when(F.col("key") == F.col("b"), 0.0).otherwise(F.col("distance")))
               .withColumn("block", F.floor(F.log("size") / np.log(100 / SIMILARITY))).drop("b"))
    left = entries.select("shingle", F.explode(F.array("block", F.col("block") + 1)).alias("block"),
                          *[F.col(name).alias(f"{name}_a") for name in ("key", "size", "place", "component", "distance")])
    rest = F.least(F.col("size") - F.col("place"), F.col("size_a") - F.col("place_a"))
    farther = F.coalesce(F.abs(F.col("distance") - F.col("distance_a")) > 1 - SIMILARITY / 100 + 1e-9, F.lit(False))
    pairs = (left.join(entries, ["shingle", "block"])
             .filter((F.col("size_a") < F.col("size")) | ((F.col("size_a") == F.col("size")) & (F.col("key_a") < F.col("key"))))
             .filter((F.col("component") != F.col("component_a")) & sizes_allow("size", "size_a") & ~farther)
             .filter(rest * (100 + SIMILARITY) >= (F.col("size") + F.col("size_a")) * SIMILARITY)
             .select(F.col("key_a").alias("a"), F.col("key").alias("b")).distinct())
    return compared(pairs, members).filter("linked").select("a", "b")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest id that links lead to. A text with fewer than five words
    is one shingle; null and wordless texts have none and are alone. Repeated rows are equal
    sets and share a component. A null id is never a component's name, and is null itself when
    nothing else is linked. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    sets = tables.stored(shingle_sets(docs, whole=False).select("doc_id", "size", "key"), "set-keys")
    chosen = tables.stored(may_have_links(sets, docs), "linkable-sets")
    texts = docs.select("doc_id", "text").join(chosen.withColumnRenamed("key", "expected"), "doc_id")
    # Where rows repeat an id with another text, only the chosen text counts.
    members = tables.stored(shingle_sets(texts, whole=True, kept=["expected"]).filter("key = expected")
                            .select("key", "size", "shingles"), "shingle-sets")
    groups = least_connected(links(members)).withColumnRenamed("node", "key")
    ids = sets.filter("size > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    named = tables.stored(ids.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")), "set-groups")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = named.join(names, "component").select("key", "component_id")
    return sets.select("doc_id", "size", F.when(F.col("size") > 0, F.col("key")).alias("key")).join(
        of_set, "key", "left").select("doc_id", F.col("size").alias("n_shingles"),
                                      F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(tables.read(spark, folder, "documents"))
