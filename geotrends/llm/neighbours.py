"""Nearest neighbours along a space-filling curve.

Vectors are projected to a few dimensions and sorted along a Hilbert curve, which keeps most
close points close. The curve is cut into blocks by range. A query is first compared with its own
block and the two beside it. The worst of the neighbours found there is a bound: other blocks are
compared only if their centre and radius leave room for a nearer vector. So no neighbour is
missed, whatever the size of the table. How many blocks that takes depends on the vectors: few if
they lie in groups or near a surface, nearly all if they have no structure.

Equal vectors are searched once, however many rows hold them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrends.llm import tables
from geotrends.llm.totals import with_totals_before

NEIGHBOURS = 20
# A curve is cut into about 64 blocks, within these limits.
BLOCK_ROWS, LARGEST_BLOCK_ROWS = 4096, 32768
# Scores held at once.
SCORES = 1 << 22
DIMENSIONS, BITS = 6, 8
RANGE_BITS = 12
# Projections are scaled by the spread of at most this many vectors.
SAMPLE_ROWS = 5000


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates below ``2 ** bits``."""
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(upper, below, swap)
            axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def usable(vector: str) -> Column:
    return (F.col(vector).isNotNull() & F.exists(vector, lambda x: x != 0)
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def distinct_vectors(rows: DataFrame, members: int) -> DataFrame:
    """(class_id, vector, members): each different vector once, with its smallest row ids."""
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (rows.withColumn("place", smallest).filter(F.col("place") <= members).groupBy("vector")
            .agg(F.min("vec_id").alias("class_id"), F.sort_array(F.collect_list("vec_id")).alias("members")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows in double precision."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def ordered(vectors: DataFrame) -> DataFrame:
    """(class_id, rank): each vector's place along the curve, from 0."""
    sample = np.array([row[0] for row in vectors.orderBy(F.xxhash64("class_id")).limit(SAMPLE_ROWS)
                       .select("vector").collect()], dtype=np.float64)
    centre, width = sample.mean(axis=0), min(DIMENSIONS, sample.shape[1])
    axes = np.linalg.qr(np.random.default_rng(11).normal(size=(sample.shape[1], width)))[0]
    axes = axes / (3 * ((sample - centre) @ axes).std(axis=0) + 1e-12)

    def place(batches):
        for batch in batches:
            inside = (np.clip((matrix(batch.column("vector")) - centre) @ axes, -1, 1) + 1) / 2
            cells = np.minimum(inside * (1 << BITS), (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(hilbert_keys(cells)), batch.column("class_id")], ["key", "class_id"])

    keyed = vectors.select("class_id", "vector").mapInArrow(place, f"key long, class_id {dict(vectors.dtypes)['class_id']}")
    part = F.shiftright("key", width * BITS - min(RANGE_BITS, width * BITS))
    ranked = with_totals_before(keyed.withColumn("curve", F.lit(0)), "curve", part, ["key", "class_id"], {"rank": F.lit(1)})
    return ranked.select("class_id", "rank")


def best_in_blocks(placed: DataFrame, asking: DataFrame, parts: int, most: int) -> DataFrame:
    """(query, class_id, score): for each asking vector the best of each block it is compared with.

    ``asking`` has a row for each query and block. The queries of a block are dealt to ``parts`` tasks.
    """
    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, vectors = table["class_id"].to_numpy(), matrix(table["vector"])
        found, queries = ids[~asks], ids[asks]
        asking, others = vectors[asks], vectors[~asks].T
        count = min(most, len(found))
        best, scores = np.zeros((len(queries), count), int), np.zeros((len(queries), count))
        step = max(1, SCORES // max(1, len(found)))
        for first in range(0, len(queries) if count else 0, step):
            some = slice(first, first + step)
            products = asking[some] @ others
            best[some] = np.argpartition(-products, count - 1, axis=1)[:, :count]
            scores[some] = np.take_along_axis(products, best[some], axis=1)
        return pa.table({"query": np.repeat(queries, count), "class_id": found[best.ravel()], "score": scores.ravel()})

    columns = ["block", "part", "class_id", "vector", "asks"]
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    own_part = F.pmod(F.xxhash64("class_id"), F.lit(parts)).cast("int")
    rows = placed.withColumns({"asks": F.lit(False), "part": every_part}).select(columns).unionByName(
        asking.withColumns({"asks": F.lit(True), "part": own_part}).select(columns))
    kind = dict(placed.dtypes)["class_id"]
    return rows.groupBy("block", "part").applyInArrow(compare, f"query {kind}, class_id {kind}, score double")


def best_first(best: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "class_id")
    return best.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def block_bounds(placed: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers, centres and radii of the blocks: one row for thousands of vectors."""
    def bound(table: pa.Table) -> pa.Table:
        vectors = matrix(table["vector"])
        centre = vectors.mean(axis=0)
        radius = np.sqrt(((vectors - centre) ** 2).sum(axis=1).max())
        return pa.table({"block": table["block"][:1], "centre": pa.array([centre.tolist()]), "radius": [radius]})

    found = placed.select("block", "vector").groupBy("block").applyInArrow(
        bound, "block long, centre array<double>, radius double").collect()
    return tuple(np.array([row[i] for row in found]) for i in range(3))


def further_blocks(queries: DataFrame, bounds: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """(class_id, vector, block): the blocks not yet seen that may hold a better vector than ``worst``.

    No inner product with a vector of a block exceeds that with its centre by more than the query's
    length times the radius.
    """
    blocks, centres, radii = bounds
    lengths = np.sqrt((centres ** 2).sum(axis=1)) + radii

    def choose(batches):
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            size = np.sqrt((vectors ** 2).sum(axis=1))[:, None]
            # A little more, for rounding.
            most = vectors @ centres.T + size * (radii + 1e-9 * lengths)
            worst = batch.column("worst").to_numpy(zero_copy_only=False)[:, None]
            own = batch.column("block").to_numpy(zero_copy_only=False)[:, None]
            query, block = np.nonzero(~(most < worst) & (np.abs(blocks - own) > 1))
            for first in range(0, len(query), BLOCK_ROWS):
                some = slice(first, first + BLOCK_ROWS)
                chosen = batch.select(["class_id", "vector"]).take(pa.array(query[some]))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(blocks[block[some]])], ["class_id", "vector", "block"])

    kinds = dict(queries.dtypes)
    return queries.select("class_id", "vector", "block", "worst").mapInArrow(
        choose, f"class_id {kinds['class_id']}, vector {kinds['vector']}, block long")


def candidates(vectors: DataFrame, most: int) -> DataFrame:
    """(query, class_id, score): vectors among which are the nearest ``most`` of each asking one."""
    total, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    rows = min(max(BLOCK_ROWS, total // 64), LARGEST_BLOCK_ROWS)
    parts = math.ceil(asking / LARGEST_BLOCK_ROWS) or 1
    placed = tables.stored(ordered(vectors).withColumn("block", F.floor(F.col("rank") / rows)).drop("rank")
                           .join(vectors.select("class_id", "vector", "asks"), "class_id"), "vector-blocks")
    queries = placed.filter("asks")
    beside = queries.withColumn("block", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)))
    close = tables.stored(best_first(best_in_blocks(placed, beside, parts, most), most), "vectors-beside")
    worst = close.filter(F.col("place") == most).select(F.col("query").alias("class_id"), F.col("score").alias("worst"))
    bounded = queries.join(worst, "class_id", "left").fillna(float("-inf"), ["worst"])
    further = best_in_blocks(placed, further_blocks(bounded, block_bounds(placed)), parts, most)
    return close.drop("place").unionByName(further)


def nearest(rows: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for each query row, by inner product.

    ``rows`` has ``vec_id`` and ``embedding``; further columns are ignored. Null, zero and
    non-finite vectors take no part, nor do those without an id or of another length than
    most. A row is no neighbour of its own id. Ties go to the smaller id, and repeated ids
    count once. Without vectors the result is empty.
    """
    clean = rows.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks")).filter(
        F.col("vec_id").isNotNull() & usable("vector"))
    length = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    clean = clean.filter(F.size("vector") == (length["n"] if length else 0)).dropDuplicates(["vec_id"])
    clean = tables.stored(clean, "vectors")
    classes = distinct_vectors(clean, neighbours + 1)
    asking = clean.filter("asks").select("vector").distinct().withColumn("asks", F.lit(True))
    classes = tables.stored(classes.join(asking, "vector", "left").fillna(False, ["asks"]), "vector-classes")
    if length is None:
        return clean.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    answers = (best_first(candidates(classes, neighbours + 1), neighbours + 1)
               .join(classes.select("class_id", "members"), "class_id")
               .groupBy("query").agg(F.sort_array(F.flatten(F.collect_list(F.transform(
                   "members", lambda m: F.struct((-F.col("score")).alias("far"), m.alias("vec_id")))))).alias("found"))
               .select("query", F.slice("found", 1, neighbours + 1).alias("found")))
    vectors = classes.filter("asks").select(F.col("class_id").alias("query"), "vector")
    asked = clean.filter("asks").select(F.col("vec_id").alias("query_id"), "vector")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, neighbours)
    return (asked.join(vectors.join(answers, "query"), "vector")
            .select("query_id", F.posexplode(others).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest rows of every twentieth embedding."""
    return nearest(tables.read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
