"""Hot spots: places and times where several people post close together.

Density clustering in space and time. Positions are points of a sphere in kilometres, so there
are no special cases at poles or the date line. Space and time are cut into cells so small
that all points of one cell are neighbours. A cell with enough authors is therefore dense as a
whole, and all dense points of a cell belong together. Only points and cells near each other
remain to be compared, and they are compared with blocks of points: a block wholly in reach or
wholly out of it is settled at once, and others are cut finer only while they are crowded. So
no crowd is ever compared point by point with another.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrends.operators.grouping import least_connected

EARTH_KM = 6371.0
REACH_KM, REACH_HOURS = 25.0, 3
AUTHORS = 3

# Straight through the sphere, two points in reach are at most this far apart.
CHORD_KM = 2 * EARTH_KM * math.sin(REACH_KM / (2 * EARTH_KM))
REACH_MICROS = REACH_HOURS * 3_600_000_000
# The diagonal of a cell is just within reach.
CELL_KM = CHORD_KM / math.sqrt(3) * (1 - 1e-9)
# Cells within reach differ by at most 2 in each direction of space and 1 in time. They meet in
# wide cells of 7 x 7 x 7 cells and 4 time slots.
WIDE = {"x": (2, 7), "y": (2, 7), "z": (2, 7), "t": (1, 4)}

# Blocks of up to this many points are compared point by point; larger ones are cut in 4 in each
# direction, down to about 20 cm and 0.2 seconds.
FEW = 32
DEPTH = 8

Store = Callable[[DataFrame], DataFrame]


def block(at: Column, level: int) -> Column:
    """The block that holds a position; blocks of level 0 are the cells."""
    sizes = {"x": CELL_KM, "y": CELL_KM, "z": CELL_KM, "t": float(REACH_MICROS)}
    return F.struct(*[F.floor(at[axis] / F.lit(size / 4 ** level)).alias(axis) for axis, size in sizes.items()])


def placed(posts: DataFrame) -> DataFrame:
    """Distinct posts (id, user_id, created_at, lon, lat) with their position ``at`` and ``cell``."""
    lon, lat = F.radians("lon"), F.radians("lat")
    at = F.struct((EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
                  (EARTH_KM * F.sin(lat)).alias("z"), F.unix_micros("created_at").alias("t"))
    return (posts.select("id", "user_id", "created_at", "lon", "lat").distinct()
            .withColumn("at", at).withColumn("cell", block(F.col("at"), 0)))


def in_reach(at: Column, low: Column, high: Column, wholly: bool = False) -> Column:
    """Whether the box between two corners may hold a neighbour of ``at``, or holds only neighbours."""
    def apart(axis: str) -> Column:
        below, above = at[axis] - low[axis], high[axis] - at[axis]
        return F.greatest(below, above) if wholly else F.greatest(-below, -above, F.lit(0))
    return (sum(apart(axis) * apart(axis) for axis in "xyz") <= CHORD_KM ** 2) & (apart("t") <= REACH_MICROS)


def blocks(points: DataFrame, level: int) -> DataFrame:
    """(inside, block, low, high, points, labels): blocks with corners, size and their least labels.

    As many labels are kept as make a point dense. ``inside`` is the block one level up.
    """
    keys = [block(F.col("at"), max(level - 1, 0)).alias("inside"), block(F.col("at"), level).alias("block")]
    corner = lambda pick: F.struct(*[pick(f"at.{axis}").alias(axis) for axis in "xyzt"])
    by_label = points.groupBy(*keys, "label").agg(corner(F.min).alias("low"), corner(F.max).alias("high"), F.count("*").alias("points"))
    least = (by_label.select("block", "label")
             .withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("label")))
             .where(F.col("place") <= AUTHORS).groupBy("block").agg(F.collect_list("label").alias("labels")))
    boxes = by_label.groupBy("inside", "block").agg(
        *[F.struct(*[pick(f"{name}.{axis}").alias(axis) for axis in "xyzt"]).alias(name) for name, pick in (("low", F.min), ("high", F.max))],
        F.sum("points").alias("points"))
    return boxes.join(least, "block")


def near_cells(cells: DataFrame) -> DataFrame:
    """(cell, other): pairs of cells, equal ones too, that could hold neighbours."""
    wide = lambda shift: [F.floor((F.col(f"cell.{axis}") + shift * reach) / size) for axis, (reach, size) in WIDE.items()]
    names = [f"wide_{axis}" for axis in WIDE]
    around = cells.select("cell", *[F.sequence(first, last).alias(name) for name, first, last in zip(names, wide(-1), wide(1))])
    for name in names:
        around = around.withColumn(name, F.explode(name))
    home = cells.select(F.col("cell").alias("other"), *[at.alias(name) for name, at in zip(names, wide(0))])
    close = reduce(Column.__and__, [F.abs(F.col(f"cell.{axis}") - F.col(f"other.{axis}")) <= reach for axis, (reach, _) in WIDE.items()])
    return around.join(home, names).where(close).select("cell", "other")


def labels_in_reach(seekers: DataFrame, near: DataFrame, points: DataFrame, store: Store, enough: int | None = None,
                    few: int = FEW) -> DataFrame:
    """(seeker, label): the labels of the points that neighbour a seeker's positions.

    ``seekers`` has seeker, a position ``at`` and its ``cell``, ``near`` the cells to look in from each
    cell, and ``points`` has ``at`` and ``label``. With ``enough``, a seeker may get only some of its labels, but at least
    that many if it has them.
    """
    found, open_ = [], seekers
    for level in range(DEPTH + 1):
        at, low, high = F.col("at"), F.col("low"), F.col("high")
        inner = blocks(points, level)
        if level == 0:
            # Corners come to the pairs of cells, so that a seeker meets only what is in its reach.
            inner = near.join(inner.withColumnRenamed("inside", "other"), "other").withColumnRenamed("cell", "inside")
            open_ = open_.withColumnRenamed("cell", "inside")
        tried = store(open_.join(inner, "inside").where(in_reach(at, low, high))
                      .select("seeker", "at", "block", "points", "labels", in_reach(at, low, high, wholly=True).alias("wholly")))
        sure, unsure = tried.where("wholly").select("seeker", F.explode("labels").alias("label")), tried.where("not wholly")
        single = points.select(F.col("at").alias("point"), "label", block(F.col("at"), level).alias("block"))
        small = F.lit(level == DEPTH) | (F.col("points") <= few)
        found += [sure, unsure.where(small).join(single, "block")
                  .where(in_reach(at, F.col("point"), F.col("point"))).select("seeker", "label")]
        crowded = unsure.where(~small)
        if crowded.isEmpty():
            break
        known = sure.groupBy("seeker").agg(F.collect_set("label").alias("known"))
        answered = F.size(F.array_except("labels", "known")) == 0
        if enough:
            answered |= F.size("known") >= enough
        open_ = (crowded.join(known, "seeker", "left").where(F.col("known").isNull() | ~answered)
                 .select("seeker", "at", F.col("block").alias("inside")))
    return store(reduce(DataFrame.unionByName, found).distinct())


def with_density(points: DataFrame, near: DataFrame, store: Store, few: int = FEW) -> DataFrame:
    """Points with ``dense``: whether they and their neighbours have enough authors."""
    by_author = points.withColumn("label", F.col("user_id"))
    full = (points.select("cell", "user_id").distinct().groupBy("cell").count()
            .select("cell", (F.col("count") >= AUTHORS).alias("full")))
    marked = store(points.join(full, "cell"))
    seekers = marked.where("not full").select(F.col("at").alias("seeker"), "at", "cell").distinct()
    dense = (labels_in_reach(seekers, near, by_author, store, AUTHORS, few).groupBy("seeker").count()
             .where(F.col("count") >= AUTHORS).select(F.col("seeker").alias("at"), F.lit(True).alias("reached")))
    return store(marked.join(dense, "at", "left").withColumn("dense", F.col("full") | F.col("reached").isNotNull()).drop("full", "reached"))


def linked_cells(dense: DataFrame, near: DataFrame, store: Store, few: int = FEW) -> DataFrame:
    """(node, component): cells whose dense points are linked, each with the least one of its hot spot.

    One point of each cell already links most cells of a crowd. Only pairs of cells that are still
    apart after that are compared with all their points.
    """
    one = dense.groupBy("cell").agg(F.min("at").alias("at"))
    pairs = store(near.where("cell < other").join(one, "cell")
                  .join(one.select(F.col("cell").alias("other"), F.col("at").alias("point")), "other"))
    plain = pairs.where(in_reach(F.col("at"), F.col("point"), F.col("point"))).select(F.col("cell").alias("a"), F.col("other").alias("b"))
    groups = least_connected(plain, store)
    apart = store(pairs.select("cell", "other")
                  .join(groups.toDF("cell", "group"), "cell", "left").join(groups.toDF("other", "other_group"), "other", "left")
                  .where(F.coalesce("group", "cell") != F.coalesce("other_group", "other")).select("cell", "other"))
    seekers = dense.join(apart.select("cell").distinct(), "cell").select(F.col("cell").alias("seeker"), "at", "cell").distinct()
    links = labels_in_reach(seekers, apart, dense.withColumn("label", F.col("cell")), store, few=few).toDF("a", "b")
    return least_connected(links.unionByName(groups.toDF("a", "b")), store)


def hot_spots(posts: DataFrame, store: Store, few: int = FEW) -> DataFrame:
    """(started_at, ended_at, lon, lat, statuses, authors) of every hot spot.

    ``posts`` has id, user_id, created_at, lon and lat; repeated rows count once. Posts are
    neighbours within 25 km and 3 hours. A post is dense when it and its neighbours have at
    least 3 authors, and neighbouring dense posts belong to one hot spot. Times and the mean
    position are those of the dense posts; the counts include their neighbours.
    """
    points = store(placed(posts))
    near = store(near_cells(points.select("cell").distinct()))
    points = with_density(points, near, store, few)
    dense = points.where("dense")
    targets = dense.withColumn("label", F.col("cell"))
    groups = linked_cells(dense, near, store, few).withColumnRenamed("node", "cell")
    beside = points.where("not dense").select(F.col("at").alias("seeker"), "at", "cell").distinct()
    touched = labels_in_reach(beside, near, targets, store, few=few).toDF("at", "cell")
    spot = F.coalesce("component", "cell").alias("spot")
    edge = points.join(touched.join(groups, "cell", "left").select("at", spot).distinct(), "at")
    members = dense.join(groups, "cell", "left").withColumn("spot", spot)
    fields = ["spot", "dense", "id", "user_id", "created_at", "lon", "lat"]
    inner = lambda name: F.when(F.col("dense"), F.col(name))
    return (members.select(*fields).unionByName(edge.select(*fields)).groupBy("spot")
            .agg(F.min(inner("created_at")).alias("started_at"), F.max(inner("created_at")).alias("ended_at"),
                 F.avg(inner("lon")).alias("lon"), F.avg(inner("lat")).alias("lat"),
                 F.count_distinct("id").alias("statuses"), F.count_distinct("user_id").alias("authors")).drop("spot"))
