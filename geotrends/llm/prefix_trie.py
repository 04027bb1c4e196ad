"""The tree of all beginnings that conversations have in common.

Each node is a distinct sequence of first turns. Most conversations soon go their own way, and
from there on their nodes belong to them alone. A count-min sketch of prefix digests finds
those places without a shuffle: its estimates are never too low, so a prefix that it counts
once is in one conversation only. Those tails are written out where they are, and only prefixes
that may be shared are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.llm import tables

# Rows of the sketch, and its cells in a row: a few for each prefix, up to a size that every worker can hold
# (128 MB while counting). With more prefixes, more of them look shared and are grouped.
ROWS = 2
CELLS_A_PREFIX, LEAST_CELLS, MOST_CELLS = 4, 1 << 15, 1 << 26
# The sketch is merged in slices of this many bytes.
SLICE = 4096
# A prefix that takes at least one of so many parts of the grouped rows is looked up by broadcast; there are
# at most as many of them.
PARTS = 10_000


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text), with each conversation's turns in order.

    A null turn number comes first, and equal ones are ordered by role and text. Null roles and
    texts are empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def with_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, prefixes, chars): a digest of each beginning of a conversation, and its last text's length."""
    def digests(turns: list[dict] | None) -> Iterator[bytes]:
        before = b""
        for turn in turns or ():
            role, text = ((turn[name] or "").encode() for name in ("role", "text"))
            before = blake2b(b"".join([before, len(role).to_bytes(4), role, text]), digest_size=16).digest()
            yield before

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(digests(turns)) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(found, pa.list_(pa.binary())),
                                              batch.column("chars")], ["conv_id", "prefixes", "chars"])

    chars = F.transform("turns", lambda turn: F.length(F.coalesce(turn["text"], F.lit(""))).cast("long"))
    chars = F.coalesce(chars, F.array().cast("array<long>"))
    return conversations.select("conv_id", "turns", chars.alias("chars")).mapInArrow(
        digest, "conv_id long, prefixes array<binary>, chars array<long>")


def cells(prefixes: pa.Array, width: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch."""
    numbers = np.frombuffer(b"".join(prefixes.to_pylist()), dtype="<u8").reshape(-1, ROWS)
    return (numbers & np.uint64(width - 1)).astype(np.int64).T


def repeated_cells(digests: DataFrame, width: int) -> np.ndarray:
    """Bits that say which cells of the sketch counted two or more."""
    schema = "slice long, once binary, twice binary"

    def slices(found: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        bits = [pa.array([pair[i].tobytes() for pair in found.values()], pa.binary()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), *bits], ["slice", "once", "twice"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ROWS, width), dtype=np.uint8)
        for batch in batches:
            for row, found in zip(counts, cells(batch.column("prefixes").flatten(), width)):
                cell, times = np.unique(found, return_counts=True)
                row[cell] = np.minimum(row[cell] + np.minimum(times, 2), 2)
        once, twice = (np.packbits(counts >= least).reshape(-1, SLICE) for least in (1, 2))
        yield slices({int(i): (once[i], twice[i]) for i in np.flatnonzero(once.any(axis=1))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = {}
        for batch in batches:
            for number, *bits in zip(*[column.to_pylist() for column in batch.columns]):
                once, twice = (np.frombuffer(part, dtype=np.uint8) for part in bits)
                if number in merged:
                    before = merged[number]
                    once, twice = before[0] | once, before[1] | twice | (before[0] & once)
                merged[number] = once, twice
        yield slices(merged)

    repeated = np.zeros((ROWS * width // 8 // SLICE, SLICE), dtype=np.uint8)
    merged = digests.select("prefixes").mapInArrow(count, schema).repartition("slice").mapInArrow(merge, schema)
    for row in merged.select("slice", "twice").collect():
        repeated[row["slice"]] = np.frombuffer(row["twice"], dtype=np.uint8)
    return repeated.reshape(ROWS, -1)


def screened(digests: DataFrame) -> DataFrame:
    """(conv_id, length, prefixes, chars): of each conversation, only the prefixes that others may share.

    The first one is the empty beginning, which all share. ``length`` is the number of turns.
    """
    turns = digests.agg(F.sum(F.size("prefixes"))).first()[0] or 0
    width = min(MOST_CELLS, max(LEAST_CELLS, 1 << (CELLS_A_PREFIX * turns).bit_length()))
    repeated = repeated_cells(digests, width)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column("prefixes")
            ends = np.cumsum(prefixes.value_lengths().to_numpy(), dtype=np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            shared = np.all([row[cell >> 3] >> (7 - (cell & 7)) & 1 for row, cell in
                             zip(repeated, cells(prefixes.flatten(), width))], axis=0)
            # What begins with a prefix of one conversation belongs to that one too.
            alone = np.append(np.flatnonzero(~shared), len(shared))
            count = np.minimum(alone[np.searchsorted(alone, starts)], ends) - starts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(count)], [*batch.schema.names, "shared"])

    found = digests.select("conv_id", "prefixes", "chars").mapInArrow(
        screen, "conv_id long, prefixes array<binary>, chars array<long>, shared long")
    first = {"prefixes": F.array(F.lit(b"")), "chars": F.array(F.lit(0).cast("long"))}
    return found.select("conv_id", F.size("prefixes").alias("length"), *[
        F.concat(start, F.slice(name, F.lit(1), F.col("shared").cast("int"))).alias(name) for name, start in first.items()])


def ends_digests(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256) from rows (prefix, conv_id): one digest over all ids of a prefix in order.

    The ids pass by one at a time, so their number does not matter for memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, made = None, None
        for batch in batches:
            done = []
            for prefix, conv_id in zip(batch.column("prefix").to_pylist(), batch.column("conv_id").to_pylist()):
                if prefix == current:
                    made.update(f",{conv_id}".encode())
                    continue
                if made:
                    done.append((current, made.hexdigest()))
                current, made = prefix, sha256(str(conv_id).encode())
            yield rows(done)
        if made:
            yield rows([(current, made.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([prefix for prefix, _ in done], pa.binary()),
                                           pa.array([text for _, text in done], pa.string())], ["prefix", "ends_sha256"])

    return (ends.repartition("prefix").sortWithinPartitions("prefix", "conv_id")
            .mapInArrow(digest, "prefix binary, ends_sha256 string"))


def shared_nodes(beginnings: DataFrame) -> DataFrame:
    """(prefix, conv_id, depth, n_convs, value, leaves, tails) of every prefix that was grouped.

    ``leaves`` are ends of branches right at or below the node, ``tails`` the conversations
    that go on alone from it, and ``value`` is what sharing its last text saves.
    """
    last = F.size("prefixes") - 1
    rows = beginnings.select("conv_id", "length", last.alias("last"), F.posexplode(F.arrays_zip("prefixes", "chars")).alias("depth", "node"))
    return (rows.groupBy(F.col("node.prefixes").alias("prefix"))
            .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                 F.min("node.chars").alias("chars"),
                 F.count(F.when(F.col("depth") == F.col("length"), 1)).alias("ends"),
                 F.count(F.when((F.col("depth") == F.col("last")) & (F.col("length") > F.col("last")), 1)).alias("tails"))
            .select("prefix", "conv_id", "depth", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("value"),
                    (F.col("tails") + (F.col("ends") == F.col("n_convs")).cast("long")).alias("leaves"), "tails"))


def with_parents(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the conversation that names the node ``parent``. A few nodes may have most children."""
    rows = nodes.agg(F.sum("n_convs")).first()[0] or 0
    names = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    hot = F.broadcast(names.filter(F.col("n_convs") * PARTS >= rows).drop("n_convs"))
    cold = names.filter(F.col("n_convs") * PARTS < rows).drop("n_convs")
    return children.join(hot, "parent").unionByName(children.join(hot, "parent", "left_anti").join(cold, "parent"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations, from rows (conv_id, turns).

    ``turns`` is an array of (role, text); it may be empty or null. A node is named by
    ``conv_id``, the smallest id of the ``n_convs`` conversations that begin so, and its ``depth``
    in turns. ``parent_conv_id`` names the node one turn before. ``n_children`` and ``n_leaves`` count
    the branches right below and the ends of branches anywhere below it, itself included.
    ``saved_tokens`` is the number of characters that need not be stored again when each node
    below stores its last text once. ``ends_sha256`` is a digest of the ids that end here.

    Ids must be whole numbers and different; rows without an id are left out. A conversation is
    held in one row, so it must fit into a task's memory. Other columns are ignored.
    """
    digests = tables.stored(with_digests(conversations.filter("conv_id is not null")), "prefix-digests")
    beginnings = tables.stored(screened(digests), "shared-beginnings")
    nodes = tables.stored(shared_nodes(beginnings), "shared-nodes")

    # A conversation that names a node also names all longer ones of its own, so sums run along them.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    named = nodes.select("prefix", "conv_id", "depth", F.sum("value").over(below).alias("saved"),
                         F.sum("leaves").over(below).alias("leaves"), (F.count("*").over(below) > 1).cast("long").alias("children"))
    tops = named.groupBy("conv_id").agg(F.min_by(F.struct("depth", "saved", "leaves"), "depth").alias("top"))
    # The first node that each conversation names, whether shared or the first of its tail, has another's node above.
    first = tables.stored(
        beginnings.join(tops, "conv_id", "left").withColumn("first", F.coalesce("top.depth", F.size("prefixes")))
        .filter("first <= length").select("conv_id", "length", "prefixes", "first", "top"), "first-nodes")
    above = first.filter("top is not null and first > 0").select(
        F.posexplode(F.slice("prefixes", F.lit(1), F.col("first"))).alias("depth", "prefix"), "top.saved", "top.leaves",
        "first").withColumn("children", (F.col("depth") == F.col("first") - 1).cast("long"))
    sums = (named.select("prefix", "saved", "leaves", "children")
            .unionByName(above.select("prefix", "saved", "leaves", "children"))
            .groupBy("prefix").agg(*[F.sum(name).alias(name) for name in ("saved", "leaves", "children")]))

    places = [F.col("conv_id"), F.col("length"), F.col("first"), F.size("prefixes").alias("tail")]
    children = first.filter("first > 0").select(*places, F.element_at("prefixes", F.col("first")).alias("parent"))
    root = first.filter("first = 0").select(*places, F.lit(None).cast("long").alias("parent_conv_id"))
    parents = tables.stored(with_parents(children, nodes).drop("parent").unionByName(root), "parents")
    ends = beginnings.filter("length < size(prefixes)").select(F.element_at("prefixes", -1).alias("prefix"), "conv_id")
    parent = F.when(F.col("depth") == F.col("first"), F.col("parent_conv_id")).otherwise(F.col("conv_id"))
    none = F.sha2(F.lit(""), 256)
    grouped = (nodes.select("prefix", "conv_id", "depth", "n_convs", "tails").join(sums, "prefix")
               .join(ends_digests(ends), "prefix", "left").join(parents, "conv_id", "left")
               .select("conv_id", "depth", F.when(F.col("depth") > 0, parent).alias("parent_conv_id"), "n_convs",
                       (F.col("children") + F.col("tails")).alias("n_children"), F.col("leaves").alias("n_leaves"),
                       F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256")))
    at_end = F.col("depth") == F.col("length")
    tails = (parents.filter("tail <= length").withColumn("depth", F.explode(F.sequence("tail", "length")))
             .select("conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
                     (~at_end).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                     F.lit(0).cast("long").alias("saved_tokens"),
                     F.when(at_end, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256")))
    return grouped.unionByName(tails).withColumn("depth", F.col("depth").cast("long"))
