"""Shards of nearly equal size that never separate equal texts.

Documents are ordered by a hash of their text and cut into contiguous shards. The largest
shard is made as small as the order allows: a binary search looks for the smallest capacity
at which filling shards greedily needs no more than the wanted number. Within that capacity each
shard is cut at its fair share of what is left. A group that needs the capacity for itself gets
a shard of its own, and the groups before and after it are dealt evenly to the other shards.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import tables
from geotrends.llm.totals import with_totals_before

SHARDS = 16
# Texts whose hashes share the leading bits move together. The driver holds one size for each
# of these groups, so their number does not follow the data.
GROUP_BITS = 16
SLOT_CELLS = 1024


def capacity(sizes: np.ndarray, shards: int) -> int:
    """Size of the largest shard when it is as small as possible."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def fits(limit: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1
        return at == len(sizes)

    low, high = int(sizes.max(initial=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def fair_cuts(sizes: np.ndarray, shards: int, limit: int) -> list[int]:
    """First group of each shard after the first, each near its fair share and none above ``limit``."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    # The groups from tails[n] on fit into n shards.
    tails = [len(sizes)]
    for _ in range(shards - 1):
        tails.append(int(np.searchsorted(ends, ends[tails[-1]] - limit)))
    found = [0]
    for later in range(shards - 1, 0, -1):
        start = found[-1]
        fair = ends[start] + (ends[-1] - ends[start]) / (later + 1)
        cut = int(np.searchsorted(ends, fair))
        cut -= int(fair - ends[cut - 1] < ends[cut] - fair)
        furthest = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        found.append(min(max(cut, start + 1, tails[later]), furthest, len(sizes) - later))
    return found[1:]


def cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of each shard after the first, for the smallest possible largest shard.

    No shard stays empty unless there are fewer groups than shards. Sizes must be positive.
    """
    shards = min(shards, len(sizes))
    if shards < 2:
        return []
    limit, largest = capacity(sizes, shards), int(sizes.argmax())
    if sizes[largest] < limit:
        return fair_cuts(sizes, shards, limit)
    before, after, others = sizes[:largest], sizes[largest + 1:], shards - 1
    # Each side gets a shard if it has a group, and no more shards than groups.
    fewest = max(min(1, len(before)), others - len(after))
    most = min(others - min(1, len(after)), len(before))
    even = fewest + bisect_left(range(fewest, most), True, key=lambda n: capacity(before, n) <= capacity(after, others - n))
    count = min(max(fewest, even - 1), even, key=lambda n: max(capacity(before, n), capacity(after, others - n)))
    own = [largest] * bool(len(before)) + [largest + 1] * bool(len(after))
    return cuts(before, count) + own + [largest + 1 + cut for cut in cuts(after, others - count)]


def text_size() -> Column:
    """UTF-8 bytes of ``text`` plus one; a null text has no bytes."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Equal texts share a shard, null texts count as equal. A text group larger than a fair
    share gets a larger shard. Repeated rows each take a slot. Other columns are kept; one
    with the name of an added column is replaced.
    """
    group = F.shiftrightunsigned(F.xxhash64("text"), 64 - GROUP_BITS)
    sizes = docs.select(group.alias("group"), text_size().alias("size")).groupBy("group").agg(F.sum("size")).collect()
    sizes = np.array(sorted((int(g), int(s)) for g, s in sizes), dtype=np.int64).reshape(-1, 2)
    firsts = [int(sizes[i, 0]) for i in cuts(sizes[:, 1], shards)]
    shard = reduce(lambda total, first: total + (group >= first).cast("int"), firsts, F.lit(0))
    placed = docs.withColumns({"size": text_size(), "shard": shard, "_text": F.xxhash64("text")})
    cell = F.pmod(F.xxhash64("doc_id", "_text"), F.lit(SLOT_CELLS))
    return with_totals_before(placed, "shard", cell, ["doc_id", "_text"], {"slot": F.lit(1)}).drop("_text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, by near-equal bytes."""
    docs = tables.read(spark, folder, "documents")
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")))
    return shard_documents(docs.select("doc_id", "text", text_crc32.alias("text_crc32"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
