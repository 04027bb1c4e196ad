"""Small fixed tables (stop words, centres, keyword sets, named areas) as driver values.

These tables configure a job; they do not grow with the data. Each is read with a
hard row limit, so a table that is larger than expected fails loudly instead of
flooding the driver. The values then become literal expressions (an ``IN`` set, a
``least`` over centres), which need no join and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.functions.geo import Box

MAX_STOP_WORDS = 100_000
MAX_CENTRES = 1_024
MAX_TERMS = 1_000_000
MAX_BOXES = 10_000


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """All rows of ``df``, or an error when it holds more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is meant to be a small lookup table")
    return rows


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Distinct stop words, compared later as exact strings."""
    rows = collect_bounded(stop_words.where(F.col("word").isNotNull()).select("word").distinct(),
                           MAX_STOP_WORDS, "stop_words")
    return sorted(r.word for r in rows)


def centre_list(centres: DataFrame) -> list[tuple[int, float, float]]:
    """Centres as ``(cluster, lon, lat)``, ordered by cluster id."""
    rows = collect_bounded(centres.select("cluster", "lon", "lat"), MAX_CENTRES, "centres")
    return sorted((int(r.cluster), float(r.lon), float(r.lat)) for r in rows)


def term_list(watch_terms: DataFrame, set_name: str, lowercase: bool = False) -> list[str]:
    """Distinct terms of one keyword set, as given or lowercased by Spark."""
    term = F.lower("term") if lowercase else F.col("term")
    rows = collect_bounded(watch_terms.where(F.col("set_name") == set_name).select(term.alias("term")).distinct(),
                           MAX_TERMS, "watch_terms")
    return sorted(r.term for r in rows if r.term is not None)


def box_rows(geo_boxes: DataFrame) -> list[tuple[int, str, Box]]:
    """Named areas as ``(box_id, box_name, Box)``."""
    rows = collect_bounded(geo_boxes.select("box_id", "box_name", "west", "south", "east", "north"),
                           MAX_BOXES, "geo_boxes")
    return [(int(r.box_id), r.box_name, Box(r.west, r.south, r.east, r.north)) for r in rows]


def named_box(geo_boxes: DataFrame, name: str) -> Box:
    """The area called ``name``."""
    found = [b for _, n, b in box_rows(geo_boxes) if n == name]
    if not found:
        raise ValueError(f"no area named {name!r}")
    return found[0]
