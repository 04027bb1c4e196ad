"""Positions, boxes and nearest centres as native column expressions.

Positions are ``(longitude, latitude)`` in degrees. The continental box is the
default area of the ingest filter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Box(NamedTuple):
    west: float
    south: float
    east: float
    north: float


# The continental United States: west, south, east, north.
USA_BOX = Box(-126.9, 25.6, -65.6, 49.2)

# Raw statuses locate themselves by an exact point or a tagged place's box.
POINT_SOURCE, PLACE_SOURCE, NO_SOURCE = "point", "place", "none"


def _has_pair(arr: Column) -> Column:
    return F.coalesce(F.size(arr) >= 2, F.lit(False))


def resolved_location(point: Column | str = "coordinates.coordinates",
                      rings: Column | str = "place.bounding_box.coordinates") -> Column:
    """Struct ``(lon, lat, source)`` of a raw status.

    The exact point when it has two values; else the midpoint of corners 0 and 2 of the
    place's first ring when both have two values; else nulls with source ``none``.
    Missing or empty rings never raise: ``get`` returns null out of bounds.
    """
    pt = F.col(point) if isinstance(point, str) else point
    rg = F.col(rings) if isinstance(rings, str) else rings
    ring = F.get(rg, 0)
    c0, c2 = F.get(ring, 0), F.get(ring, 2)
    has_point = _has_pair(pt)
    has_place = _has_pair(c0) & _has_pair(c2)
    lon = (F.when(has_point, F.get(pt, 0))
           .when(has_place, (F.get(c0, 0) + F.get(c2, 0)) / 2))
    lat = (F.when(has_point, F.get(pt, 1))
           .when(has_place, (F.get(c0, 1) + F.get(c2, 1)) / 2))
    source = (F.when(has_point, F.lit(POINT_SOURCE))
              .when(has_place, F.lit(PLACE_SOURCE))
              .otherwise(F.lit(NO_SOURCE)))
    return F.struct(lon.alias("lon"), lat.alias("lat"), source.alias("source"))


def in_box(lon: Column | str, lat: Column | str, box: Box) -> Column:
    """Inclusive box test; false (never null) for a null position."""
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    inside = x.between(box.west, box.east) & y.between(box.south, box.north)
    return F.coalesce(inside, F.lit(False))


def point_array(lon: Column | str, lat: Column | str) -> Column:
    """``[lon, lat]``, or null when either is null."""
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    return F.when(x.isNotNull() & y.isNotNull(), F.array(x, y))


def split_point(loc: Column | str) -> tuple[Column, Column]:
    """Element 0 as longitude and element 1 as latitude; null when missing."""
    arr = F.col(loc) if isinstance(loc, str) else loc
    return F.get(arr, 0), F.get(arr, 1)


def nearest_centre(lon: Column | str, lat: Column | str,
                   centres: list[tuple[int, float, float]]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre by Euclidean distance in degrees.

    ``d2`` is the squared distance. Exact ties go to the lower cluster id, because
    ``least`` compares the structs field by field. Null positions give null. The
    centres are inlined as literals, so the assignment needs no join at all.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    options = [
        F.struct((((x - F.lit(float(cx))) * (x - F.lit(float(cx))))
                  + ((y - F.lit(float(cy))) * (y - F.lit(float(cy))))).alias("d2"),
                 F.lit(int(cid)).alias("cluster"))
        for cid, cx, cy in centres
    ]
    best = options[0] if len(options) == 1 else F.least(*options)
    return F.when(x.isNotNull() & y.isNotNull(), best)
