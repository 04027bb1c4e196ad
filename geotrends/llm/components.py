"""Connected components of links between documents, with each round's table in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geotrends.llm import tables
from geotrends.operators import grouping


def least_connected(links: DataFrame) -> DataFrame:
    """(node, component) as :func:`grouping.least_connected` finds them."""
    return grouping.least_connected(links, lambda df: tables.stored(df, "links"))
