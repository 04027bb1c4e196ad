"""Batch jobs over the raw line stream table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrends import session
from geotrends.operators import lines
from geotrends.plans.common import Tables, write_parquet


def parse_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed status rows, written with the rejected lines written to a quarantine."""
    t = Tables(spark, folder)
    out = session.run_folder(spark, "parse_status_lines")
    good, bad = lines.split_lines(t.status_lines)
    write_parquet(bad, out + "/quarantine")
    return write_parquet(good, out + "/statuses")


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.late_lines(Tables(spark, folder).status_lines)
