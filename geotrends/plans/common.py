"""Shared pieces of the jobs: table loading, lookups and written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrends import session
from geotrends.operators import lookups
from geotrends.operators.layout import spread
from geotrends.sources.tables import read_table

# Derived tables at most this many rows long are broadcast to the large side.
BROADCAST_ROWS = 200_000


class Tables:
    """The tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = session.prepare(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.folder, name)
        return spread(df) if name in ("raw_statuses", "status_lines") else df

    def stop_words(self) -> list[str]:
        return lookups.stop_word_list(read_table(self.spark, self.folder, "stop_words"))

    def centres(self) -> list[tuple[int, float, float]]:
        return lookups.centre_list(read_table(self.spark, self.folder, "region_centres"))

    def terms(self, set_name: str, lowercase: bool = False) -> list[str]:
        return lookups.term_list(read_table(self.spark, self.folder, "watch_terms"), set_name, lowercase)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the table read back.

    The folder must not exist yet (jobs write into fresh run folders); the commit
    protocol discards the files of failed task attempts, so retries add no copies.

    Reading back cuts the lineage, gives later joins real size statistics, and makes
    the returned rows exactly the stored ones.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROWS) -> int | None:
    """The row count of ``df`` when it is at most ``limit``, else None."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None

