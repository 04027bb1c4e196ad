"""A store by day of the lines that a stream archived in many small batch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends import session
from geotrends.functions.status_json import iso_timestamp
from geotrends.operators.lines import with_field
from geotrends.sources.folders import child_names, finished_numbers

STORED = "value string, batch_id long, day date"
# After this many additions, all lines are written together again, so that days stay in few files.
PARTS_PER_WHOLE = 20


class LineStore:
    """Archived lines by the day of their creation, in numbered parts.

    Each run adds one part with the lines of new batch folders, or the whole store anew, which
    then takes the place of everything before. Every line keeps the number of its batch, so a part
    is a record of what it took in. A part without its success mark was not finished and does not
    count, so a run that stopped halfway is simply run again. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = session.prepare(spark), folder.rstrip("/")

    def _current(self) -> list[str]:
        wholes = finished_numbers(self.spark, self.folder, "whole-")
        last = wholes[-1] if wholes else 0
        later = [f"part-{number}" for number in finished_numbers(self.spark, self.folder, "part-") if number > last]
        return ([f"whole-{last}"] if wholes else []) + later

    def lines(self) -> DataFrame:
        """(value, batch_id, day) of every stored line."""
        rows = self.spark.createDataFrame([], STORED)
        for name in self._current():
            rows = rows.unionByName(self.spark.read.schema(STORED).parquet(f"{self.folder}/{name}"))
        return rows

    def add(self, archive: str) -> None:
        """Take in the finished batch folders of ``archive`` that the store does not hold yet."""
        taken = {row.batch_id for row in self.lines().select("batch_id").distinct().collect()}
        new = [number for number in finished_numbers(self.spark, archive, "batch_id=") if number not in taken]
        if not new:
            return
        # A carriage return inside a line is part of it.
        added = (self.spark.read.schema("value string, batch_id long").option("basePath", archive).option("lineSep", "\n")
                 .text([f"{archive}/batch_id={number}" for number in new]))
        created = with_field(added, "created_at").withColumn("day", F.to_date(iso_timestamp(F.col("_field")))).drop("_field")
        whole = len(self._current()) >= PARTS_PER_WHOLE
        rows = created.unionByName(self.lines()) if whole else created
        # Unfinished parts keep their numbers, as their folders cannot be written again.
        used = [name.rpartition("-")[2] for name in child_names(self.spark, self.folder)]
        number = max((int(end) for end in used if end.isdigit()), default=0) + 1
        # Rebalancing gives each day few files, and a very busy day several.
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{self.folder}/{'whole' if whole else 'part'}-{number}")


def compact_line_archive(spark: SparkSession, archive: str, target: str | None = None) -> DataFrame:
    """All lines of the batch folders in ``archive``, as (day, value), from the store at ``target`` or a new one.

    Called again with the same target, it adds the lines of the batch folders that came since.
    """
    store = LineStore(spark, target or session.run_folder(spark, "line_archive"))
    store.add(archive.rstrip("/"))
    return store.lines().select("day", "value")
