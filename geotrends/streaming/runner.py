"""Starting streams, and tables kept up to date from update-mode output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geotrends import session
from geotrends.sources.folders import child_names, finished_numbers, path_exists


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep the state of queries started from now on in RocksDB, on local disk with
    changelog checkpoints, instead of executor memory. Suits running counts over large
    vocabularies and seen-id sets. A query keeps the provider its checkpoint began with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


class StreamFolders:
    """Checkpoint and output folders of one streaming job.

    With ``base`` the job continues what an earlier run left there; without it, it starts anew.
    A folder with anything but an earlier run of a job is refused, as its files could be replaced.
    """

    def __init__(self, spark: SparkSession, job: str, base: str | None = None):
        session.prepare(spark)
        self.base = base.rstrip("/") if base else session.run_folder(spark, job)
        self.checkpoint = self.base + "/checkpoint"
        held = child_names(spark, self.base)
        if held and "checkpoint" not in held:
            raise ValueError(f"{self.base} holds other files and no stream to continue")

    def out(self, name: str) -> str:
        return f"{self.base}/{name}"


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint. With ``available_now`` it processes all input
    present now (in as many micro-batches as the source allows), then stops; errors
    in a batch fail the query and are raised here."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=processing_time or "2 seconds").start()
    return query


def per_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer so the batch is computed once even if written twice."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return handle


def each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               processing_time: str | None = None) -> StreamingQuery:
    """Apply ``fn(batch, batch_id)`` to every micro-batch of ``stream``.

    With ``processing_time`` (for example ``"2 seconds"``) the query keeps running and
    starts a batch at that interval; without it, it processes what is available and
    stops. ``fn`` should replace its output for ``batch_id``, so a replay is harmless.
    """
    writer = stream.writeStream.foreachBatch(per_batch(fn))
    return run(writer, checkpoint, available_now=processing_time is None, processing_time=processing_time)


def preview_batches(stream: DataFrame, checkpoint: str, rows: int = 20,
                    processing_time: str | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of each micro-batch on the driver's console."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
    return run(writer, checkpoint, available_now=processing_time is None, processing_time=processing_time)


def read_output(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """A stream's stored output, or an empty table of ``schema`` when no batch has
    written anything yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


# After this many batches their updates are folded into one table.
BATCHES_PER_FOLD = 20


def write_updates(batch: DataFrame, folder: str, batch_id: int, keys: list[str],
                  batches_per_fold: int = BATCHES_PER_FOLD) -> None:
    """Store the rows an update-mode aggregation emitted in this batch, by batch id.

    Every ``batches_per_fold`` batches, the newest row of each key so far is also stored as a
    table of its own, so readers never need more than that table and the few batches after it.
    A batch that runs again replaces its own folders with the same rows.
    """
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{folder}/batches/batch_id={batch_id}")
    if (batch_id + 1) % batches_per_fold == 0:
        folded = _newest_rows(spark, folder, batch.schema, keys, before=batch_id)
        folded.write.mode("overwrite").parquet(f"{folder}/folded/until={batch_id}")


def _newest_rows(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str],
                 before: int | None = None) -> DataFrame:
    """The newest row of each key, from the last folded table (one older than ``before``) and later batches."""
    folds = [n for n in finished_numbers(spark, folder + "/folded", "until=") if before is None or n < before]
    last = folds[-1] if folds else -1
    later = [n for n in finished_numbers(spark, folder + "/batches", "batch_id=")
             if n > last and (before is None or n <= before)]
    rows = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
    if folds:
        base = spark.read.schema(schema).parquet(f"{folder}/folded/until={last}")
        rows = rows.unionByName(base.withColumn("batch_id", F.lit(last).cast("bigint")))
    if later:
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        paths = [f"{folder}/batches/batch_id={n}" for n in later]
        rows = rows.unionByName(spark.read.schema(full).option("basePath", folder + "/batches").parquet(*paths))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col("v")[c].alias(c) for c in values])


def read_latest(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row of each key over all batches: the current aggregate table."""
    return _newest_rows(spark, folder, schema, keys)
