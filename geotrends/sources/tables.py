"""Readers for the stored tables, archive files and the line stream.

A table folder holds one ``<name>.parquet`` per table. Readers declare the schema, so
Parquet prunes unused (also nested) columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrends.sources import schemas
from geotrends.sources.folders import newest_version


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None,
               **options: str) -> DataFrame:
    """Read files of any format Spark knows (``parquet``, ``json`` lines, ``text``, ...)
    as a distributed table, with a declared schema when one is given."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream.

    A table stored as a folder of part files is streamed from that folder, and files that
    arrive in it are new input. A stream cannot start from a single file, so a table in one
    file is read through its parent folder and its exact name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system that Spark reads, is a folder; it must exist."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.sc().hadoopConfiguration())
    return files.getFileStatus(location).isDirectory()


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every file that lands in ``folder``, in ``fmt`` with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_text_lines(spark: SparkSession, folder: str | None = None, *, host: str | None = None,
                      port: int | None = None) -> DataFrame:
    """Unbounded newline-delimited text, as a ``value`` column.

    Files landing in ``folder`` are the replayable default. A socket source can be
    named with ``host`` and ``port``; it cannot replay after a failure, so it only
    suits demonstrations.
    """
    if host is not None:
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    return spark.readStream.format("text").load(folder)


def read_envelopes(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read archive envelope files: each is one UTF-8 JSON object with a ``tweets`` list.

    Of a folder that holds numbered versions, the newest finished one is read.
    """
    return (spark.read.schema(schemas.ENVELOPE).option("multiLine", multi_line)
            .option("encoding", "UTF-8").json(newest_version(spark, path)))


def read_json_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read posts stored as JSON lines."""
    return spark.read.schema(schemas.POST).json(path)


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per post of each envelope, in the five post columns."""
    return envelopes.select(F.inline("tweets")).select(*schemas.POST_COLUMNS)
