"""Reading the text tables, writing intermediate ones, and sending the package to the workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import geotrends
from geotrends import session
from geotrends.plans.common import write_parquet

_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Python workers import this package, also where the session was started without it."""
    application = spark.sparkContext.applicationId
    if application not in _sent_to:
        folder = Path(geotrends.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='geotrends-')}/geotrends", "zip",
                                      folder.parent, folder.name)
        spark.sparkContext.addPyFile(archive)
        _sent_to.add(application)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, with the session set up for long texts."""
    return prepared(spark).read.parquet(f"{folder}/{name}.parquet")


def prepared(spark: SparkSession) -> SparkSession:
    """The session with short Arrow batches, because one text can be very long, and with shuffle
    files that go when the query that wrote them ends."""
    session.prepare(spark)
    send_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that lost executors cost no rework."""
    return write_parquet(df, session.run_folder(df.sparkSession, job))
