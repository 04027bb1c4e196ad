"""Session settings and the shared working folder that jobs write into.

Every job formats and buckets times in UTC, so :func:`prepare` pins the session time
zone. Jobs that write tables or checkpoints take their folder from the session's
``spark.checkpoint.dir``, which on a cluster must name a shared file system. Only a
local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and make sure adaptive execution can re-plan joins.

    Adaptive execution coalesces small shuffle partitions, turns joins with a small
    measured side into broadcasts and splits skewed join partitions at run time.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a new private folder; any other session must set it,
    since executors on other machines could not see a machine-local folder.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on a shared file system before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="geotrends-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/{job}/run-{uuid.uuid4().hex}"
