"""Listing job folders through Hadoop's file system API, so shared and local ones work alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, files = _located(spark, path)
    return files.exists(p)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in ``folder``; none when it does not exist."""
    p, files = _located(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(p)] if files.exists(p) else []


def finished_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers N, ascending, whose table ``<prefix>N`` in ``folder`` was written completely."""
    numbered = [(name, name.removeprefix(prefix)) for name in child_names(spark, folder) if name.startswith(prefix)]
    return sorted(int(number) for name, number in numbered
                  if number.isdigit() and path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def newest_version(spark: SparkSession, folder: str) -> str:
    """The last completely written ``v<number>`` folder in ``folder``, or ``folder`` itself when it has none."""
    finished = set(finished_numbers(spark, folder, "v"))
    named = {int(name[1:]): name for name in child_names(spark, folder) if name[1:].isdigit() and name[0] == "v"}
    return f"{folder.rstrip('/')}/{named[max(finished)]}" if finished else folder
