"""Row layout helpers: spreading narrow inputs and exploding arrays without rework."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spread rows of an input read in fewer partitions than the cluster has cores.

    A large input is split into many scan tasks and is returned unchanged. A small one
    stored as a single row group would otherwise run all the text work fused into its
    scan stage in one or two tasks; a round-robin spread lets every core take part.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:
        # Sessions without a local context (Spark Connect) expose no partition count;
        # the input is then left as scanned.
        return df
    return df.repartition(cores) if narrow else df


def explode_items(arr: Column, name: str) -> tuple[Column, Column]:
    """``(generator, keep)``: one row per element of ``arr``, and the filter to apply.

    A plain ``explode`` makes the optimizer add a ``size(arr) > 0`` filter below the
    generator, which evaluates the (often regex-heavy) array expression a second time.
    ``explode_outer`` adds no such filter; the single null row it gives for an empty
    array is dropped by ``keep``. The arrays here never hold null elements.
    """
    return F.explode_outer(arr).alias(name), F.col(name).isNotNull()
