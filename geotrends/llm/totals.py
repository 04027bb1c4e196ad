"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_totals_before(rows: DataFrame, group: str, cell: Column, order: list[str],
                       totals: dict[str, Column]) -> DataFrame:
    """Add columns with the sum of each measure over the rows before this one in its group.

    Rows of a group are ordered by ``cell``, then by the columns ``order``. No task sorts a
    whole group: rows are summed within each cell, and the sums of earlier cells are added.
    ``group`` must hold no null.
    """
    measured = rows.withColumns({"_cell": cell, **{f"_{name}": value for name, value in totals.items()}})
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (measured.groupBy(group, "_cell").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals])
             .select(group, "_cell", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}_ahead")
                                       for name in totals]))
    inside = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = measured.withColumns({name: F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)) for name in totals})
    return (summed.join(cells, [group, "_cell"])
            .withColumns({name: F.col(name) + F.col(f"_{name}_ahead") for name in totals})
            .drop("_cell", *[f"_{name}" for name in totals], *[f"_{name}_ahead" for name in totals]))
