"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def numbered(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Number each group's rows 1, 2, ... by ``order`` (a total order), as column ``name``.

    Rows are sorted over all tasks by range, and each range is numbered on from the rows
    of its group in the ranges before it, so no group has to fit one task.
    """
    checkpoint_dir(rows.sparkSession)
    ranged = rows.orderBy(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*group, "_range").agg(F.count("*").alias("_rows"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    within = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return ranged.withColumn(name, within).join(counts, [*group, "_range"]).withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
