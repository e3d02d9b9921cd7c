"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 256


def running_totals(df: DataFrame, group: str, size: str, order: list[str], before: str,
                   slices: int = SLICES) -> DataFrame:
    """``df`` with column ``before``: the sum of ``size`` over the group's earlier rows.

    Rows of a group follow each other in an arbitrary but fixed order, that of a
    hash of the ``order`` columns. The hash also cuts each group into slices, so
    a group with a third of all rows is worked on by many tasks. Only one total
    per slice is summed across slices. NULL is a group of its own.
    """
    sliced = df.withColumn("_hash", F.xxhash64(*order)).withColumn(
        "_slice", F.expr(f"CAST(pmod(shiftright(_hash, 20), {slices}) AS int)"))
    earlier = Window.partitionBy("_group").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_s"))
              .agg(F.sum(size).alias("_size"))
              .select("_group", "_s", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_slice").orderBy("_hash", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_s")))
            .withColumn(before, F.col("_start") + F.col("_within"))
            .drop("_hash", "_slice", "_within", "_group", "_s", "_start"))
