"""Exact ranks over any number of rows, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import shuffle_partitions


def with_rank(df: DataFrame, keys: list[str], position: str, ties: list[str], rank: str, total: str) -> DataFrame:
    """Add each row's 0-based rank among the rows of equal ``keys`` and the number of those rows.

    ``position`` names a double in [0, 1) that orders the rows and is spread about evenly; ``ties``
    orders equal positions.  The range [0, 1) is cut into slices: counts per slice give the rows
    before each slice, and only rows of one slice are sorted together, so a key that holds a third
    of all rows is ranked by many tasks.  ``keys`` must not be null.  Rows equal in everything take
    their ranks in any order.  The input is read twice.
    """
    slices = 4 * shuffle_partitions(df.sparkSession)
    sliced = df.withColumn("__slice", F.least(F.floor(F.col(position) * slices), F.lit(slices - 1)).cast("int"))
    by_slice = [*keys, "__slice"]
    counts = sliced.groupBy(*by_slice).agg(F.count(F.lit(1)).alias("__rows"))
    within = Window.partitionBy(*keys)
    earlier = within.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by_slice,
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__rows").over(within).alias(total),
    )
    in_slice: Column = F.row_number().over(Window.partitionBy(*by_slice).orderBy(position, *ties))
    return (
        sliced.join(offsets, by_slice)
        .withColumn(rank, F.col("__before") + in_slice - 1)
        .drop("__slice", "__before")
    )
