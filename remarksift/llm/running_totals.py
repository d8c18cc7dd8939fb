"""Running totals inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Every group is cut by a hash into this many parts, which are summed independently.
PARTS = 1 << 12


def with_running_total(rows: DataFrame, group: str, size: Column, name: str, key: list[str], part: str | None = None) -> DataFrame:
    """Add ``name``: the summed ``size`` of the rows that stand before a row in its group.

    Rows stand in the order of a hash of ``key`` and then of ``key`` itself. A row's
    part of the group is a hash too, so a group that holds a third of all rows
    spreads over all tasks; only the parts' totals, at most PARTS for each group,
    meet. With size 1 the result numbers a group's rows from 0 without gaps.
    ``group`` must not be null. Where rows must stand in the order of ``key`` alone,
    ``part`` names a column that cuts them into ranges of that order.
    """
    cut = F.col(part) if part else F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int")
    rows = rows.withColumn("_part", cut).withColumn("_size", size)
    totals = rows.groupBy(group, "_part").agg(F.sum("_size").alias("_total"))
    earlier_parts = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, "_part", F.coalesce(F.sum("_total").over(earlier_parts), F.lit(0)).alias("_before"))
    earlier_rows = Window.partitionBy(group, "_part").orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum("_size").over(earlier_rows), F.lit(0))
    return rows.join(before, [group, "_part"]).withColumn(name, total).drop("_part", "_size", "_before")
