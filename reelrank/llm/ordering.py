"""Exact places of rows in a sorted order, without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.store import Store

#: Rows of one sorted range, which one task holds.
RANGE_ROWS = 1 << 20


def with_places(rows: DataFrame, group: str, order: list[str], store: Store, name: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, in ``order`` within ``group``) and ``group_size``, stored as ``name``.

    Rows are dealt out by ranges of the whole order, so a group with most of the
    rows is spread over many tasks; the ranges' sizes then give where each starts.
    Nulls come first. ``order`` should tell all rows apart: those that it doesn't
    share a range and go in any order. Empty input gives an empty table.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // RANGE_ROWS + 1)
    ranges = rows.repartitionByRange(parts, group, *order).withColumn("range", F.spark_partition_id())
    ranges = store.write(ranges, f"{name}-ranges")
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(group, "range").agg(F.count("*").alias("size"))
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("range").alias("_range"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_start"),
        F.sum("size").over(Window.partitionBy(group)).alias("group_size"),
    )
    within = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order)) - 1
    placed = ranges.withColumn("_within", within).join(
        starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("range") == F.col("_range"))
    )
    return store.write(
        placed.select(*rows.columns, (F.col("_start") + F.col("_within")).alias("place"), "group_size"), name
    )
