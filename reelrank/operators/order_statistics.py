"""Exact order statistics of very many values, without sorting them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Equal bins that the range left is cut into by each pass.
BINS = 1000


def kth_smallest(values: DataFrame, place: Callable[[int], int], group: str, value: str) -> dict:
    """Per group, the value in place ``place(size)`` of its values in order, from 1; the last one beyond its end.

    Every pass counts the values in equal bins and goes on with the bin that holds
    the place, so a few passes are enough for any number of rows, and only counts
    reach the driver. There may be a few hundred groups. Nulls don't count.
    """
    spark = values.sparkSession
    rows = values.select(F.col(group).alias("group"), F.col(value).alias("value")).where("value IS NOT NULL")
    parts = [F.count("*").alias("size"), F.min("value").alias("low"), F.max("value").alias("high")]
    groups = rows.groupBy("group").agg(*parts).collect()
    left = {r["group"]: (min(place(r["size"]), r["size"]), r["low"], r["high"]) for r in groups}
    found = {}
    schema = f"group {values.schema[group].dataType.simpleString()}, low double, high double"
    while True:
        found |= {g: low for g, (_, low, high) in left.items() if low == high}
        left = {g: of for g, of in left.items() if g not in found}
        if not left:
            return found
        ranges = spark.createDataFrame([(g, low, high) for g, (_, low, high) in left.items()], schema)
        inside = rows.join(F.broadcast(ranges), "group").where("value BETWEEN low AND high")
        bin_no = F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * BINS)
        bins = defaultdict(list)
        for row in inside.groupBy("group", bin_no.alias("bin")).agg(*parts).orderBy("bin").collect():
            bins[row["group"]].append(row)
        for g, (wanted, _, _) in left.items():
            for part in bins[g]:
                if wanted <= part["size"]:
                    break
                wanted -= part["size"]
            low = part["high"] if wanted == part["size"] else part["low"]
            high = part["low"] if wanted == 1 else part["high"]
            left[g] = (wanted, low, high)
