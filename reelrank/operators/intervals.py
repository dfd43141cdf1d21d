"""Ranges for predictions that hold a stated share of ratings, from the errors of cross-validation.

Predictions are sorted into bands by how many ratings support them, since those of
new users and rare movies are less sure. A band's half-width is an order statistic
of the absolute errors that all folds' test rows have in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.order_statistics import kth_smallest

#: One rating in this many may fall outside.
OUTSIDE = 10
#: Bands with fewer errors use those of all bands.
LEAST_ERRORS = 9
ALL_BANDS = 0


def support_band(n_u: Column, n_i: Column) -> Column:
    """Binary digits of the lesser number of ratings: 1, 2-3, 4-7 and so on."""
    return F.length(F.bin(F.least(n_u, n_i))).cast("int")


def half_widths(errors: DataFrame) -> dict[int, float]:
    """Per band of ``errors`` (``band, error``) and for ``ALL_BANDS``, the half-width of its ranges."""
    both = errors.select(F.explode(F.array("band", F.lit(ALL_BANDS))).alias("band"), "error")
    enough = {r["band"] for r in both.groupBy("band").count().where(F.col("count") >= LEAST_ERRORS).collect()}
    found = kth_smallest(both, lambda m: m + 1 - (m + 1) // OUTSIDE, "band", "error")
    return {band: width for band, width in found.items() if band in enough}


def with_intervals(predictions: DataFrame, widths: dict[int, float]) -> DataFrame:
    """Add ``lower``, ``upper`` and ``covered`` to rows with ``rating``, ``prediction`` and ``band``."""
    width = F.lit(widths.get(ALL_BANDS)).cast("double")
    for band in widths:
        width = F.when(F.col("band") == band, F.lit(widths[band])).otherwise(width)
    rows = predictions.withColumn("width", width)
    lower, upper = F.col("prediction") - F.col("width"), F.col("prediction") + F.col("width")
    return rows.withColumns(
        {"lower": lower, "upper": upper, "covered": F.col("rating").between(lower - 1e-9, upper + 1e-9)}
    ).drop("width")
