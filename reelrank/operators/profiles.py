"""Profiles of the training data: grouped means and counts, histograms, tiles.

Charts of the ratings are kept as the tables they would draw. Every
histogram uses the same rule: values rounded to 6 decimals, nulls skipped,
``bins`` equal-width, left-closed bins on ``[lo, hi]`` with ``hi`` in the last
bin, and one row per bin (empty bins included, with ``n = 0``).

Where there is a ``weight_col``, a row counts that many times: the number of a
movie's genres gives the same profile as one row per rating and genre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import time as TM


def _count(weight_col: str | None) -> Column:
    return F.sum(weight_col).cast("long") if weight_col else F.count(F.lit(1))


def _mean_rating(weight_col: str | None) -> Column:
    if not weight_col:
        return F.avg("rating")
    return F.sum(F.col(weight_col) * F.col("rating")) / F.sum(weight_col)


def movie_mean_rating(train: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Per movie: ``n_i`` training ratings and their ``mean_rating``."""
    return train.groupBy("movie_id").agg(
        _count(weight_col).alias("n_i"), _mean_rating(weight_col).alias("mean_rating")
    )


def user_rating_count(train: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Per user: ``n_u`` training ratings."""
    return train.groupBy("user_id").agg(_count(weight_col).alias("n_u"))


def user_mean_rating(train: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Per user: ``n_u`` and ``mean_rating``."""
    return train.groupBy("user_id").agg(
        _count(weight_col).alias("n_u"), _mean_rating(weight_col).alias("mean_rating")
    )


def histogram(
    values: DataFrame, col: str, bins: int = 30, weight_col: str | None = None
) -> DataFrame:
    """``bin, lower, upper, n`` for ``bins`` equal-width bins of ``col``.

    The two bounds come back to the driver as one aggregate row and enter
    the bin expression as literals; the bin counts are a grouped count with
    at most ``bins`` groups, joined to the ``bins`` edge rows.
    """
    spark = values.sparkSession
    weight = F.col(weight_col) if weight_col else F.lit(1)
    x = values.select(
        F.round(F.col(col).cast("double"), 6).alias("x"), weight.alias("w")
    ).where(F.col("x").isNotNull())
    b = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = "bin int, lower double, upper double, n long"
    if b is None or b["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(b["lo"]), float(b["hi"])
    w = (hi - lo) / float(bins)
    if hi == lo:
        bin_no = F.lit(1)
    else:
        raw_bin = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)) + 1
        bin_no = F.least(raw_bin, F.lit(bins))
    counts = x.groupBy(bin_no.cast("int").alias("bin")).agg(F.sum("w").alias("n"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def floor_div(value: Column, width: int) -> Column:
    """Exact ``floor(value / width)`` for 64-bit integers."""
    if width == 1:
        return value.cast("long")
    w = F.lit(int(width)).cast("long")
    return F.call_function("div", value - F.pmod(value, w), w)


def rating_matrix_tiles(
    train: DataFrame, w: int = 1, h: int = 1, weight_col: str | None = None
) -> DataFrame:
    """Ratings per (user tile, movie tile) with their mean; empty tiles absent."""
    return (
        train.select(
            floor_div(F.col("user_id"), w).alias("user_tile"),
            floor_div(F.col("movie_id"), h).alias("movie_tile"),
            "rating",
            *([weight_col] if weight_col else []),
        )
        .groupBy("user_tile", "movie_tile")
        .agg(_count(weight_col).alias("n"), _mean_rating(weight_col).alias("mean_rating"))
    )


def preview_rows(train: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` training rows in key order (a distributed top-n)."""
    return train.orderBy("user_id", "movie_id").limit(n)


def rating_profile_summary(train: DataFrame) -> DataFrame:
    """One row: size, sparsity and spread of the training ratings."""
    half = F.col("rating") - F.floor(F.col("rating")) == F.lit(0.5)
    # One aggregate: the two distinct counts become an Expand over the rows,
    # each de-duplicated by its own shuffle key, never a collected set.
    base = train.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mu"),
        F.stddev_pop("rating").alias("sd_rating"),
        F.avg(F.when(half, 1.0).otherwise(0.0)).alias("share_half"),
    )
    cells = F.col("n_users").cast("double") * F.col("n_movies").cast("double")
    return base.select(
        "n_ratings",
        "n_users",
        "n_movies",
        F.when(cells > 0, F.col("n_ratings") / cells).alias("density"),
        "mu",
        "sd_rating",
        "share_half",
    )


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Per split: ratings, distinct users and movies, mean, moved rows."""
    spark = split_rows.sparkSession
    base = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.sum(F.when(F.col("moved") & (F.col("split") == "train"), 1).otherwise(0)).alias("n_moved"),
    )
    users = split_rows.select("split", "user_id").distinct().groupBy("split").agg(
        F.count(F.lit(1)).alias("n_users")
    )
    movies = split_rows.select("split", "movie_id").distinct().groupBy("split").agg(
        F.count(F.lit(1)).alias("n_movies")
    )
    names = spark.createDataFrame([("train",), ("holdout",)], "split string")
    return (
        names.join(base, "split", "left")
        .join(users, "split", "left")
        .join(movies, "split", "left")
        .select(
            "split",
            F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
            F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
            F.coalesce("n_movies", F.lit(0)).cast("long").alias("n_movies"),
            "mean_rating",
            F.coalesce("n_moved", F.lit(0)).cast("long").alias("n_moved"),
        )
    )


def rating_time_profile(train: DataFrame) -> DataFrame:
    """Ratings per UTC (year, month) of rating, with their mean."""
    ts = F.col("ts")
    return (
        train.select(
            TM.year_text(ts).alias("rating_year"), TM.month_text(ts).alias("rating_month"), "rating"
        )
        .groupBy("rating_year", "rating_month")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    )
