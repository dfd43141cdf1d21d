"""Approximate per-movie statistics with bounded memory per group.

Each statistic is a mergeable sketch aggregated map-side and merged after
the shuffle, so a movie holding a tenth of all rows costs one small sketch
per task rather than a list of its rows:

- distinct raters: HyperLogLog sketches (``hll_sketch_agg``), which count
  small sets exactly (coupon mode) and keep about 1.6% standard error for
  large ones at ``lg_k = 12``;
- quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose rank
  error is at most ``n / accuracy``;
- most-rated movies: a frequent-items sketch (``approx_top_k``) over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 12
QUANTILE_ACCURACY = 1000
# Movies a frequency sketch tracks, and how many it gives beyond those asked for, to settle ties.
TOP_TRACKED = 10_000
TOP_SPARE = 100
# Up to this many distinct users the result is exact; the estimate is trusted from a tenth above.
EXACT_USERS = 100


def approx_distinct_users(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(movie_id, approx_users)``: distinct raters per movie, counted exactly where they are few."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).cast("double")
    estimated = rows.groupBy("movie_id").agg(estimate.alias("approx_users"))
    few = estimated.where(F.col("approx_users") <= EXACT_USERS * 1.1).select("movie_id")
    exact = (
        rows.join(few, "movie_id", "left_semi").groupBy("movie_id")
        .agg(F.count_distinct("user_id").cast("double").alias("exact_users"))
    )
    return estimated.join(exact, "movie_id", "left").select(
        "movie_id", F.coalesce("exact_users", "approx_users").alias("approx_users")
    )


def approx_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(movie_id, n, p50, p90)``: exact count and approximate quantiles."""
    q = F.percentile_approx(F.col("rating"), [0.5, 0.9], accuracy)
    return rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "movie_id",
        F.col("n").cast("bigint"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def approx_top_movies(pairs: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, movie_id, approx_n)``: the k most rated movies, from one sketch over all rows.

    Counts are exact while the sketch can track every movie; beyond that, movies
    that are rarely rated share places. Equal counts go in order of movie_id.
    """
    found = pairs.agg(F.expr(f"approx_top_k(movie_id, {k + TOP_SPARE}, {TOP_TRACKED})").alias("top"))
    order = Window.orderBy(F.col("approx_n").desc(), F.col("movie_id").asc())  # over k + TOP_SPARE rows
    return (
        found.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("movie_id"), F.col("t.count").alias("approx_n"))
        .select(F.row_number().over(order).cast("int").alias("rank"), "movie_id", "approx_n")
        .where(F.col("rank") <= k)
    )
