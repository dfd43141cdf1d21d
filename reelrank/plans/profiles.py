"""Jobs that profile the training table: means, counts, histograms, tiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.genres import genre_count
from reelrank.operators import profiles as PR
from reelrank.operators.bias import fit_bias_model, fit_group_effect, fit_mu
from reelrank.operators.leaderboard import with_movie_age
from reelrank.plans.models import AGE_EFFECT_SQL
from reelrank.plans.prepare import PREPARE_CTES, prepared_split

PREVIEW_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres"]


def _train(spark, data_dir) -> DataFrame:
    return prepared_split(spark, data_dir).train


def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rating count and mean of each movie."""
    return PR.movie_mean_rating(_train(spark, data_dir))


def user_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rating count of each user."""
    return PR.user_rating_count(_train(spark, data_dir))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rating count and mean of each user."""
    return PR.user_mean_rating(_train(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings in 30 equal-width bins."""
    return PR.histogram(_train(spark, data_dir), "rating", 30)


def rating_profiles_genre_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four distributions in 30 bins each, with every training rating counted once per listed genre."""
    train = _train(spark, data_dir).withColumn("w", genre_count(F.col("genres")))
    profiles = {
        "rating": PR.histogram(train, "rating", 30, "w"),
        "movie_mean": PR.histogram(PR.movie_mean_rating(train, "w"), "mean_rating", 30),
        "user_activity": PR.histogram(PR.user_rating_count(train, "w"), "n_u", 30),
        "user_mean": PR.histogram(PR.user_mean_rating(train, "w"), "mean_rating", 30),
    }
    named = [rows.select(F.lit(name).alias("profile"), "*") for name, rows in profiles.items()]
    return reduce(DataFrame.unionByName, named)


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie mean ratings in 30 bins."""
    return PR.histogram(PR.movie_mean_rating(_train(spark, data_dir)), "mean_rating", 30)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user in 30 bins."""
    return PR.histogram(PR.user_rating_count(_train(spark, data_dir)), "n_u", 30)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """User mean ratings in 30 bins."""
    return PR.histogram(PR.user_mean_rating(_train(spark, data_dir)), "mean_rating", 30)


def age_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-age effects (one per age group, the null age included) in 30 bins."""
    train = with_movie_age(_train(spark, data_dir))
    ages = fit_group_effect(train, "movie_age", fit_mu(train))
    return PR.histogram(ages, "b", 30)


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised movie effects in 10 bins."""
    model = fit_bias_model(_train(spark, data_dir), 0.0, None)
    return PR.histogram(model.movie_effects, "b_i", 10)


def rating_matrix_tiles(spark: SparkSession, data_dir: str, w: int = 1, h: int = 1) -> DataFrame:
    """User by movie tiles of the training matrix with counts and means."""
    return PR.rating_matrix_tiles(_train(spark, data_dir), w, h)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six training rows in key order."""
    return PR.preview_rows(_train(spark, data_dir).select(*PREVIEW_COLUMNS), 6)


def rating_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row size, sparsity and spread of the training ratings."""
    return PR.rating_profile_summary(_train(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, coverage and moved rows of each split after repair."""
    return PR.split_summary(prepared_split(spark, data_dir).table)


def rating_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings per UTC year and month of rating."""
    return PR.rating_time_profile(_train(spark, data_dir))


def histogram_sql(values_sql: str, col: str, bins: int) -> str:
    """DuckDB statement of the histogram rule over ``values_sql``."""
    return f"""vals AS (SELECT round(CAST({col} AS DOUBLE), 6) AS x FROM ({values_sql}) WHERE {col} IS NOT NULL),
bounds AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins}.0 AS w FROM vals),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / w) AS BIGINT) + 1, {bins}) END AS bin
           FROM vals, bounds),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS lower, lo + b.bin * w AS upper,
  coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range(1, {bins + 1})) b CROSS JOIN bounds
LEFT JOIN counts c ON b.bin = c.bin WHERE lo IS NOT NULL"""


_W = "WITH " + PREPARE_CTES + ", "

MOVIE_MEAN_RATING_SQL = (
    "WITH " + PREPARE_CTES
    + "SELECT movie_id, count(*) AS n_i, avg(rating) AS mean_rating FROM train GROUP BY movie_id"
)
USER_RATING_COUNT_SQL = (
    "WITH " + PREPARE_CTES + "SELECT user_id, count(*) AS n_u FROM train GROUP BY user_id"
)
USER_MEAN_RATING_SQL = (
    "WITH " + PREPARE_CTES
    + "SELECT user_id, count(*) AS n_u, avg(rating) AS mean_rating FROM train GROUP BY user_id"
)
RATING_HISTOGRAM_SQL = _W + histogram_sql("SELECT rating FROM train", "rating", 30)
MOVIE_MEAN_HISTOGRAM_SQL = _W + histogram_sql(
    "SELECT avg(rating) AS m FROM train GROUP BY movie_id", "m", 30
)
USER_ACTIVITY_HISTOGRAM_SQL = _W + histogram_sql(
    "SELECT count(*) AS m FROM train GROUP BY user_id", "m", 30
)
USER_MEAN_HISTOGRAM_SQL = _W + histogram_sql(
    "SELECT avg(rating) AS m FROM train GROUP BY user_id", "m", 30
)
MOVIE_EFFECT_HISTOGRAM_SQL = _W + histogram_sql(
    "SELECT avg(rating - mu) AS m FROM train, mu GROUP BY movie_id", "m", 10
)
# Rows repeated once per listed genre, then profiled like any others.
RATING_PROFILES_GENRE_WEIGHTED_SQL = _W + """repeated AS (
  SELECT t.* FROM (SELECT *, CASE WHEN genres IS NULL OR genres = '' THEN 1 ELSE len(string_split(genres, '|')) END AS w
                   FROM train) t, range(1, 100) copy(k) WHERE k <= w)
""" + " UNION ALL ".join(
    f"SELECT '{profile}' AS profile, * FROM (WITH {histogram_sql(values, 'x', 30)})"
    for profile, values in {
        "rating": "SELECT rating AS x FROM repeated",
        "movie_mean": "SELECT avg(rating) AS x FROM repeated GROUP BY movie_id",
        "user_activity": "SELECT count(*) AS x FROM repeated GROUP BY user_id",
        "user_mean": "SELECT avg(rating) AS x FROM repeated GROUP BY user_id",
    }.items()
)
AGE_EFFECT_HISTOGRAM_SQL = (
    AGE_EFFECT_SQL.split("\nSELECT h.user_id")[0]
    + ", "
    + histogram_sql("SELECT b_a FROM ages", "b_a", 30)
)
RATING_MATRIX_TILES_SQL = (
    "WITH " + PREPARE_CTES
    + "SELECT user_id AS user_tile, movie_id AS movie_tile, count(*) AS n, avg(rating) AS mean_rating "
    "FROM train GROUP BY 1, 2"
)
PREVIEW_ROWS_SQL = (
    "WITH " + PREPARE_CTES
    + "SELECT user_id, movie_id, rating, ts, title, genres FROM train ORDER BY user_id, movie_id LIMIT 6"
)
RATING_PROFILE_SUMMARY_SQL = (
    "WITH " + PREPARE_CTES
    + """SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
  count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id))::DOUBLE AS density,
  avg(rating) AS mu, stddev_pop(rating) AS sd_rating,
  avg(CASE WHEN rating - floor(rating) = 0.5 THEN 1.0 ELSE 0.0 END) AS share_half FROM train"""
)
SPLIT_SUMMARY_SQL = (
    "WITH " + PREPARE_CTES
    + """SELECT split, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
  sum(CASE WHEN moved AND split = 'train' THEN 1 ELSE 0 END) AS n_moved
FROM train_holdout GROUP BY split"""
)
RATING_TIME_PROFILE_SQL = (
    "WITH " + PREPARE_CTES
    + """SELECT strftime(epoch_ms(ts * 1000), '%Y') AS rating_year, strftime(epoch_ms(ts * 1000), '%m') AS rating_month,
  count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY 1, 2"""
)

