"""Jobs that read the rating feed as a stream and return the tables they maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.models import SHARED_PENALTY
from reelrank.plans.prepare import CURRENT_RATINGS_SQL, PREPARE_CTES
from reelrank.sources.tables import table_path
from reelrank.store import Store
from reelrank.streaming.feed import CurrentRatingsStream, DailyCountsStream, read_feed


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "rating_events*"))


def _current(spark: SparkSession, data_dir: str, **options) -> CurrentRatingsStream:
    job = CurrentRatingsStream(spark, Store.for_run(spark, "stream-current").root, **options)
    job.run(_feed(spark, data_dir))
    return job


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid rating of every user and movie, kept from the feed."""
    return _current(spark, data_dir).current_ratings()


def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's current number of ratings and their mean."""
    return _current(spark, data_dir, keep_stats=True).movie_stats()


def stream_bias_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie and user effects, refitted as ratings arrive."""
    return _current(spark, data_dir, refit_lambda=SHARED_PENALTY).latest_effects()


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per day on which they were given, on time and late."""
    job = DailyCountsStream(spark, Store.for_run(spark, "stream-daily").root)
    job.run(_feed(spark, data_dir))
    return job.daily_counts()


# DuckDB statements of the final tables.

STREAM_CURRENT_RATINGS_SQL = CURRENT_RATINGS_SQL

STREAM_MOVIE_RATING_STATS_SQL = (
    "WITH " + PREPARE_CTES + "SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating "
    "FROM current_ratings GROUP BY movie_id"
)

STREAM_DAILY_RATING_COUNTS_SQL = (
    "WITH " + PREPARE_CTES + """, given AS (
  SELECT DISTINCT user_id, movie_id, rating, ts, received_at,
    CAST(to_timestamp(ts)::DATE AS DATE) AS day
  FROM validated WHERE reject_reason IS NULL)
SELECT day,
  count(*) FILTER (WHERE epoch(received_at) < epoch(day) + 8 * 86400) AS n_on_time,
  count(*) FILTER (WHERE epoch(received_at) >= epoch(day) + 8 * 86400) AS n_late
FROM given GROUP BY day"""
)

STREAM_BIAS_MODEL_REFRESH_SQL = (
    "WITH " + PREPARE_CTES + """, total AS (SELECT avg(rating) AS m, count(*) AS n FROM current_ratings),
mov AS (SELECT movie_id, count(*) AS n, sum(rating - m) / (count(*) + 4.9) AS b_i
  FROM current_ratings, total GROUP BY movie_id),
usr AS (SELECT c.user_id, count(*) AS n, sum(c.rating - m - b_i) / (count(*) + 4.9) AS b_u
  FROM current_ratings c JOIN mov USING (movie_id), total GROUP BY c.user_id)
SELECT 'movie' AS side, movie_id AS id, n, b_i AS effect FROM mov
UNION ALL SELECT 'user', user_id, n, b_u FROM usr
UNION ALL SELECT 'mu', NULL, n, m FROM total"""
)
