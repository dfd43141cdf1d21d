"""Jobs that estimate per-movie statistics with mergeable sketches.

They answer dashboard questions (how many people rated a movie, its median
rating, the most rated movies) at a fraction of the memory of exact
answers, with errors bounded as described in ``operators.approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import approx
from reelrank.operators.cleaning import accepted_rating_events
from reelrank.plans.prepare import prepared_split
from reelrank.sources.tables import rating_events


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per movie over the accepted feed rows."""
    return approx.approx_distinct_users(accepted_rating_events(rating_events(spark, data_dir)))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and approximate median and 90th percentile per movie."""
    return approx.approx_quantiles(prepared_split(spark, data_dir).ratings)


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most rated movies of R with approximate counts."""
    pairs = prepared_split(spark, data_dir).ratings.select("user_id", "movie_id")
    return approx.approx_top_movies(pairs, 20)
