"""Testing the movie and user effects model as a live service meets it.

For each calendar year the model is fitted on the ratings that had arrived when the
year began, and predicts the ratings given in it. Late deliveries and later changes
of mind never reach an earlier fit.

All years are fitted together. A rating is known from the first year that begins
after its arrival until a newer one of the same pair is, so it is kept once with that
span of years. Movies' effects of all years come from counts by span. Ratings then meet
them in one shuffle by user, and a task works out its users' effects and errors in every
year over arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.time import utc_year
from reelrank.operators.bias import shrunk
from reelrank.operators.cleaning import accepted_rating_events
from reelrank.operators.fold_fits import whole_users
from reelrank.operators.metrics import rmse_from_sums
from reelrank.operators.tuning import with_movies_by_user
from reelrank.store import Store

NO_END = 10_000
ERRORS = "year int, n_scored long, mean_sse double, sse double"


def known_and_tested(accepted: DataFrame) -> DataFrame:
    """Ratings as they were known, and as they are tested: ``user_id, movie_id, rating, known_from, known_to``.

    A known rating was the newest of its pair at the start of the years from
    ``known_from`` up to ``known_to``. A test row has its own year as both.
    """
    # Dealt by pair once, for all that follows.
    events = accepted.select("user_id", "movie_id", "rating", "ts", "received_at").repartition("user_id", "movie_id")
    newest = F.max(F.struct("ts", "received_at", "rating")).alias("best")
    arrived = utc_year(F.unix_seconds("received_at")) + 1
    pair = Window.partitionBy("user_id", "movie_id").orderBy("known_from")
    known = events.groupBy("user_id", "movie_id", arrived.alias("known_from")).agg(newest).select(
        "user_id",
        "movie_id",
        F.max("best").over(pair)["rating"].alias("rating"),
        "known_from",
        F.coalesce(F.lead("known_from").over(pair), F.lit(NO_END)).alias("known_to"),
    )
    tested = events.groupBy("user_id", "movie_id", utc_year(F.col("ts")).alias("year")).agg(newest)
    return known.unionByName(
        tested.select("user_id", "movie_id", "best.rating", F.col("year").alias("known_from"), F.col("year").alias("known_to"))
    )


def _by_year(value: str, years: list[int]) -> Column:
    """Sums of ``value`` over what was known at the start of each year."""
    known = [(F.col("known_from") <= y) & (F.col("known_to") > y) for y in years]
    return F.array(*[F.sum(F.when(k, F.col(value)).otherwise(F.lit(0))) for k in known]).alias(value)


def _user_errors(batches: Iterable[pa.RecordBatch], years: list[int], mu: np.ndarray, penalty: float) -> Iterator[pa.RecordBatch]:
    """``ERRORS`` of the test rows of each year; ``b_i`` is NaN in years that know no rating of the movie."""
    scored, errors = np.zeros(len(years), np.int64), np.zeros((2, len(years)))
    for rows in whole_users(batches):
        user, rating, begin, end = (rows.column(c).to_numpy() for c in ("user_id", "rating", "known_from", "known_to"))
        b_i = rows.column("b_i").flatten().to_numpy().reshape(-1, len(years)).T
        starts = np.flatnonzero(np.append(True, user[1:] != user[:-1]))
        number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(user))))
        tested = begin == end
        for k, year in enumerate(years):
            tests = np.flatnonzero(tested & (begin == year))
            if not len(tests):
                continue
            asked = np.zeros(len(starts), bool)
            asked[number[tests]] = True
            known = np.flatnonzero((begin <= year) & (end > year) & asked[number])
            n_u = np.bincount(number[known], minlength=len(starts))
            above = np.bincount(number[known], rating[known] - mu[k] - b_i[k, known], len(starts))
            b_u = above / np.where(n_u > 0, n_u + penalty, 1.0)
            tests = tests[(n_u[number[tests]] > 0) & ~np.isnan(b_i[k, tests])]
            left = rating[tests] - mu[k]
            scored[k] += len(tests)
            errors[0, k] += (left**2).sum()
            errors[1, k] += ((left - b_i[k, tests] - b_u[number[tests]]) ** 2).sum()
    columns = [np.array(years, np.int32), scored, *errors]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["year", "n_scored", "mean_sse", "sse"])


def yearly_backtest(events: DataFrame, penalty: float, store: Store) -> DataFrame:
    """One row per year with ratings: sizes of training and test, and the errors of the mean and of the model.

    ``events`` is the raw rating feed. Test rows whose user or movie has no training
    row aren't scored; without scored rows both errors are null.
    """
    spark = events.sparkSession
    rows = store.write(known_and_tested(accepted_rating_events(events)), "known_and_tested")
    tests = rows.where("known_from = known_to").groupBy("known_from").count().orderBy("known_from").collect()
    years = [r["known_from"] for r in tests]
    sizes = "year int, n_train long, n_test long"
    if not years:
        return spark.createDataFrame([], f"{sizes}, n_scored long, mean_rmse double, rmse double")

    spans = rows.where("known_from < known_to").groupBy("movie_id", "known_from", "known_to")
    spans = spans.agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    sums = [_by_year("n", years), _by_year("stars", years)]
    n_train, stars = spans.agg(*sums).first()
    mu = np.array([s / n if n else np.nan for n, s in zip(n_train, stars)])
    n_i, above = F.col("n"), F.col("stars")
    b_i = [
        F.when(n_i[k] > 0, shrunk(above[k] - n_i[k] * F.lit(float(mu[k])), n_i[k], penalty)).otherwise(F.lit(float("nan")))
        for k in range(len(years))
    ]
    movies = spans.groupBy("movie_id").agg(*sums).select("movie_id", F.array(*b_i).alias("b_i"))

    asked = with_movies_by_user(rows.where("user_id IS NOT NULL AND movie_id IS NOT NULL"), movies)
    errors = asked.mapInArrow(lambda batches: _user_errors(batches, years, mu, penalty), ERRORS)
    errors = errors.groupBy("year").agg(*[F.sum(c).alias(c) for c in ("n_scored", "mean_sse", "sse")])
    found = spark.createDataFrame([(y, n, r["count"]) for y, n, r in zip(years, n_train, tests)], sizes)
    return found.join(F.broadcast(errors), "year", "left").select(
        "year",
        "n_train",
        "n_test",
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        rmse_from_sums(F.col("mean_sse"), F.col("n_scored")).alias("mean_rmse"),
        rmse_from_sums(F.col("sse"), F.col("n_scored")).alias("rmse"),
    )


def yearly_backtest_sql(prepare_ctes: str, penalty: float) -> str:
    """DuckDB statement of ``yearly_backtest`` that builds every year's training rows anew."""
    return f"""WITH {prepare_ctes},
accepted AS (SELECT *, CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year FROM validated WHERE reject_reason IS NULL),
years AS (SELECT DISTINCT year FROM accepted),
known AS (
  SELECT y.year, user_id, movie_id, rating FROM years y JOIN accepted a
    ON epoch(received_at) < epoch(make_timestamp(y.year, 1, 1, 0, 0, 0))
  QUALIFY row_number() OVER (PARTITION BY y.year, user_id, movie_id
    ORDER BY ts DESC, received_at DESC, rating DESC) = 1),
tests AS (
  SELECT year, user_id, movie_id, rating FROM accepted
  QUALIFY row_number() OVER (PARTITION BY year, user_id, movie_id
    ORDER BY ts DESC, received_at DESC, rating DESC) = 1),
means AS (SELECT year, avg(rating) AS mean, count(*) AS n_train FROM known GROUP BY year),
by_movie AS (SELECT year, movie_id, sum(rating - mean) / (count(*) + {penalty}) AS b_i
             FROM known JOIN means USING (year) GROUP BY year, movie_id),
by_user AS (SELECT year, user_id, sum(rating - mean - b_i) / (count(*) + {penalty}) AS b_u
            FROM known JOIN means USING (year) JOIN by_movie USING (year, movie_id) GROUP BY year, user_id),
predicted AS (
  SELECT t.year, rating, n_train, CASE WHEN b_i + b_u IS NOT NULL THEN mean END AS mean, mean + b_i + b_u AS prediction
  FROM tests t LEFT JOIN means USING (year) LEFT JOIN by_movie USING (year, movie_id)
  LEFT JOIN by_user USING (year, user_id))
SELECT year, coalesce(any_value(n_train), 0) AS n_train, count(*) AS n_test, count(prediction) AS n_scored,
  sqrt(avg((rating - mean) ^ 2)) AS mean_rmse, sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM predicted GROUP BY year"""
