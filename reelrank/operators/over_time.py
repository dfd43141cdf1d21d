"""How ratings move over time: sittings of a user and shifts in a movie's reception."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.time import utc_date

#: A rating this many seconds or more after the user's last one starts a new sitting.
SITTING_GAP = 1800
SECONDS_PER_HOUR = 3600.0
#: A cut must explain this many times the variance of the movie's ratings.
LEAST_GAIN = 12.0
#: Gains this close count as equal.
CLOSE = 1e-9


def rating_sessions(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each user's ratings in sittings, with how mild or harsh the user was and became.

    ``events`` are accepted feed rows; equal rows count once. An offset is a rating
    minus its movie's mean in ``ratings``. ``drift`` is the slope of the offsets
    over the hours since the sitting began, null if all came at the same second.
    """
    means = ratings.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    rows = events.distinct().join(means, "movie_id")
    of_user = Window.partitionBy("user_id").orderBy("ts")
    gap = F.col("ts") - F.lag("ts").over(of_user)
    begins = rows.withColumn("begin", F.when(gap.isNull() | (gap >= SITTING_GAP), F.col("ts")))
    sittings = begins.withColumn("first_ts", F.max("begin").over(of_user))
    offset, hours = F.col("rating") - F.col("movie_mean"), (F.col("ts") - F.col("first_ts")) / SECONDS_PER_HOUR
    return sittings.groupBy("user_id", "first_ts").agg(
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n"),
        F.round(F.avg(offset), 6).alias("mean_offset"),
        F.round(F.when(F.max("ts") > F.min("first_ts"), F.regr_slope(offset, hours)), 6).alias("drift"),
    ).select("user_id", "first_ts", "last_ts", "n", "mean_offset", "drift")


def cut_points(count: np.ndarray, stars: np.ndarray, least_gain: float) -> list[int]:
    """Where to cut a run of days so that each stretch has one mean: starts of all stretches.

    ``count`` and ``stars`` are the days' numbers and sums of ratings. A stretch is
    cut where that explains most, the earliest day among equals, until no cut
    explains more than ``least_gain``.
    """
    counts, sums = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(stars))
    starts, waiting = [], [(0, len(count))]
    while waiting:
        begin, end = waiting.pop()
        inner = np.arange(begin + 1, end)
        before, after = counts[inner] - counts[begin], counts[end] - counts[inner]
        apart = (sums[inner] - sums[begin]) / before - (sums[end] - sums[inner]) / after
        gains = before * after / (before + after) * apart**2
        best = gains.max(initial=0)
        if best > least_gain + CLOSE:
            cut = int(inner[np.argmax(gains >= best - CLOSE)])
            waiting += [(begin, cut), (cut, end)]
        else:
            starts.append(begin)
    return sorted(starts)


def _stretches(days: pa.Table) -> pa.Table:
    days = days.sort_by("date")
    count, stars, squares = (days[c].to_numpy() for c in ("n", "stars", "squares"))
    variance = squares.sum() / count.sum() - (stars.sum() / count.sum()) ** 2
    starts = np.array(cut_points(count, stars, LEAST_GAIN * variance))
    last = np.append(starts[1:], len(count)) - 1
    n = np.add.reduceat(count, starts)
    return pa.table(
        {
            "movie_id": days["movie_id"].take(pa.array(starts)),
            "stretch": np.arange(1, len(starts) + 1, dtype=np.int32),
            "first_date": days["date"].take(pa.array(starts)),
            "last_date": days["date"].take(pa.array(last)),
            "n": n,
            "mean_rating": np.add.reduceat(stars, starts) / n,
        }
    )


def movie_rating_shifts(ratings: DataFrame) -> DataFrame:
    """Each movie's stretches of time between which its mean rating shifted.

    Ratings are added up by day first, so a movie's group has a row per day at most,
    however often it was rated.
    """
    days = ratings.groupBy("movie_id", utc_date(F.col("ts")).alias("date")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars"), F.sum(F.col("rating") ** 2).alias("squares")
    )
    schema = "movie_id long, stretch int, first_date date, last_date date, n long, mean_rating double"
    return days.groupBy("movie_id").applyInArrow(_stretches, schema)
