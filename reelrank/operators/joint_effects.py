"""Movie, user, movie-age and genre effects fitted together.

A rating is predicted as ``mu`` plus the effects of its movie, user and age and the
mean of the effects of its movie's genres. All effects minimise one penalised sum of
squares, so none is settled before another.

The normal equations are solved by conjugate gradients and never built. Three things
keep the work small:

- A movie's effect and its genres' are fitted as one sum, and the genres only enter
  the penalty. Otherwise both would explain the same ratings, and the solver would
  take very many steps to tell them apart.
- User effects follow from all others, user by user. Ratings are stored as one row
  per user, so they are worked out where the ratings are, and a step is one scan
  without a shuffle of ratings.
- What is left has one number for each movie, age and genre. Only such vectors pass
  between the driver and the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import NO_GENRES, genre_list
from reelrank.operators.factorization import id_dictionary
from reelrank.store import Store

#: The solver stops when the gradient has shrunk by this factor.
TOLERANCE = 1e-9
MOST_STEPS = 500
#: Movies whose vector the driver and every task hold; more than any catalogue has.
MOST_MOVIES = 20_000_000


@dataclass
class JointEffects:
    """The fitted effects: ``b_i``, ``b_u``, ``b_a`` and ``b_g`` by id, and ``movie_total = b_i`` plus its genres' mean."""

    mu: float
    movies: DataFrame
    users: DataFrame
    ages: DataFrame
    genres: DataFrame
    steps: int

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``: null for an unseen user or movie, an age effect of 0 for an unseen age."""
        ages = self.ages.select(F.col("movie_age").alias("_age"), "b_a")
        known = rows.join(self.movies.select("movie_id", "movie_total"), "movie_id", "left").join(
            self.users, "user_id", "left"
        )
        known = known.join(F.broadcast(ages), F.col("movie_age").eqNullSafe(F.col("_age")), "left")
        total = F.lit(self.mu) + F.col("movie_total") + F.col("b_u") + F.coalesce("b_a", F.lit(0.0))
        return known.select(*[rows[c] for c in rows.columns], total.alias("prediction"))


@dataclass
class UserRows:
    """Training rows of a batch of users, one user after another."""

    start: np.ndarray
    count: np.ndarray
    movie: np.ndarray
    age: np.ndarray
    rating: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> UserRows:
        rows = batch.column("rows")
        start = rows.offsets.to_numpy()
        fields = rows.flatten().flatten()
        return cls(start[:-1] - start[0], np.diff(start), *[f.to_numpy(zero_copy_only=False) for f in fields])

    def user_effects(self, left: np.ndarray, penalty: float) -> np.ndarray:
        return np.add.reduceat(left, self.start) / (self.count + penalty)


def _sum_over_users(by_user: DataFrame, shared, movies: int, ages: int, penalty: float) -> np.ndarray:
    """For each movie and age, the sum of its rows' values after the users' effects on these are taken off.

    ``shared`` holds a value for each movie and age, which add up to a row's value;
    without it a row's value is its rating.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(movies + ages)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = UserRows.of(batch)
            value = rows.rating if shared is None else shared.value[rows.movie] + shared.value[movies + rows.age]
            left = value - np.repeat(rows.user_effects(value, penalty), rows.count)
            sums[:movies] += np.bincount(rows.movie, left, movies)
            sums[movies:] += np.bincount(rows.age, left, ages)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["at", "part"])

    parts = by_user.select("rows").mapInArrow(add_up, "at long, part double")
    found = parts.groupBy("at").agg(F.sum("part").alias("part")).toArrow()
    total = np.zeros(movies + ages)
    total[found["at"].to_numpy()] = found["part"].to_numpy()
    return total


def fit_joint_effects(train: DataFrame, catalog: DataFrame, mu: float, penalty: float, store: Store) -> JointEffects:
    """Fit all effects to ``train`` (``user_id, movie_id, rating, movie_age``), each penalised by ``penalty``.

    A null age is an age of its own. Genres are the distinct texts that ``catalog``
    lists for a movie; a movie outside it has the genre for missing lists. A user's
    rows must fit one task: there is one for each movie at most.
    """
    spark = train.sparkSession
    index = id_dictionary(train, "movie_id")
    listed = F.array_distinct(genre_list(F.col("genres")))
    index = store.write(
        index.join(catalog.select(F.col("movie_id").alias("id"), listed.alias("listed")), "id", "left").select(
            "id", "idx", F.coalesce("listed", F.array(F.lit(NO_GENRES))).alias("listed")
        ),
        "movies",
    )
    movies = index.count()
    if movies > MOST_MOVIES:
        raise ValueError(f"{movies} movies are too many to hold a number for each in every task")
    ages = [r[0] for r in train.select("movie_age").distinct().collect()]  # years, a few hundred at most
    age_index = spark.createDataFrame(list(enumerate(ages)), "age int, years int")
    rows = train.join(index.select(F.col("id").alias("movie_id"), "idx"), "movie_id").join(
        F.broadcast(age_index), F.col("movie_age").eqNullSafe(F.col("years"))
    )
    row = F.struct("idx", "age", (F.col("rating") - F.lit(mu)).alias("rating"))
    by_user = store.write(rows.groupBy("user_id").agg(F.collect_list(row).alias("rows")), "ratings_by_user")

    # The movies' genres as a sparse matrix, whose rows add up to one.
    entries = index.select("idx", F.size("listed").alias("among"), F.explode("listed").alias("genre")).toArrow()
    genres, genre = np.unique(entries["genre"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    movie, share = entries["idx"].to_numpy(), 1.0 / entries["among"].to_numpy()
    known = movies + len(ages)

    def normal_product(x: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(x[:known])
        product = np.append(_sum_over_users(by_user, shared, movies, len(ages), penalty), np.zeros(len(genres)))
        shared.destroy()
        own = x[:movies] - np.bincount(movie, share * x[known + genre], movies)
        product[:movies] += penalty * own
        product[movies:] += penalty * x[movies:]
        product[known:] -= penalty * np.bincount(genre, share * own[movie], len(genres))
        return product

    counts = by_user.select(F.explode("rows").alias("row")).groupBy("row.idx", "row.age").count().toArrow()
    scale = np.concatenate(
        [
            np.bincount(counts["idx"].to_numpy(), counts["count"].to_numpy(), movies),
            np.bincount(counts["age"].to_numpy(), counts["count"].to_numpy(), len(ages)),
            np.bincount(genre, share**2, len(genres)) * penalty,
        ]
    ) + penalty

    solution = np.zeros(known + len(genres))
    left = np.append(_sum_over_users(by_user, None, movies, len(ages), penalty), np.zeros(len(genres)))
    way = scaled = left / scale
    size = first = left @ scaled
    steps = 0
    while size > TOLERANCE**2 * first and steps < MOST_STEPS:
        product = normal_product(way)
        length = size / (way @ product)
        solution, left = solution + length * way, left - length * product
        scaled = left / scale
        before, size = size, left @ scaled
        way = scaled + (size / before) * way
        steps += 1

    of_genres = np.bincount(movie, share * solution[known + genre], movies)
    totals = pa.table({"idx": np.arange(movies, dtype=np.int32), "movie_total": solution[:movies], "of_genres": of_genres})
    totals = index.drop("listed").join(spark.createDataFrame(totals), "idx")
    shared = spark.sparkContext.broadcast(solution[:known])

    def user_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = UserRows.of(batch)
                left = rows.rating - shared.value[rows.movie] - shared.value[movies + rows.age]
                effects = pa.array(rows.user_effects(left, penalty))
                yield pa.RecordBatch.from_arrays([batch.column("user_id"), effects], ["user_id", "b_u"])

    age_effects = list(zip(ages, solution[movies:known].tolist()))
    genre_effects = list(zip(genres.tolist(), solution[known:].tolist()))
    own = (F.col("movie_total") - F.col("of_genres")).alias("b_i")
    return JointEffects(
        mu,
        store.write(totals.select(F.col("id").alias("movie_id"), own, "movie_total"), "movie_effects"),
        store.write(by_user.mapInArrow(user_effects, "user_id long, b_u double"), "user_effects"),
        store.write(spark.createDataFrame(age_effects, "movie_age int, b_a double").coalesce(1), "age_effects"),
        store.write(spark.createDataFrame(genre_effects, "genre string, b_g double").coalesce(1), "genre_effects"),
        steps,
    )
