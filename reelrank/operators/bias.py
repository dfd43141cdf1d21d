"""Global-mean, movie and user bias models.

With ``r`` a training rating, ``w`` its weight (1 unless a weight column is
given) and lambda the penalties::

    mu  = sum(w r) / sum(w)
    b_i = sum over the movie's rows of w (r - mu)       / (sum(w) + lambda_i)
    b_u = sum over the user's rows  of w (r - mu - b_i) / (sum(w) + lambda_u)
    prediction = mu + b_i + b_u

The fit is one pass, movie first and user second, with no iteration.
lambda = 0 gives plain means; a missing term is zero.

Everything reduces to a few sufficient statistics: per movie the centred
sum ``s`` and weight ``n_i``; per user the weight ``n_u`` and, for every
distinct movie penalty, ``t = sum w (r - mu - s / (n_i + lambda_i))``. Any
number of penalty pairs is therefore fitted with one movie aggregate and one
user aggregate, and scored with one pass over the rows to predict. Effect
tables stay distributed; only the scalar ``mu`` reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Penalty:
    """A model setting: ``None`` drops that effect, a number is its penalty."""

    lambda_i: float | None = 0.0
    lambda_u: float | None = 0.0


def _weight(weight_col: str | None) -> Column:
    return F.col(weight_col) if weight_col else F.lit(1)


def fit_mu(train: DataFrame, weight_col: str | None = None) -> float | None:
    """The (weighted) mean training rating as a driver-side scalar."""
    w = _weight(weight_col)
    if weight_col is None:
        row = train.agg(F.avg("rating").alias("mu")).first()
    else:
        row = train.agg((F.sum(w * F.col("rating")) / F.sum(w)).alias("mu")).first()
    return None if row["mu"] is None else float(row["mu"])


def movie_stats(train: DataFrame, mu: float, weight_col: str | None = None) -> DataFrame:
    """Per movie: ``n_i`` (weight) and ``s``, the weighted centred sum."""
    w = _weight(weight_col)
    return train.groupBy("movie_id").agg(
        F.sum(w).cast("long").alias("n_i"),
        F.sum(w * (F.col("rating") - F.lit(mu))).alias("s"),
    )


def shrunk(total: Column, n: Column, lam: float) -> Column:
    """``total / (n + lam)``; used for every effect."""
    return total / (n + F.lit(float(lam)))


def _tag(lam: float) -> str:
    return f"{lam:.6f}".replace(".", "_").replace("-", "m")


def user_stats(
    train: DataFrame,
    mu: float,
    movies: DataFrame,
    lambdas_i: list[float | None],
    weight_col: str | None = None,
) -> DataFrame:
    """Per user: ``n_u`` and one sum ``t_<lambda_i>`` per movie penalty.

    ``None`` in ``lambdas_i`` means no movie effect (``t = sum w (r - mu)``).
    """
    w = _weight(weight_col)
    joined = train.join(movies.select("movie_id", "n_i", "s"), "movie_id", "left")
    sums = [F.sum(w).cast("long").alias("n_u")]
    for lam in dict.fromkeys(lambdas_i):
        resid = F.col("rating") - F.lit(mu)
        name = "t_none"
        if lam is not None:
            resid = resid - shrunk(F.col("s"), F.col("n_i"), lam)
            name = f"t_{_tag(lam)}"
        sums.append(F.sum(w * resid).alias(name))
    return joined.groupBy("user_id").agg(*sums)


def _t_col(lambda_i: float | None) -> str:
    return "t_none" if lambda_i is None else f"t_{_tag(lambda_i)}"


@dataclass
class BiasFit:
    """Sufficient statistics for a set of penalty pairs, fitted together."""

    mu: float | None
    movies: DataFrame
    users: DataFrame
    penalties: list[Penalty]

    def b_i(self, p: Penalty) -> Column:
        if p.lambda_i is None:
            return F.lit(0.0)
        return shrunk(F.col("s"), F.col("n_i"), p.lambda_i)

    def b_u(self, p: Penalty) -> Column:
        if p.lambda_u is None:
            return F.lit(0.0)
        return shrunk(F.col(_t_col(p.lambda_i)), F.col("n_u"), p.lambda_u)

    def with_stats(self, rows: DataFrame) -> DataFrame:
        """Attach movie and user statistics to ``rows`` (left joins)."""
        return rows.join(self.movies, "movie_id", "left").join(self.users, "user_id", "left")

    def prediction(self, p: Penalty) -> Column:
        pred = F.lit(self.mu)
        if p.lambda_i is not None:
            pred = pred + self.b_i(p)
        if p.lambda_u is not None:
            pred = pred + self.b_u(p)
        return pred


def fit_penalties(
    train: DataFrame,
    penalties: list[Penalty],
    weight_col: str | None = None,
    mu: float | None = None,
) -> BiasFit:
    """Fit every penalty pair in ``penalties`` from one pair of aggregates."""
    cols = ["user_id", "movie_id", "rating"] + ([weight_col] if weight_col else [])
    rows = train.select(*cols)
    if mu is None:
        mu = fit_mu(rows, weight_col)
    movies = movie_stats(rows, mu, weight_col)
    users = user_stats(rows, mu, movies, [p.lambda_i for p in penalties], weight_col)
    return BiasFit(mu, movies, users, list(penalties))


@dataclass
class BiasModel:
    """One fitted bias model: ``mu`` plus movie and user effect tables.

    ``movie_effects`` has ``movie_id, n_i, b_i``; ``user_effects`` has
    ``user_id, n_u, b_u``. Either may be ``None`` when the model omits it.
    """

    mu: float | None
    movie_effects: DataFrame | None
    user_effects: DataFrame | None
    penalty: Penalty

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``b_i``, ``b_u`` and ``prediction`` to ``rows``.

        An unseen movie or user gives a null effect and a null prediction;
        predictions are not clipped to the star scale.
        """
        out = rows
        pred = F.lit(self.mu)
        if self.movie_effects is not None:
            out = out.join(self.movie_effects.select("movie_id", "b_i"), "movie_id", "left")
            pred = pred + F.col("b_i")
        if self.user_effects is not None:
            out = out.join(self.user_effects.select("user_id", "b_u"), "user_id", "left")
            pred = pred + F.col("b_u")
        return out.withColumn("prediction", pred)

    def save(self, store, name: str) -> "BiasModel":
        """Write the effect tables (and ``mu``) and return the stored model."""
        spark = store.spark
        spark.createDataFrame([(self.mu,)], "mu double").write.mode("overwrite").parquet(
            store.path(f"{name}/mu")
        )
        movies = users = None
        if self.movie_effects is not None:
            movies = store.write(self.movie_effects, f"{name}/movie_effects")
        if self.user_effects is not None:
            users = store.write(self.user_effects, f"{name}/user_effects")
        return BiasModel(self.mu, movies, users, self.penalty)


def fit_bias_model(
    train: DataFrame,
    lambda_i: float | None = 0.0,
    lambda_u: float | None = 0.0,
    weight_col: str | None = None,
    mu: float | None = None,
) -> BiasModel:
    """Fit one bias model; ``None`` for a penalty omits that effect."""
    p = Penalty(lambda_i, lambda_u)
    fit = fit_penalties(train, [p], weight_col, mu)
    movies = users = None
    if lambda_i is not None:
        movies = fit.movies.select("movie_id", "n_i", fit.b_i(p).alias("b_i"))
    if lambda_u is not None:
        users = fit.users.select("user_id", "n_u", fit.b_u(p).alias("b_u"))
    return BiasModel(fit.mu, movies, users, p)


def fit_group_effect(
    train: DataFrame, group_col: str, mu: float, weight_col: str | None = None
) -> DataFrame:
    """``b = mean(r) - mu`` per value of ``group_col``; null forms a group."""
    w = _weight(weight_col)
    return train.groupBy(group_col).agg(
        F.sum(w).cast("long").alias("n"),
        (F.sum(w * F.col("rating")) / F.sum(w) - F.lit(mu)).alias("b"),
    )
