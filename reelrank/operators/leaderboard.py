"""Scoring Models 1 to 8 together.

All eight models are settings of the bias estimator plus one age-effect
model, so they share statistics: one movie aggregate, one user aggregate
(with a column per distinct movie penalty), one age aggregate, then a single
pass over the holdout that computes every prediction and every model's
squared-error sum in one aggregate. The eight rows come out of one ``stack``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.time import utc_year
from reelrank.functions.titles import release_year
from reelrank.operators.bias import Penalty, fit_group_effect, fit_penalties
from reelrank.operators.metrics import rmse_columns, rmse_from_sums, squared_error

# Model numbers and names of the comparison table, in model order.
MODEL_NAMES = [
    (1, "Model 1: Simple overall average model"),
    (2, "Age Effect Model"),
    (3, "Movie Effect Model"),
    (4, "Movie + User Effects Model"),
    (5, "Regularized Movie Effect Model"),
    (6, "Regularized Movie + User Effect Model"),
    (7, "Regularized Movie + User Effect Model Version 2"),
    (8, "Regularized Movie + User Effect Model Version 3"),
]

# Penalties of the bias models 3 to 8: (movie penalty, user penalty), with
# None where the model has no such effect.
MODEL_PENALTIES = {
    3: Penalty(0.0, None),
    4: Penalty(0.0, 0.0),
    5: Penalty(2.2, None),
    6: Penalty(4.9, 4.9),
    7: Penalty(2.2, 5.0),
    8: Penalty(4.6, 5.0),
}

LEADERBOARD_SCHEMA = "model_no int, method string, rmse double, n_scored bigint"


def with_movie_age(rows: DataFrame) -> DataFrame:
    """Add ``movie_age``: UTC year of ``ts`` minus the title's release year.

    Rows that carry ``release_year`` don't have their titles parsed again.
    """
    released = F.col("release_year") if "release_year" in rows.columns else release_year(F.col("title"))
    return rows.withColumn("movie_age", (utc_year(F.col("ts")) - released).cast("int"))


def predict_with_models(
    train: DataFrame, holdout: DataFrame, weight_col: str | None = None
) -> tuple[DataFrame, dict[str, Column]]:
    """Holdout rows with the fitted statistics, and the prediction of each model as ``m1`` to ``m8``."""
    extra = [weight_col] if weight_col else []
    train_rows = with_movie_age(train).select("user_id", "movie_id", "rating", "movie_age", *extra)
    fit = fit_penalties(train_rows, list(MODEL_PENALTIES.values()), weight_col)
    mu = fit.mu
    ages = fit_group_effect(train_rows, "movie_age", mu, weight_col).select(
        F.col("movie_age").alias("_age"), F.col("b").alias("b_a")
    )
    scored = fit.with_stats(with_movie_age(holdout).select("user_id", "movie_id", "rating", "movie_age"))
    scored = scored.join(ages, scored["movie_age"].eqNullSafe(ages["_age"]), "left")
    preds = {"m1": F.lit(mu), "m2": F.lit(mu) + F.coalesce(F.col("b_a"), F.lit(0.0))}
    for no, pen in MODEL_PENALTIES.items():
        preds[f"m{no}"] = fit.prediction(pen)
    return scored, preds


def compare_models(
    train: DataFrame, holdout: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Holdout RMSE of Models 1 to 8 as ``model_no, method, rmse, n_scored``.

    ``train`` and ``holdout`` need ``user_id, movie_id, rating, ts, title``;
    with ``weight_col`` every training statistic is weighted by it.
    """
    scored, preds = predict_with_models(train, holdout, weight_col)
    sums = scored.agg(*rmse_columns(preds, F.col("rating")))
    names = dict(MODEL_NAMES)
    stack_args = []
    for no in sorted(names):
        stack_args += [
            F.lit(no),
            F.lit(names[no]),
            rmse_from_sums(F.col(f"m{no}_sse"), F.col(f"m{no}_n")),
            F.col(f"m{no}_n"),
        ]
    rows = sums.select(F.stack(F.lit(len(names)), *stack_args))
    return rows.toDF("model_no", "method", "rmse", "n_scored").select(
        F.col("model_no").cast("int"),
        "method",
        F.col("rmse").cast("double"),
        F.col("n_scored").cast("long"),
    )


def model_error_differences(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """How much every two models' squared errors differ on the holdout, and how sure that is.

    The standard error allows for related errors of one user. It needs only three
    sums per user and pair of models, so rows are read once and users stay apart.
    """
    scored, preds = predict_with_models(train, holdout)
    errors = scored.select("user_id", *[squared_error(F.col("rating"), p).alias(m) for m, p in preds.items()])
    pairs = list(combinations(sorted(no for no, _ in MODEL_NAMES), 2))
    of_user, total = [], []
    for a, b in pairs:
        name, difference = f"{a}_{b}", F.col(f"m{a}") - F.col(f"m{b}")
        of_user += [F.coalesce(F.sum(difference), F.lit(0.0)).alias(f"d_{name}"), F.count(difference).alias(f"n_{name}")]
        d, n = F.col(f"d_{name}"), F.col(f"n_{name}").cast("double")
        sums = {"d": d, "n": n, "dd": d * d, "dn": d * n, "nn": n * n}
        total.append(F.struct(*[F.sum(column).alias(part) for part, column in sums.items()]).alias(f"p_{name}"))
    sums = errors.groupBy("user_id").agg(*of_user).agg(*total)
    rows = [F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(f"p_{a}_{b}").alias("of")) for a, b in pairs]
    each = sums.select(F.explode(F.array(*rows)).alias("pair")).select("pair.model_a", "pair.model_b", "pair.of.*")
    n = F.coalesce("n", F.lit(0.0))
    mean = F.when(n > 0, F.col("d") / n)
    # The sum over users of (d - n * mean) squared.
    spread = F.greatest(F.col("dd") - 2 * mean * F.col("dn") + mean * mean * F.col("nn"), F.lit(0.0))
    return each.select(
        "model_a", "model_b", n.cast("long").alias("n"), mean.alias("mean_diff"),
        F.when(n > 0, F.sqrt(spread) / n).alias("std_err"),
    )


def predictions_sql(prepare_ctes: str, weighted: bool = False) -> str:
    """CTEs that end with ``preds``: each holdout row's user, rating and predictions ``p1`` to ``p8``.

    ``prepare_ctes`` must define ``train`` and ``holdout``. With ``weighted``
    each training row counts once per genre element.
    """
    from reelrank.functions.titles import release_year_sql

    w = (
        "CASE WHEN genres IS NULL OR genres = '' THEN 1 ELSE len(string_split(genres, '|')) END"
        if weighted
        else "1"
    )
    age = f"CAST(year(epoch_ms(ts * 1000)) - ({release_year_sql('title')}) AS INTEGER)"
    lams_i = sorted({p.lambda_i for p in MODEL_PENALTIES.values()})
    t_cols = ", ".join(
        f"sum(w * (rating - wmu.mu - s / (n_i + CAST({li} AS DOUBLE)))) AS t_{int(li * 10)}"
        for li in lams_i
    )
    preds = ["wmu.mu AS p1", "wmu.mu + coalesce(a.b_a, 0) AS p2"]
    for no, p in MODEL_PENALTIES.items():
        e = f"wmu.mu + s / (n_i + CAST({p.lambda_i} AS DOUBLE))"
        if p.lambda_u is not None:
            e += f" + t_{int(p.lambda_i * 10)} / (n_u + CAST({p.lambda_u} AS DOUBLE))"
        preds.append(f"{e} AS p{no}")
    return f"""WITH {prepare_ctes},
wtrain AS (SELECT user_id, movie_id, rating, {age} AS movie_age, {w} AS w FROM train),
wmu AS (SELECT sum(w * rating) / sum(w) AS mu FROM wtrain),
mstats AS (SELECT movie_id, sum(w) AS n_i, sum(w * (rating - wmu.mu)) AS s
           FROM wtrain, wmu GROUP BY movie_id),
ustats AS (SELECT user_id, sum(w) AS n_u, {t_cols}
           FROM wtrain JOIN mstats USING (movie_id), wmu GROUP BY user_id),
ages AS (SELECT movie_age, sum(w * rating) / sum(w) - any_value(wmu.mu) AS b_a
         FROM wtrain, wmu GROUP BY movie_age),
hrows AS (SELECT user_id, movie_id, rating, {age} AS movie_age FROM holdout),
preds AS (SELECT h.user_id, h.rating, {", ".join(preds)}
          FROM hrows h LEFT JOIN mstats USING (movie_id) LEFT JOIN ustats USING (user_id)
          LEFT JOIN ages a ON h.movie_age IS NOT DISTINCT FROM a.movie_age, wmu)
"""


def leaderboard_sql(prepare_ctes: str, weighted: bool = False) -> str:
    """DuckDB statement of ``compare_models``."""
    names = dict(MODEL_NAMES)
    rows = " UNION ALL ".join(
        f"SELECT {no} AS model_no, '{names[no]}' AS method, "
        f"sqrt(avg((rating - p{no}) ^ 2)) AS rmse, count(p{no}) AS n_scored FROM preds"
        for no in sorted(names)
    )
    return predictions_sql(prepare_ctes, weighted) + f"SELECT * FROM ({rows}) ORDER BY model_no"


def model_error_differences_sql(prepare_ctes: str) -> str:
    """DuckDB statement of ``model_error_differences``: errors per row, then squared sums per user."""
    errors = " UNION ALL ".join(
        f"SELECT {a} AS model_a, {b} AS model_b, user_id, (rating - p{a}) ^ 2 - (rating - p{b}) ^ 2 AS d FROM preds"
        for a, b in combinations(sorted(no for no, _ in MODEL_NAMES), 2)
    )
    return predictions_sql(prepare_ctes) + f""",
differences AS ({errors}),
means AS (SELECT model_a, model_b, count(d) AS n, avg(d) AS mean_diff FROM differences GROUP BY ALL),
of_user AS (SELECT model_a, model_b, user_id, sum(d - mean_diff) AS s
            FROM differences JOIN means USING (model_a, model_b) GROUP BY ALL)
SELECT model_a, model_b, n, mean_diff, sqrt(sum(s * s)) / any_value(n) AS std_err
FROM means JOIN of_user USING (model_a, model_b) GROUP BY model_a, model_b, n, mean_diff"""
