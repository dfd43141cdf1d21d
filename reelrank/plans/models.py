"""Jobs that fit, score and compare the bias models (Models 1 to 8).

Every job takes ``(spark, data_dir)``, starts from the stored training and
holdout tables of ``prepared_split`` and returns a DataFrame. Jobs that must
keep a fitted model or a report write it under a fresh run folder of the
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.genres import GENRE_SET_SQL, genre_count, genre_set
from reelrank.functions.time import utc_year
from reelrank.operators import backtest, leaderboard
from reelrank.operators.bias import BiasModel, fit_bias_model, fit_group_effect, fit_mu, movie_stats, shrunk
from reelrank.functions.titles import release_year_sql
from reelrank.operators.joint_effects import fit_joint_effects
from reelrank.operators.leaderboard import compare_models, leaderboard_sql, with_movie_age
from reelrank.operators.metrics import rmse
from reelrank.plans.prepare import PREPARE_CTES, prepared_split
from reelrank.sources.tables import movie_catalog, rating_events
from reelrank.store import Store, VersionedTable, table_home, upsert_rows

RATING_KEY = ["user_id", "movie_id", "rating"]

# Penalties of Models 5 to 8.
MOVIE_PENALTY = 2.2
SHARED_PENALTY = 4.9
USER_PENALTY = 5.0
MOVIE_PENALTY_ALT = 4.6


def _holdout_rows(prep) -> DataFrame:
    return prep.holdout.select(*RATING_KEY)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu, the mean training rating, and n, the number of training rows."""
    prep = prepared_split(spark, data_dir)
    return prep.train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 1: every holdout rating is predicted by mu."""
    prep = prepared_split(spark, data_dir)
    mu = fit_mu(prep.train)
    return _holdout_rows(prep).withColumn("prediction", F.lit(mu).cast("double"))


def age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 2: mu plus the mean offset of the movie's age at rating time.

    A missing age is its own group, matched null-safely; an age never seen
    in training gets offset 0. The age-effect table is kept.
    """
    prep = prepared_split(spark, data_dir)
    store = Store.for_run(spark, "age_effect")
    train = with_movie_age(prep.train)
    mu = fit_mu(train)
    ages = store.write(
        fit_group_effect(train, "movie_age", mu).select("movie_age", F.col("b").alias("b_a")),
        "age_effects",
    )
    holdout = with_movie_age(prep.holdout).select(*RATING_KEY, "movie_age")
    a = ages.select(F.col("movie_age").alias("_age"), F.col("b_a").alias("_b_a"))
    joined = holdout.join(a, holdout["movie_age"].eqNullSafe(a["_age"]), "left")
    b_a = F.coalesce(F.col("_b_a"), F.lit(0.0))
    return joined.select(
        *RATING_KEY, "movie_age", b_a.alias("b_a"), (F.lit(mu) + b_a).alias("prediction")
    )


def _bias_job(spark, data_dir, lambda_i, lambda_u, extra_cols, keep_as=None) -> DataFrame:
    prep = prepared_split(spark, data_dir)
    model = fit_bias_model(prep.train, lambda_i, lambda_u)
    if keep_as:
        model = model.save(Store.for_run(spark, keep_as), "model")
    scored = model.transform(_holdout_rows(prep))
    if "n_i" in extra_cols:
        scored = scored.join(model.movie_effects.select("movie_id", "n_i"), "movie_id", "left")
    return scored.select(*RATING_KEY, *extra_cols, "prediction")


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 3: mu plus the mean centred rating of the movie."""
    return _bias_job(spark, data_dir, 0.0, None, ["b_i"])


def movie_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 4: mu plus unregularised movie and user effects."""
    return _bias_job(spark, data_dir, 0.0, 0.0, ["b_i", "b_u"])


def regularized_movie_effect(spark: SparkSession, data_dir: str, lambda_i: float = MOVIE_PENALTY) -> DataFrame:
    """Model 5: mu plus a movie effect shrunk by penalty ``lambda_i``."""
    return _bias_job(spark, data_dir, lambda_i, None, ["n_i", "b_i"])


def regularized_shared_lambda(spark: SparkSession, data_dir: str, lam: float = SHARED_PENALTY) -> DataFrame:
    """Model 6: shrunk movie and user effects with one penalty; model kept."""
    return _bias_job(spark, data_dir, lam, lam, ["b_i", "b_u"], keep_as="regularized_shared_lambda")


def regularized_user_lambda(
    spark: SparkSession, data_dir: str, lambda_i: float = MOVIE_PENALTY, lambda_u: float = USER_PENALTY
) -> DataFrame:
    """Model 7: shrunk effects with separate movie and user penalties."""
    return _bias_job(spark, data_dir, lambda_i, lambda_u, ["b_i", "b_u"])


def regularized_movie_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 8: as Model 7 with penalties 4.6 (movies) and 5 (users)."""
    return _bias_job(spark, data_dir, MOVIE_PENALTY_ALT, USER_PENALTY, ["b_i", "b_u"])


def joint_effects_model(spark: SparkSession, data_dir: str, penalty: float = SHARED_PENALTY) -> DataFrame:
    """Holdout predictions of movie, user, age and genre effects that are fitted together; effects kept."""
    prep = prepared_split(spark, data_dir)
    holdout = with_movie_age(prep.holdout).select(*RATING_KEY, "movie_age")
    mu = fit_mu(prep.train)
    if mu is None:
        return holdout.select(*RATING_KEY, F.lit(None).cast("double").alias("prediction"))
    train = with_movie_age(prep.train).select(*RATING_KEY, "movie_age")
    store = Store.for_run(spark, "joint_effects")
    effects = fit_joint_effects(train, movie_catalog(spark, data_dir), mu, penalty, store)
    return effects.transform(holdout).select(*RATING_KEY, "prediction")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and rows scored of Model 6's holdout predictions."""
    return rmse(regularized_shared_lambda(spark, data_dir))


def training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE of Model 6 over every training row."""
    prep = prepared_split(spark, data_dir)
    model = fit_bias_model(prep.train, SHARED_PENALTY, SHARED_PENALTY)
    return rmse(model.transform(prep.train.select(*RATING_KEY)))


def publish_leaderboard(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Upsert model rows into the stored leaderboard of ``data_dir``'s inputs."""
    table = VersionedTable(spark, table_home(spark, data_dir, "leaderboard"))
    return upsert_rows(table, rows.coalesce(1), ["model_no"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of Models 1 to 8, published to the leaderboard table."""
    prep = prepared_split(spark, data_dir)
    board = Store.for_run(spark, "leaderboard").write(
        compare_models(prep.train, prep.holdout).coalesce(1), "models_1_to_8"
    )
    publish_leaderboard(spark, data_dir, board)
    return board.orderBy("model_no")


def model_error_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model's lower holdout error is more than chance, for every two of Models 1 to 8."""
    prep = prepared_split(spark, data_dir)
    return leaderboard.model_error_differences(prep.train, prep.holdout)


def yearly_backtest(spark: SparkSession, data_dir: str, penalty: float = SHARED_PENALTY) -> DataFrame:
    """Model 6 as a live service meets it: each year's ratings, predicted from what had arrived before it."""
    return backtest.yearly_backtest(rating_events(spark, data_dir), penalty, Store.for_run(spark, "yearly_backtest"))


def model_leaderboard_genre_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models 1 to 8 with every training rating weighted by its genre count.

    This equals fitting on one row per rating and listed genre, without
    materialising those rows. The holdout is scored once per rating.
    """
    prep = prepared_split(spark, data_dir)
    train = prep.train.withColumn("w", genre_count(F.col("genres")))
    return compare_models(train, prep.holdout, weight_col="w").orderBy("model_no")


def score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 6 predictions for the pairs of quarantined feed rows.

    Those rows stand for requests without a usable rating; unseen users or
    movies get null effects and a null prediction.
    """
    prep = prepared_split(spark, data_dir)
    model = fit_bias_model(prep.train, SHARED_PENALTY, SHARED_PENALTY)
    pairs = prep.quarantine.select("user_id", "movie_id").distinct()
    return model.transform(pairs).select("user_id", "movie_id", "b_i", "b_u", "prediction")


def baseline_residuals(spark: SparkSession, data_dir: str, model: BiasModel | None = None) -> DataFrame:
    """Training triplets of what Model 6 leaves: rating - mu - b_i - b_u."""
    prep = prepared_split(spark, data_dir)
    model = model or fit_bias_model(prep.train, SHARED_PENALTY, SHARED_PENALTY)
    scored = model.transform(prep.train.select(*RATING_KEY))
    return scored.select("user_id", "movie_id", (F.col("rating") - F.col("prediction")).alias("residual"))


def movie_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: s = sum(rating - mu) and n_i, for any penalty's effect."""
    prep = prepared_split(spark, data_dir)
    train = prep.train
    return movie_stats(train, fit_mu(train)).select("movie_id", "s", "n_i")


def entry_regularized_rmse(spark: SparkSession, data_dir: str, lam: float = SHARED_PENALTY) -> DataFrame:
    """Headline job: raw feed to the holdout RMSE of Model 6 in one row.

    Quarantines rejected rows, writes the train and holdout tables, keeps
    the fitted model, and reports mu, lambda, rmse, n_scored, n_train and
    n_holdout.
    """
    prep = prepared_split(spark, data_dir)
    model = fit_bias_model(prep.train, lam, lam).save(Store.for_run(spark, "entry_model"), "model")
    score = rmse(model.transform(_holdout_rows(prep)))
    sizes = prep.table.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "holdout", 1)).alias("n_holdout"),
    ).first()
    return score.select(
        F.lit(model.mu).cast("double").alias("mu"),
        F.lit(float(lam)).alias("lambda"),
        "rmse",
        "n_scored",
        F.lit(sizes["n_train"]).cast("bigint").alias("n_train"),
        F.lit(sizes["n_holdout"]).cast("bigint").alias("n_holdout"),
    )


# Shrinkage of the rating-year effect: a year holds thousands of ratings, so
# the penalty only matters for the sparse first and last years.
YEAR_PENALTY = 25.0
YEAR_EFFECT_METHOD = "Regularized Movie + User + Rating Year Effect Model"


def year_effects(model: BiasModel, train: DataFrame) -> DataFrame:
    """``rating_year, b_t``: the shrunk sum of what ``model`` leaves of a year's training ratings.

    Ratings are counted by year and movie, and by year and user, before they meet the
    effects, so the joins shuffle these counts and no rating.
    """
    rows = train.select(utc_year(F.col("ts")).alias("rating_year"), "user_id", "movie_id", "rating")
    above_mean = F.sum(F.col("rating") - F.lit(model.mu)).alias("above")
    by_movie = rows.groupBy("rating_year", "movie_id").agg(F.count(F.lit(1)).alias("n"), above_mean)
    by_user = rows.groupBy("rating_year", "user_id").agg(F.count(F.lit(1)).alias("n"))
    left = by_movie.join(model.movie_effects, "movie_id").select(
        "rating_year", "n", (F.col("above") - F.col("n") * F.col("b_i")).alias("left")
    )
    taken = by_user.join(model.user_effects, "user_id").select(
        "rating_year", F.lit(0).cast("long").alias("n"), (-F.col("n") * F.col("b_u")).alias("left")
    )
    total = left.unionByName(taken).groupBy("rating_year")
    return total.agg(shrunk(F.sum("left"), F.sum("n"), YEAR_PENALTY).alias("b_t"))


def rating_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 6 plus a shrunk effect of the UTC year in which a rating was given.

    The year effect is fitted on Model 6's training residuals,
    ``b_t = sum(residual) / (n_t + 25)`` per rating year, and added to Model 6's
    holdout prediction (0 for a year without training ratings). Returns the
    leaderboard row of this model, number 10, to compare with Model 6.
    """
    prep = prepared_split(spark, data_dir)
    model = fit_bias_model(prep.train, SHARED_PENALTY, SHARED_PENALTY)
    years = year_effects(model, prep.train)
    scored = (
        model.transform(prep.holdout.select(*RATING_KEY, "ts"))
        .withColumn("rating_year", utc_year(F.col("ts")))
        .join(years, "rating_year", "left")
        .withColumn("prediction", F.col("prediction") + F.coalesce(F.col("b_t"), F.lit(0.0)))
    )
    row = rmse(scored).select(
        F.lit(10).cast("int").alias("model_no"),
        F.lit(YEAR_EFFECT_METHOD).alias("method"),
        F.col("rmse").cast("double"),
        F.col("n_scored").cast("bigint"),
    )
    board = publish_leaderboard(spark, data_dir, row)
    return board.where(F.col("model_no") == 10)


# Shrinkage of the user-genre effect: most users rate only a few movies of a
# genre, so a cell needs a dozen or so ratings before its mean counts.
USER_GENRE_PENALTY = 10.0
USER_GENRE_METHOD = "Regularized Movie + User + User-Genre Effect Model"


def genre_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 6 plus a shrunk effect of each user's taste for each genre.

    Fitted on Model 6's training residuals: every training rating adds its
    residual to each distinct genre of its movie, and
    ``b_ug = sum(residual) / (n_ug + 10)`` per user and genre. A holdout
    rating adds the mean ``b_ug`` over its movie's genres to Model 6's
    prediction (0 for a genre the user never rated in training). Returns the
    leaderboard row of this model, number 11, to compare with Model 6.

    The (user, genre) aggregate combines map-side, so a heavy user's cells
    are never one task; the holdout joins the cells on (user, genre), where
    adaptive execution splits a hot key, and regroups on the unique
    (user, movie) pair.
    """
    prep = prepared_split(spark, data_dir)
    model = fit_bias_model(prep.train, SHARED_PENALTY, SHARED_PENALTY)
    resid = model.transform(prep.train.select(*RATING_KEY, "genres")).select(
        "user_id",
        F.explode(genre_set(F.col("genres"))).alias("genre"),
        (F.col("rating") - F.col("prediction")).alias("residual"),
    )
    cells = resid.groupBy("user_id", "genre").agg(
        (F.sum("residual") / (F.count(F.lit(1)) + F.lit(USER_GENRE_PENALTY))).alias("b_ug")
    )
    per_genre = (
        model.transform(prep.holdout.select(*RATING_KEY, "genres"))
        .select(*RATING_KEY, "prediction", F.explode(genre_set(F.col("genres"))).alias("genre"))
        .join(cells, ["user_id", "genre"], "left")
    )
    scored = per_genre.groupBy("user_id", "movie_id").agg(
        F.first("rating").alias("rating"),
        (F.first("prediction") + F.avg(F.coalesce(F.col("b_ug"), F.lit(0.0)))).alias("prediction"),
    )
    row = rmse(scored).select(
        F.lit(11).cast("int").alias("model_no"),
        F.lit(USER_GENRE_METHOD).alias("method"),
        F.col("rmse").cast("double"),
        F.col("n_scored").cast("bigint"),
    )
    board = publish_leaderboard(spark, data_dir, row)
    return board.where(F.col("model_no") == 11)


# DuckDB reference statements of the model jobs.


def _bias_sql(lambda_i: float | None, lambda_u: float | None, rows: str = "holdout") -> str:
    li = "0" if lambda_i is None else f"CAST({lambda_i} AS DOUBLE)"
    lu = "0" if lambda_u is None else f"CAST({lambda_u} AS DOUBLE)"
    bu_term = "" if lambda_u is None else " + b_u"
    return f"""WITH {PREPARE_CTES},
bi AS (SELECT movie_id, count(*) AS n_i, sum(rating - mu) / (count(*) + {li}) AS b_i
       FROM train, mu GROUP BY movie_id),
bu AS (SELECT user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + {lu}) AS b_u
       FROM train JOIN bi USING (movie_id), mu GROUP BY user_id),
scored AS (SELECT h.user_id, h.movie_id, h.rating, n_i, b_i, b_u, mu + b_i{bu_term} AS prediction
           FROM {rows} h LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu)
"""


GLOBAL_MEAN_SQL = "WITH " + PREPARE_CTES + "SELECT mu, n FROM mu"

MEAN_MODEL_SQL = (
    "WITH " + PREPARE_CTES + "SELECT user_id, movie_id, rating, mu AS prediction FROM holdout, mu"
)

AGE_EFFECT_SQL = f"""WITH {PREPARE_CTES},
aged AS (SELECT *, CAST(year(epoch_ms(ts * 1000)) - ({release_year_sql('title')}) AS INTEGER) AS movie_age
         FROM train_holdout),
ages AS (SELECT movie_age, avg(rating) - any_value(mu) AS b_a FROM aged, mu
         WHERE split = 'train' GROUP BY movie_age)
SELECT h.user_id, h.movie_id, h.rating, h.movie_age, coalesce(a.b_a, 0) AS b_a,
       mu + coalesce(a.b_a, 0) AS prediction
FROM aged h LEFT JOIN ages a ON h.movie_age IS NOT DISTINCT FROM a.movie_age, mu
WHERE h.split = 'holdout'"""

MOVIE_EFFECT_SQL = _bias_sql(0.0, None) + "SELECT user_id, movie_id, rating, b_i, prediction FROM scored"
MOVIE_USER_EFFECT_SQL = (
    _bias_sql(0.0, 0.0) + "SELECT user_id, movie_id, rating, b_i, b_u, prediction FROM scored"
)
REGULARIZED_MOVIE_EFFECT_SQL = (
    _bias_sql(MOVIE_PENALTY, None)
    + "SELECT user_id, movie_id, rating, n_i, b_i, prediction FROM scored"
)
REGULARIZED_SHARED_LAMBDA_SQL = (
    _bias_sql(SHARED_PENALTY, SHARED_PENALTY)
    + "SELECT user_id, movie_id, rating, b_i, b_u, prediction FROM scored"
)
REGULARIZED_USER_LAMBDA_SQL = (
    _bias_sql(MOVIE_PENALTY, USER_PENALTY)
    + "SELECT user_id, movie_id, rating, b_i, b_u, prediction FROM scored"
)
REGULARIZED_MOVIE_LAMBDA_SQL = (
    _bias_sql(MOVIE_PENALTY_ALT, USER_PENALTY)
    + "SELECT user_id, movie_id, rating, b_i, b_u, prediction FROM scored"
)
HOLDOUT_RMSE_SQL = (
    _bias_sql(SHARED_PENALTY, SHARED_PENALTY)
    + "SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(prediction) AS n_scored "
    "FROM scored WHERE prediction IS NOT NULL"
)
TRAINING_RMSE_SQL = (
    _bias_sql(SHARED_PENALTY, SHARED_PENALTY, rows="train")
    + "SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(prediction) AS n_scored "
    "FROM scored WHERE prediction IS NOT NULL"
)
BASELINE_RESIDUALS_SQL = (
    _bias_sql(SHARED_PENALTY, SHARED_PENALTY, rows="train")
    + "SELECT user_id, movie_id, rating - prediction AS residual FROM scored"
)
SCORE_RATINGS_SQL = (
    _bias_sql(SHARED_PENALTY, SHARED_PENALTY, rows="train")
    + """SELECT p.user_id, p.movie_id, bi.b_i, bu.b_u, mu + bi.b_i + bu.b_u AS prediction
FROM (SELECT DISTINCT user_id, movie_id FROM validated WHERE reject_reason IS NOT NULL) p
LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu"""
)
MOVIE_RESIDUAL_STATS_SQL = (
    "WITH " + PREPARE_CTES
    + "SELECT movie_id, sum(rating - mu) AS s, count(*) AS n_i FROM train, mu GROUP BY movie_id"
)
MODEL_LEADERBOARD_SQL = leaderboard_sql(PREPARE_CTES)
MODEL_LEADERBOARD_GENRE_WEIGHTED_SQL = leaderboard_sql(PREPARE_CTES, weighted=True)
ENTRY_REGULARIZED_RMSE_SQL = (
    _bias_sql(SHARED_PENALTY, SHARED_PENALTY)
    + """SELECT (SELECT mu FROM mu) AS mu, 4.9::DOUBLE AS lambda,
  sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(prediction) AS n_scored,
  (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM holdout) AS n_holdout
FROM scored WHERE prediction IS NOT NULL"""
)

RATING_YEAR_EFFECT_SQL = f"""WITH {PREPARE_CTES},
bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + CAST(4.9 AS DOUBLE)) AS b_i
       FROM train, mu GROUP BY movie_id),
bu AS (SELECT user_id, sum(rating - mu - b_i) / (count(*) + CAST(4.9 AS DOUBLE)) AS b_u
       FROM train JOIN bi USING (movie_id), mu GROUP BY user_id),
bt AS (SELECT year(to_timestamp(ts)) AS y,
         sum(rating - mu - b_i - b_u) / (count(*) + CAST(25.0 AS DOUBLE)) AS b_t
       FROM train JOIN bi USING (movie_id) JOIN bu USING (user_id), mu GROUP BY 1),
scored AS (SELECT h.rating, mu + b_i + b_u + coalesce(b_t, 0) AS prediction
           FROM holdout h LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id)
           LEFT JOIN bt ON bt.y = year(to_timestamp(h.ts)), mu)
SELECT CAST(10 AS INTEGER) AS model_no, '{YEAR_EFFECT_METHOD}' AS method,
  sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(prediction) AS n_scored
FROM scored WHERE prediction IS NOT NULL"""

GENRE_USER_EFFECT_SQL = f"""WITH {PREPARE_CTES},
bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + CAST(4.9 AS DOUBLE)) AS b_i
       FROM train, mu GROUP BY movie_id),
bu AS (SELECT user_id, sum(rating - mu - b_i) / (count(*) + CAST(4.9 AS DOUBLE)) AS b_u
       FROM train JOIN bi USING (movie_id), mu GROUP BY user_id),
resid AS (SELECT t.user_id, unnest({GENRE_SET_SQL}) AS genre, t.rating - (mu + b_i + b_u) AS residual
          FROM train t JOIN bi USING (movie_id) JOIN bu USING (user_id), mu),
cells AS (SELECT user_id, genre, sum(residual) / (count(*) + CAST(10.0 AS DOUBLE)) AS b_ug
          FROM resid GROUP BY user_id, genre),
hg AS (SELECT h.user_id, h.movie_id, h.rating, mu + b_i + b_u AS base, unnest({GENRE_SET_SQL}) AS genre
       FROM holdout h LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu),
scored AS (SELECT hg.user_id, hg.movie_id, any_value(hg.rating) AS rating,
             any_value(hg.base) + avg(coalesce(c.b_ug, 0)) AS prediction
           FROM hg LEFT JOIN cells c ON c.user_id = hg.user_id AND c.genre = hg.genre
           GROUP BY hg.user_id, hg.movie_id)
SELECT CAST(11 AS INTEGER) AS model_no, '{USER_GENRE_METHOD}' AS method,
  sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(prediction) AS n_scored
FROM scored WHERE prediction IS NOT NULL"""
MODEL_ERROR_DIFFERENCES_SQL = leaderboard.model_error_differences_sql(PREPARE_CTES)
YEARLY_BACKTEST_SQL = backtest.yearly_backtest_sql(PREPARE_CTES, SHARED_PENALTY)
