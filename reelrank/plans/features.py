"""Jobs that derive rating features and the genre and correlation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.titles import clean_title_sql, release_year_sql
from reelrank.operators import features as FT
from reelrank.operators.bias import fit_mu
from reelrank.plans.prepare import PREPARE_CTES, enrich_ratings, prepared_split
from reelrank.sources.tables import movie_catalog
from reelrank.store import Store


def parse_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean name and release year of every catalogue movie."""
    return FT.parse_movie_titles(movie_catalog(spark, data_dir))


def rating_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC timestamp, year and month text of every current rating."""
    return FT.rating_time_parts(prepared_split(spark, data_dir).ratings)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and listed genre."""
    return FT.explode_genres(movie_catalog(spark, data_dir))


def movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years between each current rating and its movie's release."""
    prep = prepared_split(spark, data_dir)
    titles = FT.parse_movie_titles(movie_catalog(spark, data_dir))
    return FT.movie_age(prep.ratings, titles)


def enrich_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current rating with its raw catalogue title and genres."""
    prep = prepared_split(spark, data_dir)
    return enrich_ratings(prep.ratings, movie_catalog(spark, data_dir))


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature table: split ratings with date, title and genre rows."""
    feats = FT.rating_features(prepared_split(spark, data_dir).split_rows())
    store = Store.for_run(spark, "rating_features")
    # One write for each split: a write that tells them apart by itself sorts all rows first.
    for split in ("train", "holdout"):
        store.write(feats.where(F.col("split") == split).drop("split"), f"rating_features/split={split}")
    return store.read("rating_features").select(
        "user_id", "movie_id", "rating", "ts", "split", "rated_at", "rating_year",
        "rating_month", "title", "release_year", "movie_age", "genres", "position", "genre",
    )


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training-rating offset from mu for each genre text."""
    prep = prepared_split(spark, data_dir)
    mu = fit_mu(prep.train)
    feats = FT.rating_features(prep.train.select("user_id", "movie_id", "rating", "ts", "split", "title", "genres"))
    return FT.genre_effect(feats, mu)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the training rating with five numeric features."""
    return FT.feature_correlations(prepared_split(spark, data_dir).train)


_GENRE_LIST_SQL = (
    "CASE WHEN genres IS NULL OR genres = '' THEN ['(no genres listed)'] "
    "ELSE string_split(genres, '|') END"
)

PARSE_MOVIE_TITLES_SQL = f"""SELECT movie_id, {clean_title_sql('title')} AS title,
  {release_year_sql('title')} AS release_year FROM movie_catalog"""

RATING_TIME_PARTS_SQL = (
    "WITH " + PREPARE_CTES + """SELECT user_id, movie_id, ts, to_timestamp(ts) AS rated_at,
  strftime(epoch_ms(ts * 1000), '%Y') AS rating_year, strftime(epoch_ms(ts * 1000), '%m') AS rating_month
FROM current_ratings"""
)

EXPLODE_GENRES_SQL = f"""SELECT movie_id, CAST(generate_subscripts(g, 1) AS INTEGER) AS position,
  unnest(g) AS genre, genres FROM (SELECT movie_id, genres, {_GENRE_LIST_SQL} AS g FROM movie_catalog)"""

MOVIE_AGE_SQL = (
    "WITH " + PREPARE_CTES + f""", titles AS (
  SELECT movie_id, {release_year_sql('title')} AS release_year FROM movie_catalog)
SELECT r.user_id, r.movie_id, t.release_year,
  CAST(year(epoch_ms(r.ts * 1000)) - t.release_year AS INTEGER) AS movie_age
FROM current_ratings r LEFT JOIN titles t ON r.movie_id = t.movie_id"""
)

_FEATURES_CTE = f""", feats AS (
  SELECT user_id, movie_id, rating, ts, split, to_timestamp(ts) AS rated_at,
    strftime(epoch_ms(ts * 1000), '%Y') AS rating_year, strftime(epoch_ms(ts * 1000), '%m') AS rating_month,
    {clean_title_sql('title')} AS title, {release_year_sql('title')} AS release_year,
    CAST(year(epoch_ms(ts * 1000)) - ({release_year_sql('title')}) AS INTEGER) AS movie_age,
    genres, {_GENRE_LIST_SQL} AS g
  FROM train_holdout),
exploded AS (
  SELECT user_id, movie_id, rating, ts, split, rated_at, rating_year, rating_month, title,
    release_year, movie_age, genres, CAST(generate_subscripts(g, 1) AS INTEGER) AS position,
    unnest(g) AS genre FROM feats)
"""

RATING_FEATURES_SQL = "WITH " + PREPARE_CTES + _FEATURES_CTE + "SELECT * FROM exploded"

GENRE_EFFECT_SQL = (
    "WITH " + PREPARE_CTES + _FEATURES_CTE
    + "SELECT genre, count(*) AS n, avg(rating - mu) AS b_g FROM exploded, mu "
    "WHERE split = 'train' GROUP BY genre"
)

ENRICH_RATINGS_SQL = (
    "WITH " + PREPARE_CTES + "SELECT r.user_id, r.movie_id, r.rating, r.ts, c.title, c.genres "
    "FROM current_ratings r LEFT JOIN movie_catalog c ON r.movie_id = c.movie_id"
)


def _corr_sql(feature: str, expr: str) -> str:
    return f"""SELECT '{feature}' AS feature, count(x) AS n,
  CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(CASE WHEN x IS NOT NULL THEN rating END) > 0
       THEN corr(rating, x) END AS corr
FROM (SELECT rating, CAST({expr} AS DOUBLE) AS x FROM crows)"""


FEATURE_CORRELATIONS_SQL = (
    "WITH " + PREPARE_CTES + f""", crows AS (
  SELECT t.rating, {release_year_sql('t.title')} AS release_year, year(epoch_ms(t.ts * 1000)) AS rating_year,
    mi.n_i, us.n_u
  FROM train t
  LEFT JOIN (SELECT movie_id, count(*) AS n_i FROM train GROUP BY movie_id) mi USING (movie_id)
  LEFT JOIN (SELECT user_id, count(*) AS n_u FROM train GROUP BY user_id) us USING (user_id))
"""
    + " UNION ALL ".join(
        [
            _corr_sql("movie_age", "rating_year - release_year"),
            _corr_sql("release_year", "release_year"),
            _corr_sql("rating_year", "rating_year"),
            _corr_sql("n_i", "n_i"),
            _corr_sql("n_u", "n_u"),
        ]
    )
)
