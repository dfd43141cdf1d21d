"""Feature derivation: UTC date parts, clean titles, release years, genres.

Title parsing runs on the movie table, not per rating: a movie's clean title
and release year are computed once per movie and joined to ratings, so the
regular expressions run over the dimension rather than over the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import genres as G
from reelrank.functions import time as TM
from reelrank.functions import titles as TT


def parse_movie_titles(catalog: DataFrame) -> DataFrame:
    """``movie_id, title, release_year`` with the clean name of each movie."""
    raw = F.col("title")
    return catalog.select(
        "movie_id",
        TT.clean_title(raw).alias("title"),
        TT.release_year(raw).alias("release_year"),
    )


def rating_time_parts(ratings: DataFrame) -> DataFrame:
    """``rated_at`` and its UTC year and month text for each rating."""
    ts = F.col("ts")
    return ratings.select(
        "user_id",
        "movie_id",
        "ts",
        TM.rated_at(ts).alias("rated_at"),
        TM.year_text(ts).alias("rating_year"),
        TM.month_text(ts).alias("rating_month"),
    )


def explode_genres(movies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per movie and genre element, numbered from 1.

    Missing or empty genre lists give one '(no genres listed)' row, so no
    movie is lost. ``genres`` is carried along, plus any ``keep`` columns.
    """
    keep = keep or ["movie_id"]
    return movies.select(
        *keep,
        F.posexplode(G.genre_list(F.col("genres"))).alias("_pos", "genre"),
        "genres",
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "genre", "genres")


def movie_age(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``release_year`` and ``movie_age`` (UTC rating year minus release year).

    ``titles`` is the output of ``parse_movie_titles``; an uncatalogued movie
    or a title without a year gives nulls. Ages may be negative.
    """
    joined = ratings.select("user_id", "movie_id", "ts").join(
        titles.select("movie_id", "release_year"), "movie_id", "left"
    )
    return joined.select(
        "user_id",
        "movie_id",
        "release_year",
        (TM.utc_year(F.col("ts")) - F.col("release_year")).cast("int").alias("movie_age"),
    )


def rating_features(split_rows: DataFrame) -> DataFrame:
    """The feature table: one row per split rating and genre element.

    ``split_rows`` carries the raw catalogue ``title`` and ``genres`` of each
    rating (null when uncatalogued). Both splits get the same features.
    """
    ts = F.col("ts")
    raw = F.col("title")
    base = split_rows.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "split",
        TM.rated_at(ts).alias("rated_at"),
        TM.year_text(ts).alias("rating_year"),
        TM.month_text(ts).alias("rating_month"),
        TT.clean_title(raw).alias("title"),
        TT.release_year(raw).alias("release_year"),
        "genres",
    ).withColumn(
        "movie_age", (TM.utc_year(ts) - F.col("release_year")).cast("int")
    )
    keep = [
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "split",
        "rated_at",
        "rating_year",
        "rating_month",
        "title",
        "release_year",
        "movie_age",
    ]
    return explode_genres(base, keep=keep)


def genre_effect(features_train: DataFrame, mu: float) -> DataFrame:
    """Per genre text: ``n`` rating rows and ``b_g = mean(rating - mu)``."""
    return features_train.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("rating") - F.lit(mu)).alias("b_g"),
    )


CORRELATION_FEATURES = ["movie_age", "release_year", "rating_year", "n_i", "n_u"]


def feature_correlations(train: DataFrame) -> DataFrame:
    """Pearson correlation of the rating with each numeric feature.

    One row per feature with ``n`` (rows where the feature is present) and
    ``corr``, null when fewer than two rows or either side is constant. All
    five correlations come from one aggregate.
    """
    ts = F.col("ts")
    n_i = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_i"))
    n_u = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_u"))
    rows = (
        train.select("user_id", "movie_id", "rating", "ts", "title")
        .withColumn("release_year", TT.release_year(F.col("title")))
        .withColumn("rating_year", TM.utc_year(ts))
        .withColumn("movie_age", F.col("rating_year") - F.col("release_year"))
        .join(n_i, "movie_id", "left")
        .join(n_u, "user_id", "left")
    )
    aggs = []
    for f in CORRELATION_FEATURES:
        x = F.col(f).cast("double")
        y = F.when(x.isNotNull(), F.col("rating"))
        aggs += [
            F.count(x).alias(f"{f}_n"),
            F.corr(y, x).alias(f"{f}_corr"),
            F.var_pop(x).alias(f"{f}_vx"),
            F.var_pop(y).alias(f"{f}_vy"),
        ]
    sums = rows.agg(*aggs)
    stack_args = []
    for f in CORRELATION_FEATURES:
        ok = (F.col(f"{f}_n") >= 2) & (F.col(f"{f}_vx") > 0) & (F.col(f"{f}_vy") > 0)
        stack_args += [F.lit(f), F.col(f"{f}_n"), F.when(ok, F.col(f"{f}_corr"))]
    return sums.select(F.stack(F.lit(len(CORRELATION_FEATURES)), *stack_args)).toDF(
        "feature", "n", "corr"
    )
