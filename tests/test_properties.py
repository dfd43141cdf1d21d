"""Properties of the split, repair, bias and title operators on made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelrank.functions.titles import clean_title, release_year
from reelrank.operators.bias import fit_bias_model
from reelrank.operators.cleaning import current_ratings, validate_rating_events
from reelrank.operators.leaderboard import with_movie_age
from reelrank.operators.split import (
    cold_start_repair,
    fold_cold_start_repair,
    stratified_holdout,
    stratified_kfold,
)
from reelrank.plans.features import rating_features
from reelrank.plans.prepare import prepared_split
from reelrank.store import Store

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


@pytest.fixture(scope="module")
def ratings(spark):
    # Made-up ratings: 60 users x 40 movies on a sparse pattern, half stars.
    rows = []
    for u in range(60):
        for m in range(40):
            if (u * 7 + m * 11) % 5 == 0 or u == 3:
                r = 0.5 + ((u * 3 + m * 5) % 10) * 0.5
                rows.append((u + 2**40, m, r, 900_000_000 + u * 1000 + m))
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_holdout_independent_of_partitioning(ratings):
    cols = ["user_id", "movie_id", "stratum", "split"]
    a = _rows(stratified_holdout(ratings), cols)
    b = _rows(stratified_holdout(ratings.repartition(7, "movie_id")), cols)
    assert a == b
    n = ratings.count()
    assert len(a) == n


def test_holdout_takes_ceil_share_per_stratum(ratings):
    split = stratified_holdout(ratings, seed=1, p=0.1)
    per = split.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("split") == "holdout", 1).otherwise(0)).alias("h"),
    )
    for r in per.collect():
        assert r["h"] == math.ceil(0.1 * r["n"] - 1e-9)


def test_fold_sizes_balanced_within_stratum(ratings):
    folds = stratified_kfold(ratings, seed=2019, k=10)
    assert folds.count() == ratings.count()
    sizes = folds.groupBy("fold").count().collect()
    counts = [r["count"] for r in sizes]
    assert len(counts) == 10
    # Strata are balanced to one row each; at most four strata.
    assert max(counts) - min(counts) <= 4


def test_cold_start_repair_keeps_rows_and_covers_holdout(ratings):
    repaired = cold_start_repair(stratified_holdout(ratings).drop("stratum"))
    assert repaired.count() == ratings.count()
    train = repaired.where("split = 'train'")
    hold = repaired.where("split = 'holdout'")
    assert hold.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert hold.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0


def test_fold_repair_marks_single_fold_users(spark):
    rows = [(1, 10, 4.0, 1), (1, 11, 3.0, 2), (2, 10, 5.0, 1), (3, 12, 2.0, 3), (3, 10, 1.0, 4)]
    folds = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, fold int")
    out = {(r["user_id"], r["movie_id"]): r["eval_fold"] for r in fold_cold_start_repair(folds).collect()}
    assert out[(2, 10)] is None  # user 2 lives in one fold
    assert out[(3, 12)] is None  # movie 12 lives in one fold
    assert out[(1, 10)] == 1 and out[(3, 10)] == 4


def test_zero_penalty_gives_plain_means(ratings):
    model = fit_bias_model(ratings, 0.0, None)
    mu = ratings.agg(F.avg("rating")).first()[0]
    means = {
        r["movie_id"]: r["m"] - mu
        for r in ratings.groupBy("movie_id").agg(F.avg("rating").alias("m")).collect()
    }
    for r in model.movie_effects.collect():
        assert math.isclose(r["b_i"], means[r["movie_id"]], abs_tol=1e-12)


def test_shrinkage_never_grows_with_penalty(ratings):
    prev = None
    for lam in (0.0, 1.0, 2.5, 5.0, 10.0):
        eff = {r["movie_id"]: abs(r["b_i"]) for r in fit_bias_model(ratings, lam, None).movie_effects.collect()}
        if prev is not None:
            assert all(eff[m] <= prev[m] + 1e-12 for m in eff)
        prev = eff


def test_weighted_fit_equals_exploded_fit(spark, ratings):
    weighted = ratings.withColumn("w", (F.col("movie_id") % 3 + 1).cast("double"))
    exploded = weighted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))))
    a = fit_bias_model(weighted, 4.9, 4.9, weight_col="w")
    b = fit_bias_model(exploded.drop("copy", "w"), 4.9, 4.9)
    assert math.isclose(a.mu, b.mu, rel_tol=1e-12)
    ua = {r["user_id"]: r["b_u"] for r in a.user_effects.collect()}
    ub = {r["user_id"]: r["b_u"] for r in b.user_effects.collect()}
    assert ua.keys() == ub.keys()
    assert all(math.isclose(ua[k], ub[k], rel_tol=1e-9, abs_tol=1e-12) for k in ua)


def test_title_parsing(spark):
    titles = [
        ("Toy Story (1995)", "Toy Story", 1995),
        ("  Hollow Signal (1996-1999) ", "Hollow Signal", 1996),
        ("Open Range (1990-)", "Open Range", 1990),
        ("No Year", "No Year", None),
        ("Empty ()", "Empty", None),
        ("NoSpace(1995)", "NoSpace(1995)", None),
        ("Two Years (1990 1991)", "Two Years", None),
        ("Alias (Other Name) (2001)", "Alias (Other Name)", 2001),
        (" \tPadded (1980) ", "Padded", 1980),
        (None, None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in titles], "title string")
    got = df.select(clean_title(F.col("title")).alias("c"), release_year(F.col("title")).alias("y")).collect()
    for (t, name, year), r in zip(titles, got):
        assert (r["c"], r["y"]) == (name, year), t


def test_validation_and_newest_rating(spark):
    import datetime

    recv = datetime.datetime(2005, 1, 1)
    # Made-up feed rows: a redelivery, a re-rating, and each reject reason.
    rows = [
        (1, 1, 4.0, 1_000_000_000, recv),
        (1, 1, 4.0, 1_000_000_000, recv),
        (1, 1, 2.0, 1_000_000_500, recv),
        (1, 2, None, 1_000_000_000, recv),
        (1, 3, 3.3, 1_000_000_000, recv),
        (1, 4, 3.0, 1, recv),
        (1, 5, 3.0, 2_000_000_000, recv),
    ]
    events = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp"
    )
    reasons = sorted(r["reject_reason"] for r in validate_rating_events(events).collect())
    assert reasons == ["bad_rating", "bad_ts", "bad_ts", "null_rating"]
    current = current_ratings(events).collect()
    assert [(r["movie_id"], r["rating"]) for r in current] == [(1, 2.0)]


def test_genre_set_cleans_odd_lists(spark):
    from reelrank.functions.genres import genre_set

    rows = [
        ("Drama|Comedy",),
        ("Drama|Drama| Comedy|",),  # repeat, leading space, trailing pipe
        (None,),
        ("",),
        ("|",),
        ("(no genres listed)",),
        ("drama",),  # case is kept
    ]
    df = spark.createDataFrame(rows, "genres string")
    got = [sorted(r["g"]) for r in df.select(genre_set(df["genres"]).alias("g")).collect()]
    assert got == [
        ["Comedy", "Drama"],
        ["Comedy", "Drama"],
        ["(no genres listed)"],
        ["(no genres listed)"],
        ["(no genres listed)"],
        ["(no genres listed)"],
        ["drama"],
    ]


def test_movie_ages_need_no_title_parsing_for_each_rating(spark, sf0001):
    plan = with_movie_age(prepared_split(spark, sf0001).train)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan.upper() and "regexp" not in plan


def test_features_are_written_without_sorting_them_by_split(spark, sf0001, monkeypatch):
    prepared_split(spark, sf0001)
    write, sorted_by = Store.write, []

    def watched(self, df, name, partition_by=None, sort_by=None):
        sorted_by.append(partition_by or sort_by)
        return write(self, df, name, partition_by, sort_by)

    monkeypatch.setattr(Store, "write", watched)
    splits = {r["split"] for r in rating_features(spark, sf0001).select("split").distinct().collect()}
    assert splits == {"train", "holdout"} and sorted_by and not any(sorted_by)
