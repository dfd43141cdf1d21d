"""Effects of rating years against a plain sum, and what their joins shuffle."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from reelrank.operators.bias import BiasModel, Penalty
from reelrank.plans.models import YEAR_PENALTY, year_effects

YEAR = 366 * 86_400


def test_year_effects_shuffle_counts_and_no_ratings(spark):
    train = spark.range(60).selectExpr(
        "id % 7 AS user_id", "id % 5 AS movie_id", "double(id % 4 + 1) AS rating", f"1000000000 + id % 3 * {YEAR} AS ts"
    )
    movies = spark.createDataFrame([(m, 12, m / 10) for m in range(5)], "movie_id long, n_i long, b_i double")
    users = spark.createDataFrame([(u, 9, u / 20) for u in range(7)], "user_id long, n_u long, b_u double")
    want = defaultdict(list)
    for i in range(60):
        want[2001 + i % 3].append(i % 4 + 1 - 2.5 - i % 5 / 10 - i % 7 / 20)

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        effects = year_effects(BiasModel(2.5, movies, users, Penalty()), train)
        got = {r.rating_year: r.b_t for r in effects.collect()}
        plan = effects._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert got == pytest.approx({y: sum(left) / (len(left) + YEAR_PENALTY) for y, left in want.items()})
    # Every scan of the ratings ends in an aggregate before it meets a join.
    for above in plan.split("Range (0, 60")[:-1]:
        assert re.findall(r"HashAggregate|Join", above)[-1] == "HashAggregate"
