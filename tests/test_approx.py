"""Approximate statistics stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelrank.operators import approx as A
from reelrank.operators.cleaning import accepted_rating_events
from reelrank.plans import approx, prepare
from reelrank.sources.tables import rating_events


def test_distinct_raters_error(spark, sf001):
    est = approx.approx_distinct_raters(spark, sf001)
    exact = (
        accepted_rating_events(rating_events(spark, sf001))
        .groupBy("movie_id")
        .agg(F.countDistinct("user_id").alias("exact"))
    )
    rows = est.join(exact, "movie_id", "full_outer").collect()
    assert all(r["approx_users"] is not None and r["exact"] is not None for r in rows)
    errors = [abs(r["approx_users"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r["approx_users"] == r["exact"] for r in rows if r["exact"] <= 100)


def test_quantile_ranks(spark, sf001):
    est = {r["movie_id"]: r for r in approx.approx_rating_quantiles(spark, sf001).collect()}
    ratings = prepare.current_ratings_job(spark, sf001).groupBy("movie_id").agg(
        F.sort_array(F.collect_list("rating")).alias("values")
    )
    for r in ratings.collect():
        values = r["values"]
        n = len(values)
        e = est[r["movie_id"]]
        assert e["n"] == n
        for q, got in ((0.5, e["p50"]), (0.9, e["p90"])):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_movies_error(spark, sf001):
    r = prepare.current_ratings_job(spark, sf001)
    n = r.count()
    exact = {x["movie_id"]: x["count"] for x in r.groupBy("movie_id").count().collect()}
    top = approx.approx_top_movies(spark, sf001).collect()
    assert [t["rank"] for t in top] == list(range(1, len(top) + 1))
    for t in top:
        assert abs(t["approx_n"] - exact[t["movie_id"]]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    chosen = {t["movie_id"] for t in top}
    for m, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert m in chosen


def test_top_movies_with_more_movies_than_the_sketch_tracks(spark):
    # Made-up pairs: 30,000 movies rated once, and 25 rated 1,000 to 3,400 times.
    rare = spark.range(30_000).selectExpr("id AS user_id", "id + 1000 AS movie_id")
    often = spark.range(25).selectExpr("id AS movie_id", "explode(sequence(1, 1000 + id * 100)) AS user_id")
    pairs = rare.unionByName(often.selectExpr("user_id", "movie_id"))
    top = A.approx_top_movies(pairs, 20).collect()
    assert [r["movie_id"] for r in top] == list(range(24, 4, -1))
    assert all(abs(r["approx_n"] - (1000 + r["movie_id"] * 100)) <= 0.001 * pairs.count() for r in top)


def test_few_distinct_users_are_counted_exactly(spark):
    # Made-up pairs: 3,000 movies with 100 users each.
    pairs = spark.range(300_000).selectExpr("id AS user_id", "id % 3000 AS movie_id")
    assert A.approx_distinct_users(pairs).where("approx_users <> 100").count() == 0
