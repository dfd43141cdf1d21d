"""The holdout split over several hash buckets."""

from __future__ import annotations

import hashlib
import math
import re

from reelrank.operators import split


def test_holdout_ranks_only_the_rows_at_the_cut(spark, monkeypatch):
    monkeypatch.setattr(split, "prefix_length", lambda n: 2)
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(30) for m in range(10)]
    got = split.stratified_holdout(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), 1, 0.3)

    strata = {}
    for r in got.collect():
        strata.setdefault(r["stratum"], []).append(r)
    assert sum(map(len, strata.values())) == len(rows)
    for of_stratum in strata.values():
        of_stratum.sort(key=lambda r: hashlib.md5(f"1|{r['user_id']}|{r['movie_id']}".encode()).hexdigest())
        n = math.ceil(3 * len(of_stratum) / 10)
        assert [r["split"] for r in of_stratum] == ["holdout"] * n + ["train"] * (len(of_stratum) - n)

    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"<=> _cut#", plan.split("row_number()", 1)[1])


def test_ranks_shuffle_no_hashes(spark):
    rows = spark.createDataFrame([(u, m, float(m % 5 + 1)) for u in range(9) for m in range(8)], "user_id long, movie_id long, rating double")
    plan = split.stratified_kfold(rows)._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression") :].split("\n", 1)[1].split("Aggregate")[0]
    assert "_h#" not in shuffled
