"""Fits of all folds from batches that may end inside a user, and what their rows shuffle."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from reelrank.plans.models import yearly_backtest


def exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


@pytest.fixture
def folds(spark):
    rows = [(u, m, float((u * m) % 5 + 1), (u + m) % 3 + 1) for u in range(9) for m in range(8) if (u + m) % 4]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, eval_fold int")


def test_backtest_shuffles_ratings_once_by_user(spark, sf0001):
    assert sum("user_id" in keys for keys in exchanges(yearly_backtest(spark, sf0001))) == 1
