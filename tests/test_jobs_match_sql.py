"""Every job with a SQL statement of its result equals that statement in DuckDB.

The statements recompute each result from the raw tables with plain SQL:
window functions for the newest rating and the stratified ranks, and a
separate refit for every fold and penalty in the sweeps.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_matches_sql, data_root
from reelrank.plans import features, models, prepare


def test_headline_on_odd_tables(spark):
    """Nulls, repeated rows and repeated keys in the small odd tables."""
    odd = f"{data_root()}/odd"
    if not os.path.exists(f"{odd}/rating_events.parquet"):
        pytest.skip("no odd tables next to the test tables")
    assert_matches_sql(
        models.entry_regularized_rmse(spark, odd), models.ENTRY_REGULARIZED_RMSE_SQL, odd
    )
    assert_matches_sql(
        prepare.build_train_holdout_job(spark, odd), prepare.BUILD_TRAIN_HOLDOUT_SQL, odd
    )
