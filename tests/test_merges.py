"""Which rows win when exports and catalogue updates are merged, and what a re-run keeps."""

from __future__ import annotations

import datetime
import io
import zipfile

from pyspark.sql import functions as F
from reelrank.plans import prepare

RATING = "user_id long, movie_id long, rating double, ts long, source string"


def test_a_change_in_a_partition_folder_is_noticed(spark, scratch):
    def change(n):
        spark.range(n).withColumn("p", F.lit(1)).write.mode("append").partitionBy("p").parquet(f"{scratch}/t")
        return prepare._input_signature(spark, [f"{scratch}/t"])

    assert change(1) != change(2)
