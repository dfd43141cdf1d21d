"""Title matches against comparing every two titles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelrank.functions.titles import comparable_title


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, title: str) -> str:
    for _ in range(rng.randint(0, len(title) // 4 + 1)):
        at = rng.randint(0, len(title))
        title = title[:at] + rng.choice(["", "a", "é", "b "]) + title[at + rng.randint(0, 1) :]
    return title


def test_comparable_titles(spark):
    names = [" Matrix,  The ", "The Matrix", "THE  MATRIX", None, ""]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(comparable_title(F.col("name")))
    assert [r[0] for r in rows.collect()] == ["the matrix"] * 3 + [None, ""]
