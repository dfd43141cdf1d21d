"""Shifts in movies' ratings and exact order statistics against plain versions."""

from __future__ import annotations

import datetime
import random
from itertools import groupby

from reelrank.operators.order_statistics import kth_smallest
from reelrank.operators.over_time import movie_rating_shifts

DAY = 86_400


def plain_shifts(rows):
    """Final stretches of one movie's (day, rating) rows, by trying every cut of every stretch."""
    ratings = [r for _, r in rows]
    mean = sum(ratings) / len(ratings)
    least = 12 * sum((r - mean) ** 2 for r in ratings) / len(ratings)

    def cut(part):
        gains = []
        for day in sorted({d for d, _ in part})[1:]:
            one, two = [r for d, r in part if d < day], [r for d, r in part if d >= day]
            apart = sum(one) / len(one) - sum(two) / len(two)
            gains.append((len(one) * len(two) / len(part) * apart**2, day))
        best = max(gains, default=(0, None))[0]
        if best <= least + 1e-9:
            return [part]
        day = min(d for g, d in gains if g >= best - 1e-9)
        return cut([p for p in part if p[0] < day]) + cut([p for p in part if p[0] >= day])

    return [(s[0][0], s[-1][0], len(s), sum(r for _, r in s) / len(s)) for s in cut(sorted(rows))]


def test_shifts_equal_trying_every_cut(spark):
    rng = random.Random(8)
    rows = []
    for movie in range(12):
        levels = [1.0, 4.5, 2.0, 4.0][: 1 + movie % 4]
        for user in range(rng.choice([1, 2, 40, 300])):
            day = rng.randrange(12_000, 12_060)
            level = levels[(day - 12_000) * len(levels) // 60]
            rating = 3.0 if movie == 5 else min(5.0, max(0.5, level + rng.choice([-0.5, 0.0, 0.5])))
            rows.append((user, movie, rating, day * DAY + rng.randrange(DAY)))
    got = movie_rating_shifts(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long"))
    epoch = datetime.date(1970, 1, 1)
    want = []
    for movie, own in groupby(sorted(rows, key=lambda r: r[1]), key=lambda r: r[1]):
        for k, (first, last, n, mean) in enumerate(plain_shifts([(ts // DAY, r) for *_, r, ts in own]), 1):
            days = [epoch + datetime.timedelta(days=d) for d in (first, last)]
            want.append((movie, k, *days, n, round(mean, 9)))
    assert sorted((*r[:5], round(r[5], 9)) for r in got.collect()) == want
    assert max(r[1] for r in want) > 2


def test_order_statistics_equal_a_sort(spark):
    rng = random.Random(4)
    groups = {
        1: [rng.random() for _ in range(3000)],
        2: [rng.choice([0.5, 0.5, 1e9, 1e-9]) for _ in range(500)],
        3: [7.0],
        4: [2.0] * 40 + [None, 2.0000001],
    }
    rows = spark.createDataFrame([(g, v) for g, of in groups.items() for v in of], "g int, v double")
    for place in (lambda m: 1, lambda m: m, lambda m: (m + 1) // 2, lambda m: m + 1 - (m + 1) // 10):
        want = {g: sorted(v for v in of if v is not None) for g, of in groups.items()}
        assert kth_smallest(rows, place, "g", "v") == {g: of[min(place(len(of)), len(of)) - 1] for g, of in want.items()}
