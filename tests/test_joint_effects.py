"""Jointly fitted effects against a direct solve of the normal equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelrank.operators.joint_effects import fit_joint_effects
from reelrank.store import Store


@pytest.mark.parametrize("penalty", [0.5, 4.9])
def test_equals_a_direct_solve(spark, penalty):
    rng = random.Random(3)
    # Made-up catalogue: repeated and empty genres, a missing list, and movies that it lacks.
    listed = {1: "Drama|War", 2: "Drama|Drama", 3: "", 4: None, 5: "War|", 6: "Comedy", 7: "drama"}
    movies = list(range(1, 12))
    pairs = {(u, m) for u in range(40) for m in movies if rng.random() < (0.9 if m == 7 or u == 9 else 0.2)}
    rows = [(u, m, rng.choice([1.0, 3.5, 5.0]), rng.choice([None, -1, 3, 4])) for u, m in sorted(pairs)]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, movie_age int")
    catalog = spark.createDataFrame(list(listed.items()), "movie_id long, genres string")
    mu = float(np.mean([r[2] for r in rows]))

    names = {}
    effects = []
    for user, movie, _, age in rows:
        text = listed.get(movie) or "(no genres listed)"
        genres = sorted(set(text.split("|")))
        own = {("user", user): 1.0, ("movie", movie): 1.0, ("age", age): 1.0}
        own |= {("genre", g): 1 / len(genres) for g in genres}
        effects.append({names.setdefault(k, len(names)): v for k, v in own.items()})
    design = np.zeros((len(rows), len(names)))
    for k, own in enumerate(effects):
        design[k, list(own)] = list(own.values())
    centred = np.array([r[2] for r in rows]) - mu
    solved = np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), design.T @ centred)

    fit = fit_joint_effects(train, catalog, mu, penalty, Store.for_run(spark, "test"))
    for table, kind in ((fit.movies, "movie"), (fit.users, "user"), (fit.ages, "age"), (fit.genres, "genre")):
        found = {r[0]: r[1] for r in table.collect()}
        assert found == pytest.approx({k[1]: solved[at] for k, at in names.items() if k[0] == kind}, abs=1e-6)
    got = {(r.user_id, r.movie_id): r.prediction for r in fit.transform(train).collect()}
    assert got == pytest.approx({r[:2]: mu + p for r, p in zip(rows, design @ solved)}, abs=1e-6)
    unseen = spark.createDataFrame([(0, 7, 99), (0, 99, 3), (99, 7, 3)], "user_id long, movie_id long, movie_age int")
    known = {(r.user_id, r.movie_id): r.prediction for r in fit.transform(unseen).collect()}
    assert known[0, 7] is not None and known[0, 99] is None and known[99, 7] is None
