"""Reproducible stratified splits and cold-start repair.

Splits are exact and independent of partitioning: every row gets a rank
inside its rating stratum from the MD5 of ``'seed|user_id|movie_id'`` (ties
broken by the key), and the first ``ceil(p * n)`` ranks of a stratum form the
holdout. Folds take ``(rank - 1) mod k + 1``.

An exact rank would normally need a window over the whole stratum, which
sends a quarter or more of all rows to one task. Instead each stratum is cut
into hash buckets by a hex prefix of the MD5; because the prefix orders the
same way as the full hash, a bucket's rows precede the next bucket's. A small
table of bucket sizes gives each bucket's starting offset, and a window over
one bucket gives the rank inside it. The bucket count grows with the data so
buckets stay around a million rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRATUM_QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
BUCKET_TARGET_ROWS = 1 << 20

KEY = ["user_id", "movie_id"]


def stratum_breaks(df: DataFrame, value_col: str = "rating") -> tuple[list[float], int]:
    """Distinct 0/25/50/75/100% quantiles of ``value_col`` and the row count.

    Quantiles interpolate linearly between order statistics. The exact
    percentile aggregate keeps one counter per distinct value, which is small
    for star ratings and merges map-side. Only the five numbers reach the
    driver.
    """
    row = df.agg(
        F.percentile(F.col(value_col), STRATUM_QUANTILES).alias("q"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    n = int(row["n"])
    if n == 0 or row["q"] is None:
        return [], n
    return sorted(set(float(v) for v in row["q"])), n


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """Stratum number of ``value``: interval ``(b[j-1], b[j]]``, from 1.

    The first interval also holds the minimum, and a single break gives a
    single stratum.
    """
    expr = F.lit(1)
    for b in breaks[1:-1]:
        expr = expr + F.when(value > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def hash_order_key(seed: int, key_cols: list[str] = KEY) -> Column:
    """Lower-case hex MD5 of ``'seed|k1|k2'`` with keys in plain decimal."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols]))


def prefix_length(n_rows: int, target: int = BUCKET_TARGET_ROWS) -> int:
    """Hex digits of hash prefix so buckets hold about ``target`` rows."""
    if n_rows <= target:
        return 1
    return max(1, math.ceil(math.log(n_rows / target, 16)) + 1)


def _bucket_offsets(hashed: DataFrame, stratum_col: str) -> DataFrame:
    """Rows in the buckets before each (``_offset``) and in its whole stratum (``stratum_n``)."""
    sizes = hashed.groupBy(stratum_col, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(stratum_col).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(stratum_col)
    return sizes.select(
        stratum_col,
        "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bn").over(whole).alias("stratum_n"),
    )


def rank_within_strata(
    df: DataFrame,
    stratum_col: str,
    seed: int,
    n_rows: int,
    key_cols: list[str] = KEY,
) -> DataFrame:
    """Add ``rank`` (1-based, by hash then key) and ``stratum_n`` per stratum.

    Exact, deterministic and free of any single-task window over a stratum.
    """
    key_hash = hash_order_key(seed, key_cols)
    hashed = df.withColumn("_bucket", F.substring(key_hash, 1, prefix_length(n_rows)))
    offsets = _bucket_offsets(hashed, stratum_col)
    in_bucket = Window.partitionBy(stratum_col, "_bucket").orderBy(
        "_h", *[F.col(c) for c in key_cols]
    )
    # The hash is worked out again behind the shuffle: it takes more room than a row.
    placed = hashed.repartition(stratum_col, "_bucket").withColumn("_h", key_hash)
    ranked = placed.withColumn("_rn", F.row_number().over(in_bucket))
    return (
        ranked.join(offsets, [stratum_col, "_bucket"], "inner")
        .withColumn("rank", F.col("_offset") + F.col("_rn"))
        .drop("_h", "_bucket", "_rn", "_offset")
    )


def stratified_holdout(ratings: DataFrame, seed: int = 1, p: float = 0.1) -> DataFrame:
    """Seeded holdout share ``p`` of ``ratings``, stratified on the rating.

    Returns every input row with ``stratum`` and ``split`` ('holdout' for the
    first ``ceil(p * n)`` ranks of a stratum of ``n`` rows, else 'train').
    """
    breaks, n = stratum_breaks(ratings)
    hashed = (
        ratings.withColumn("stratum", stratum_of(F.col("rating"), breaks))
        .withColumn("_h", hash_order_key(seed))
        .withColumn("_bucket", F.substring("_h", 1, prefix_length(n)))
    )
    # Exact decimal arithmetic: ceil(0.1 * 30) must be 3, which binary
    # floating point would round up to 4.
    share = F.lit(Decimal(repr(float(p))))
    # One bucket of each stratum holds the last holdout rank. Buckets before it are
    # holdout and those after it are not, so only its own rows are ranked.
    cut = (
        _bucket_offsets(hashed, "stratum")
        .withColumn("_wanted", F.ceil(share * F.col("stratum_n")))
        .where("_offset < _wanted")
        .groupBy("stratum", "_wanted")
        .agg(F.max("_bucket").alias("_cut"), F.max("_offset").alias("_before"))
    )
    placed = hashed.join(F.broadcast(cut), "stratum", "left")
    split = F.when(F.col("_in_holdout"), F.lit("holdout")).otherwise(F.lit("train")).alias("split")
    columns = ["stratum", *ratings.columns, split]
    at_cut = F.col("_bucket").eqNullSafe(F.col("_cut"))
    whole = placed.where(~at_cut).withColumn("_in_holdout", F.col("_bucket") < F.col("_cut")).select(*columns)
    order = Window.partitionBy("stratum").orderBy("_h", *KEY)
    ranked = placed.where(at_cut).withColumn("_rank", F.col("_before") + F.row_number().over(order))
    return whole.unionByName(ranked.withColumn("_in_holdout", F.col("_rank") <= F.col("_wanted")).select(*columns))


def stratified_kfold(train: DataFrame, seed: int = 2019, k: int = 10) -> DataFrame:
    """Assign ``fold`` 1..k to each row, stratified on the rating.

    Within a stratum, fold sizes differ by at most one.
    """
    breaks, n = stratum_breaks(train)
    with_stratum = train.withColumn("_stratum", stratum_of(F.col("rating"), breaks))
    ranked = rank_within_strata(with_stratum, "_stratum", seed, n)
    fold = (F.pmod(F.col("rank") - 1, F.lit(k)) + 1).cast("int")
    return ranked.withColumn("fold", fold).drop("rank", "stratum_n", "_stratum")


def cold_start_repair(split: DataFrame) -> DataFrame:
    """Move holdout rows with a user or movie unseen in train into train.

    Membership is tested against the split before any move, so every holdout
    row of a new user moves. Users and movies with training rows are found by
    distinct aggregates (skew-safe thanks to partial aggregation) and joined
    back; only holdout rows take part in the joins. Adds ``moved``.
    """
    train = split.where(F.col("split") == "train")
    holdout = split.where(F.col("split") == "holdout")
    train_users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    train_movies = train.select("movie_id").distinct().withColumn("_m", F.lit(True))
    checked = (
        holdout.join(train_users, "user_id", "left")
        .join(train_movies, "movie_id", "left")
        .withColumn("moved", F.col("_u").isNull() | F.col("_m").isNull())
        .withColumn(
            "split", F.when(F.col("moved"), F.lit("train")).otherwise(F.lit("holdout"))
        )
        .drop("_u", "_m")
    )
    kept = train.withColumn("moved", F.lit(False))
    return kept.unionByName(checked.select(*kept.columns))


def fold_cold_start_repair(folds: DataFrame) -> DataFrame:
    """Mark which rows may be test rows in their own fold (``eval_fold``).

    ``eval_fold`` is null when all rows of the user, or all rows of the
    movie, lie in one fold: testing such a row would leave its user or movie
    unseen in that fold's training part. The fold spread per user and per
    movie comes from grouped min/max aggregates joined back on the key.
    """
    by_user = folds.groupBy("user_id").agg(
        (F.min("fold") == F.max("fold")).alias("_user_one_fold")
    )
    by_movie = folds.groupBy("movie_id").agg(
        (F.min("fold") == F.max("fold")).alias("_movie_one_fold")
    )
    joined = folds.join(by_user, "user_id", "left").join(by_movie, "movie_id", "left")
    eval_fold = F.when(
        F.col("_user_one_fold") | F.col("_movie_one_fold"), F.lit(None).cast("int")
    ).otherwise(F.col("fold"))
    return joined.withColumn("eval_fold", eval_fold).drop("_user_one_fold", "_movie_one_fold")
