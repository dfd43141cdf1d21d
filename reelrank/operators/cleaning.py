"""Validation and de-duplication of the rating feed.

The feed redelivers rows, re-rates pairs and carries impossible values.
``validate_rating_events`` splits off the rows that cannot be real ratings;
``current_ratings`` keeps one newest valid rating per (user, movie). Both are
single-pass, partitioned operators: validation is a narrow filter, and the
newest-row pick is a hash aggregate on the pair key with map-side partial
aggregation, so even a very hot user or movie never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten values on the half-star scale.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# 1995-01-01 00:00:00 UTC: no rating can be older than the service.
MIN_VALID_TS = 788918400

EVENT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "received_at"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def is_valid_rating(rating: Column) -> Column:
    """True when ``rating`` is one of the ten half-star values."""
    return rating.isin(VALID_RATINGS)


def reject_reason(rating: Column, ts: Column, received_at: Column) -> Column:
    """Why a feed row cannot be a real rating, or null when it can.

    The checks run in order: a missing rating, a rating off the half-star
    scale, then a timestamp before 1995 or after the row was received.
    """
    bad_ts = (ts < F.lit(MIN_VALID_TS)) | (ts > F.unix_seconds(received_at))
    return (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when(~is_valid_rating(rating), F.lit("bad_rating"))
        .when(bad_ts | ts.isNull() | received_at.isNull(), F.lit("bad_ts"))
    )


def with_reject_reason(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "reject_reason",
        reject_reason(F.col("rating"), F.col("ts"), F.col("received_at")),
    )


def validate_rating_events(events: DataFrame) -> DataFrame:
    """Rejected feed rows, every copy kept, with their reject reason."""
    return with_reject_reason(events.select(*EVENT_COLUMNS)).where(
        F.col("reject_reason").isNotNull()
    )


def accepted_rating_events(events: DataFrame) -> DataFrame:
    """Feed rows that pass validation (the complement of the quarantine)."""
    return with_reject_reason(events.select(*EVENT_COLUMNS)).where(
        F.col("reject_reason").isNull()
    ).drop("reject_reason")


def newest_per_pair(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per (user_id, movie_id): the greatest by ``order_cols``.

    ``max`` over a struct compares field by field, so this is a plain hash
    aggregate with partial aggregation: no sort, no window, no hot task.
    Equal rows collapse to one, so redeliveries count once.
    """
    payload = [c for c in rows.columns if c not in ("user_id", "movie_id")]
    ordered = order_cols + [c for c in payload if c not in order_cols]
    best = rows.groupBy("user_id", "movie_id").agg(
        F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    )
    return best.select("user_id", "movie_id", *[F.col(f"_best.{c}").alias(c) for c in payload])


def current_ratings(events: DataFrame) -> DataFrame:
    """The cleaned rating set R: newest valid rating per user and movie.

    Newest means greatest ``ts``, then greatest ``received_at``, then greatest
    rating. The result does not change when input rows are copied or
    reordered.
    """
    valid = accepted_rating_events(events)
    best = newest_per_pair(valid, ["ts", "received_at", "rating"])
    return best.select(*RATING_COLUMNS)
