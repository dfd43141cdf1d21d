"""Structured Streaming jobs over the rating feed.

Both jobs keep their progress in a checkpoint folder, so a stopped job resumes
at the first file it has not processed, and write what each micro-batch adds
under the batch's id. A batch that runs again after a failure overwrites its
own rows. Files may arrive in any order: neither job has a watermark, so no row
is ever too late.

- ``CurrentRatingsStream``: the newest rating of a pair is a maximum, which does
  not depend on order. Each batch stores its own newest rating per pair, and the
  table is the maximum over batches.
- ``DailyCountsStream``: redelivered copies carry the same ``received_at``, so
  only the months in which a batch's rows were received are counted anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.time import SECONDS_PER_DAY, utc_date, utc_day_start_seconds
from reelrank.operators.bias import fit_bias_model
from reelrank.operators.cleaning import (
    accepted_rating_events,
    newest_per_pair,
    validate_rating_events,
)
from reelrank.sources.tables import RATING_EVENTS_SCHEMA
from reelrank.store import VersionedTable

# Ratings received before the end of their day plus seven days are on time.
ON_TIME_DAYS = 8
# Micro-batches between snapshots of the current ratings.
SNAPSHOT_EVERY = 20
NEWEST_FIRST = ["ts", "received_at", "rating"]
BATCH_ROWS = T.StructType([*RATING_EVENTS_SCHEMA, T.StructField("batch", T.LongType())])
MONTH_ROWS = T.StructType([*BATCH_ROWS, T.StructField("month", T.DateType())])


def read_feed(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed's Parquet files at ``path`` (a folder or pattern) as a stream."""
    reader = spark.readStream.schema(RATING_EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(
    feed: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class CurrentRatingsStream:
    """Current ratings, movie statistics and Model 6 effects from the feed.

    With ``refit_lambda`` the effects are refitted from the whole current table
    every ``refit_every`` batches, and after the last batch of a run that drains
    the feed. With ``keep_stats`` each batch also updates the stored table of
    movie statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        refit_lambda: float | None = None,
        refit_every: int = 1,
        snapshot_every: int = SNAPSHOT_EVERY,
        keep_stats: bool = False,
    ):
        self.spark = spark
        self.home = home.rstrip("/")
        self.refit_lambda = refit_lambda
        self.refit_every = refit_every
        self.snapshot_every = snapshot_every
        self.keep_stats = keep_stats
        self.stats = VersionedTable(spark, f"{self.home}/movie_stats")
        self.snapshots = VersionedTable(spark, f"{self.home}/snapshots")
        self.effects = VersionedTable(spark, f"{self.home}/effects")

    def run(self, feed: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start or resume; with ``available_now``, process what is there and stop."""
        query = _start(feed, self._write_batch, f"{self.home}/checkpoint", available_now)
        if available_now and self.refit_lambda is not None:
            newest = self._batches().agg(F.max("batch")).first()[0]
            if newest is not None and newest != self.effects.latest_version():
                self.publish_effects(newest)
        return query

    def _write_batch(self, events: DataFrame, batch: int) -> None:
        validate_rating_events(events).write.mode("overwrite").parquet(
            f"{self.home}/quarantine/batch={batch}"
        )
        newest_per_pair(accepted_rating_events(events), NEWEST_FIRST).write.mode("overwrite").parquet(
            f"{self.home}/ratings/batch={batch}"
        )
        if (batch + 1) % self.snapshot_every == 0:
            self.snapshots.write(newest_per_pair(self._rows(batch), NEWEST_FIRST), batch)
        if self.keep_stats:
            self._upsert_stats(batch)
        if self.refit_lambda is not None and (batch + 1) % self.refit_every == 0:
            self.publish_effects(batch)

    def _batches(self) -> DataFrame:
        return self.spark.read.schema(BATCH_ROWS).parquet(f"{self.home}/ratings")

    def _rows(self, until: int | None = None) -> DataFrame:
        """Rows with the newest rating of every pair, up to the batch ``until``.

        These are the newest snapshot older than that batch and all batches after it.
        """
        rows = self._batches()
        version = self.snapshots.latest_version(until)
        if version is not None:
            rows = rows.where(F.col("batch") > version)
        if until is not None:
            rows = rows.where(F.col("batch") <= until)
        rows = rows.drop("batch")
        return rows if version is None else rows.unionByName(self.snapshots.read(version))

    def _upsert_stats(self, batch: int) -> None:
        """Write the movie statistics of the last version with the changes since it.

        A new pair adds a rating; a newer rating of a known pair replaces its value.
        Only pairs that arrived since are looked up in the older rows.
        """
        pair = ["user_id", "movie_id"]
        last = self.stats.latest_version(batch)
        arrived = self._batches().where((F.col("batch") > (-1 if last is None else last)) & (F.col("batch") <= batch))
        arrived = arrived.drop("batch")
        rows = arrived.withColumn("known", F.lit(False))
        if last is not None:
            known = self._rows(last).join(arrived.select(*pair), pair, "left_semi")
            rows = rows.unionByName(known.withColumn("known", F.lit(True)))
        newest = F.struct(*NEWEST_FIRST)
        changes = rows.groupBy(*pair).agg(
            F.max(newest)["rating"].alias("now"), F.max(F.when(F.col("known"), newest))["rating"].alias("before")
        )
        stats = changes.select(
            "movie_id",
            F.col("before").isNull().cast("long").alias("n"),
            (F.col("now") - F.coalesce("before", F.lit(0.0))).alias("stars"),
        )
        if last is not None:
            stats = stats.unionByName(self.stats.read(last))
        self.stats.write(stats.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars")), batch)

    def current_ratings(self) -> DataFrame:
        """One row per user and movie: the newest valid rating so far."""
        return newest_per_pair(self._rows(), NEWEST_FIRST).select("user_id", "movie_id", "rating", "ts")

    def movie_stats(self) -> DataFrame:
        """Per movie: how many users rate it now, and their mean rating; needs ``keep_stats``."""
        return self.stats.read().select("movie_id", "n", (F.col("stars") / F.col("n")).alias("mean_rating"))

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.home}/quarantine").drop("batch")

    def publish_effects(self, version: int) -> None:
        """Refit Model 6 on the current table and write it as ``version``."""
        model = fit_bias_model(self.current_ratings(), self.refit_lambda, self.refit_lambda)
        movies = model.movie_effects.select(
            F.lit("movie").alias("side"), F.col("movie_id").alias("id"),
            F.col("n_i").cast("long").alias("n"), F.col("b_i").alias("effect"),
        )
        users = model.user_effects.select(
            F.lit("user").alias("side"), F.col("user_id").alias("id"),
            F.col("n_u").cast("long").alias("n"), F.col("b_u").alias("effect"),
        )
        mean = movies.agg(F.sum("n").alias("n")).select(
            F.lit("mu").alias("side"), F.lit(None).cast("long").alias("id"), "n",
            F.lit(model.mu).cast("double").alias("effect"),
        )
        self.effects.write(movies.unionByName(users).unionByName(mean), version)

    def latest_effects(self) -> DataFrame:
        """The newest published version of the effect table."""
        return self.effects.read()


class DailyCountsStream:
    """On-time and late rating counts per UTC day on which ratings were given."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home.rstrip("/")
        self.closed_days = VersionedTable(spark, f"{self.home}/closed_days")

    def run(self, feed: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start or resume; with ``available_now``, process what is there and stop."""
        return _start(feed, self._write_batch, f"{self.home}/checkpoint", available_now)

    def _write_batch(self, events: DataFrame, batch: int) -> None:
        month = F.trunc(utc_date(F.unix_seconds("received_at")), "month")
        rows = accepted_rating_events(events).withColumn("month", month)
        # Ranges keep a month's rows in few files and split a busy month over tasks.
        rows.repartitionByRange("month", "user_id", "movie_id").write.mode("overwrite").partitionBy(
            "month"
        ).parquet(f"{self.home}/accepted/batch={batch}")

        accepted = self.spark.read.schema(MONTH_ROWS).parquet(f"{self.home}/accepted")
        # At most one value a calendar month.
        touched = [r.month for r in accepted.where(F.col("batch") == batch).select("month").distinct().collect()]
        copies_gone = (
            accepted.where((F.col("batch") <= batch) & F.col("month").isin(touched)).drop("batch").distinct()
        )
        day = utc_date(F.col("ts"))
        on_time = F.unix_seconds("received_at") < utc_day_start_seconds(day) + ON_TIME_DAYS * SECONDS_PER_DAY
        copies_gone.groupBy("month", day.alias("day")).agg(
            F.count_if(on_time).alias("n_on_time"),
            F.count_if(~on_time).alias("n_late"),
            F.max("received_at").alias("newest"),
        ).write.mode("overwrite").parquet(f"{self.home}/counts/batch={batch}")

        newest = self._counts().agg(F.unix_seconds(F.max("newest"))).first()[0]
        end = utc_day_start_seconds(F.col("day")) + ON_TIME_DAYS * SECONDS_PER_DAY
        self.closed_days.write(self.daily_counts().where(end <= F.lit(newest)), batch)

    def _counts(self) -> DataFrame:
        schema = "month date, day date, n_on_time long, n_late long, newest timestamp, batch long"
        return self.spark.read.schema(schema).parquet(f"{self.home}/counts")

    def daily_counts(self) -> DataFrame:
        """Per day: on-time and late ratings, by the last count of each month of receipt."""
        last = self._counts().groupBy("month", "day").agg(
            F.max(F.struct("batch", "n_on_time", "n_late")).alias("last")
        )
        return last.groupBy("day").agg(
            F.sum("last.n_on_time").alias("n_on_time"), F.sum("last.n_late").alias("n_late")
        )
