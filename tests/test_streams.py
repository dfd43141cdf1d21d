"""Stream jobs: final tables when files arrive out of order, with restarts and failed batches."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from reelrank.plans import streams
from reelrank.sources.tables import RATING_EVENTS_SCHEMA, rating_events
from reelrank.streaming.feed import CurrentRatingsStream, DailyCountsStream, read_feed


def land(spark, data_dir, folder, parts):
    """Write some quarters of the feed as files, each a mix of all dates."""
    events = rating_events(spark, data_dir)
    quarter = F.pmod(F.xxhash64("user_id", "ts"), F.lit(4))
    for part in parts:
        events.where(quarter == part).coalesce(1).write.mode("append").parquet(folder)


def test_current_ratings_after_a_restart_and_a_failed_batch(spark, sf0001, scratch):
    class FailsOnce(CurrentRatingsStream):
        failed = False

        def publish_effects(self, version):
            if version == 1 and not FailsOnce.failed:
                FailsOnce.failed = True
                raise RuntimeError("made up for the test")
            super().publish_effects(version)

    def job():
        return FailsOnce(spark, f"{scratch}/home", refit_lambda=4.9, snapshot_every=2, keep_stats=True)

    def feed():
        return read_feed(spark, f"{scratch}/landing", files_per_batch=1)

    land(spark, sf0001, f"{scratch}/landing", [2, 0])
    with pytest.raises(StreamingQueryException):
        job().run(feed())  # stops after the second batch's rows and snapshot are written
    job().run(feed())
    job().run(feed())  # nothing new
    land(spark, sf0001, f"{scratch}/landing", [3, 1])
    job().run(feed())
    assert FailsOnce.failed
    assert_matches_sql(job().current_ratings(), streams.STREAM_CURRENT_RATINGS_SQL, sf0001)
    assert_matches_sql(job().movie_stats(), streams.STREAM_MOVIE_RATING_STATS_SQL, sf0001)
    assert_matches_sql(job().latest_effects(), streams.STREAM_BIAS_MODEL_REFRESH_SQL, sf0001)


def test_rare_refits_still_publish_the_last_batch(spark, sf0001, scratch):
    land(spark, sf0001, f"{scratch}/landing", range(4))
    job = CurrentRatingsStream(spark, f"{scratch}/home", refit_lambda=4.9, refit_every=3)
    job.run(read_feed(spark, f"{scratch}/landing", files_per_batch=1))
    assert_matches_sql(job.latest_effects(), streams.STREAM_BIAS_MODEL_REFRESH_SQL, sf0001)


def test_daily_counts_after_a_restart_and_a_repeated_batch(spark, sf0001, scratch):
    job = DailyCountsStream(spark, f"{scratch}/home")
    land(spark, sf0001, f"{scratch}/landing", [3, 1])
    job.run(read_feed(spark, f"{scratch}/landing"))
    job._write_batch(spark.read.parquet(f"{scratch}/landing"), 0)
    land(spark, sf0001, f"{scratch}/landing", [0, 2])
    DailyCountsStream(spark, f"{scratch}/home").run(read_feed(spark, f"{scratch}/landing"))
    assert_matches_sql(job.daily_counts(), streams.STREAM_DAILY_RATING_COUNTS_SQL, sf0001)


def test_daily_counts_hold_files_that_arrive_late(spark, scratch):
    # Made-up ratings: the last file was received nine days before the newest.
    start = datetime.datetime(2008, 1, 1, 12, tzinfo=datetime.timezone.utc)
    job = DailyCountsStream(spark, f"{scratch}/home")
    for file, day in enumerate((5, 9, 10, 1)):
        at = start + datetime.timedelta(days=day)
        rows = [(user, file, 4.0, int(at.timestamp()), at) for user in range(5)]
        rows.append(rows[0])  # delivered twice
        frame = spark.createDataFrame(rows, RATING_EVENTS_SCHEMA).coalesce(1)
        frame.write.mode("append").parquet(f"{scratch}/landing")
        job.run(read_feed(spark, f"{scratch}/landing"))
    counts = {r.day.day: r.n_on_time + r.n_late for r in job.daily_counts().collect()}
    assert counts == {6: 5, 10: 5, 11: 5, 2: 5}
    assert [r.day.day for r in job.closed_days.read().collect()] == [2]
