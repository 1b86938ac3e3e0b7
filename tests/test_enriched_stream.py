"""Ratings that wait for their catalogue row: micro-batches, restarts and replays change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from reelflow.streaming.enrich import Enrichment
from tests.compare import assert_same_rows, duck

RATINGS = "userId long, movieId long, rating double, timestamp long, batch_date date"
MOVIES = "movieId long, title string, genres string, batch_date date"
D = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(4)]


def land(feed, path, by, first, last):
    """Add the feed's deliveries of some days, in as many files as days."""
    rows = feed.where(F.col("batch_date").between(F.lit(first), F.lit(last)))
    rows.repartition(by, "batch_date").write.mode("append").parquet(path)


def test_a_replayed_batch_goes_by_the_catalogue_it_knew(spark, scratch):
    sinks = Enrichment(spark, scratch)
    sinks.release()
    assert sinks.emitted().count() == 0
    sinks.add_catalogue(spark.createDataFrame([(1, "One", None, D[0]), (1, None, "x", D[0]), (1, "Uno", "y", D[2])], MOVIES), 0)
    sinks.release()
    ratings = spark.createDataFrame([(1, 1, 4.0, 0, D[1]), (1, 2, 4.0, 0, D[1]), (1, 2, 4.0, 0, D[1]), (1, None, 4.0, 0, D[1])], RATINGS)
    sinks.add_ratings(ratings, 0)
    # The job stops before the batch is committed; the missing movie arrives before the replay.
    sinks.add_catalogue(spark.createDataFrame([(2, "Two", "z", D[3])], MOVIES), 1)
    sinks.release()
    sinks.add_ratings(ratings, 0)
    sinks.release()
    sinks.add_ratings(spark.createDataFrame([(None, 1, None, None, D[3])], RATINGS), 1)
    assert sorted(map(tuple, sinks.emitted().collect()), key=repr) == [
        (1, 1, 4.0, 0, D[1], "One", None, D[1]), *[(1, 2, 4.0, 0, D[1], "Two", "z", D[3])] * 2,
        (None, 1, None, None, D[3], "Uno", "y", D[3])]
