"""Quarantine: first failing check per row; clean rows go on to conform."""

import datetime as dt
import os

from reelflow.operators.quality import quarantine
from reelflow.plans.storage import conform_with_quarantine, quarantine_ratings, read_quarantine

FEED = "userId long, movieId long, rating double, timestamp long, batch_date date"
DAY = dt.date(2026, 3, 1)
NOON = 1772366400  # 2026-03-01 12:00:00 UTC

ROWS = [
    ((None, 1, 4.0, NOON, DAY), "null_key"),
    ((1, 1, None, None, DAY), "null_rating"),
    ((1, 2, 6.0, NOON, DAY), "rating_range"),
    ((1, 3, 3.77, NOON, DAY), "rating_grid"),
    ((1, 4, 3.5, None, DAY), "null_timestamp"),
    ((1, 5, 3.5, 700000000, DAY), "timestamp_range"),
    ((1, 6, 3.5, NOON + 86400 * 1000, DAY), "timestamp_range"),
    ((1, 7, 3.5, NOON, DAY), None),
]


def test_first_failing_check_and_split(spark):
    df = spark.createDataFrame([r for r, _ in ROWS], FEED)
    bad, clean = quarantine(df)
    got = sorted((r.movieId, r.reason) for r in bad.collect())
    assert got == sorted((r[1], reason) for r, reason in ROWS if reason)
    assert [r.movieId for r in clean.collect()] == [7]
    assert bad.count() + clean.count() == len(ROWS)


def test_clean_rows_are_conformed_and_bad_rows_stored(spark, scratch):
    df = spark.createDataFrame([r for r, _ in ROWS], FEED)
    path = os.path.join(scratch, "ratings_quarantine")
    clean = conform_with_quarantine(df, path)
    assert [tuple(r) for r in clean.collect()] == [(1, 7, 3.5, "2026-03-01 12:00:00")]
    conform_with_quarantine(df, path)
    stored = spark.read.parquet(path).select(*df.columns)
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(repr(r) for r, reason in ROWS if reason)


def test_a_corrected_delivery_takes_its_bad_rows_away(spark, scratch):
    path, clean = f"{scratch}/quarantine", [r for r, reason in ROWS if reason is None]
    conform_with_quarantine(spark.createDataFrame([r for r, _ in ROWS], FEED), path)
    assert read_quarantine(spark, path).count() == len(ROWS) - 1
    conform_with_quarantine(spark.createDataFrame(clean, FEED), path)
    assert read_quarantine(spark, path).collect() == []


def test_a_feed_without_bad_rows_has_an_empty_quarantine(spark, scratch):
    spark.createDataFrame([r for r, reason in ROWS if reason is None], FEED).write.parquet(f"{scratch}/ratings_feed.parquet")
    assert quarantine_ratings(spark, scratch).collect() == []
