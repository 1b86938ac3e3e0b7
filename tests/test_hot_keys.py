"""Joins in which one movie has a large part of the rows: these must not be sorted in one task."""

import datetime as dt

from reelflow.operators.aggregates import min_support_keys, restrict_to_keys
from reelflow.streaming.enrich import RATING, catalogue_versions, enriched

DAY = dt.date(2026, 3, 1)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_restricted_rows_are_not_sorted(spark):
    rows = spark.createDataFrame([(u, m) for u in range(6) for m in (1, None)] + [(1, 2)], "userId int, movieId int")
    kept = restrict_to_keys(rows, min_support_keys(rows))
    assert "ShuffledHashJoin" in plan(kept)
    assert sorted(tuple(r) for r in kept.collect()) == [(u, 1) for u in range(6)]


def test_enriched_ratings_are_not_sorted(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 0, DAY), (2, 3, 4.0, 0, DAY)], "userId long, movieId long, rating double, timestamp long, batch_date date")
    movies = spark.createDataFrame([(1, "A", "x", DAY, 0)], "movieId long, title string, genres string, batch_date date, arrived long")
    found = enriched(ratings.select(*RATING), catalogue_versions(movies))
    assert "ShuffledHashJoin" in plan(found)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 4.0, 0, DAY, "A", "x", DAY)]
