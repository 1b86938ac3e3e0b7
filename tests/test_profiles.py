"""Profiles, charts and retention against their reference statements and on odd rows."""

import datetime as dt

import pytest

from reelflow.operators.profiles import movie_profiles
from reelflow.plans import profiles
from tests.compare import assert_same_rows, duck, duck_columns
from tests.conftest import data_root

CASES = {"movie_profiles": profiles.MOVIE_PROFILES_SQL, "user_retention": profiles.USER_RETENTION_SQL,
         "weekly_chart": profiles.WEEKLY_CHART_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    d = f"{data_root()}/{folder}"
    df, con = getattr(profiles, name)(spark, d), duck(d)
    assert df.columns == duck_columns(con, CASES[name])
    assert_same_rows(df, con, CASES[name])


def test_a_movie_without_ratings_or_tags_has_empty_lists(spark):
    day = dt.date(2026, 3, 1)
    movies = spark.createDataFrame([(1, None, None, day), (1, "B (2001)", "b|A| a|", day)],
                                   "movieId long, title string, genres string, batch_date date")
    ratings = spark.createDataFrame([], "userId long, movieId long, rating double")
    tags = spark.createDataFrame([], "userId long, movieId long, tag string")
    assert [tuple(r) for r in movie_profiles(movies, ratings, tags).collect()] == [(1, "B (2001)", 2001, ["a", "b"], 0, None, [])]
