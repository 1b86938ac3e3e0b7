"""Report jobs against their DuckDB reference statements at sf0.01 and on the odd tables."""

import pytest

from reelflow.plans import analytics as an
from tests.compare import assert_same_rows, duck, duck_columns
from tests.conftest import data_root, sf_dir

CASES = {
    "latest_rating_per_key": an.LATEST_RATING_PER_KEY_SQL,
    "as_of_ratings": an.AS_OF_RATINGS_SQL,
    "movie_rating_stats": an.MOVIE_RATING_STATS_SQL,
    "rating_histogram": an.RATING_HISTOGRAM_SQL,
    "user_activity": an.USER_ACTIVITY_SQL,
    "rating_drift": an.RATING_DRIFT_SQL,
    "ratings_per_day": an.RATINGS_PER_DAY_SQL,
    "late_ratings": an.LATE_RATINGS_SQL,
    "duplicate_keys": an.DUPLICATE_KEYS_SQL,
    "batch_change_summary": an.BATCH_CHANGE_SUMMARY_SQL,
    "rating_history_scd2": an.RATING_HISTORY_SCD2_SQL,
    "orphan_ratings": an.ORPHAN_RATINGS_SQL,
    "movies_without_ratings": an.MOVIES_WITHOUT_RATINGS_SQL,
    "parse_release_year": an.PARSE_RELEASE_YEAR_SQL,
    "genre_counts": an.GENRE_COUNTS_SQL,
    "genre_cooccurrence": an.GENRE_COOCCURRENCE_SQL,
    "genre_rating_stats": an.GENRE_RATING_STATS_SQL,
    "top_rated_by_genre": an.TOP_RATED_BY_GENRE_SQL,
    "top_rated_by_decade": an.TOP_RATED_BY_DECADE_SQL,
    "user_genre_profile": an.USER_GENRE_PROFILE_SQL,
    "snapshot_diff": an.SNAPSHOT_DIFF_SQL,
    "delivery_readiness": an.DELIVERY_READINESS_SQL,
    "quarantine_summary": an.QUARANTINE_SUMMARY_SQL,
    "ratings_before_catalogue": an.RATINGS_BEFORE_CATALOGUE_SQL,
    "genre_trend": an.GENRE_TREND_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, folder):
    d = sf_dir(folder) if folder != "odd" else f"{data_root()}/odd"
    df = getattr(an, name)(spark, d)
    con = duck(d)
    assert df.columns == duck_columns(con, CASES[name])
    assert_same_rows(df, con, CASES[name])
