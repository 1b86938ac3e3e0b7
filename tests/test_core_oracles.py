"""Each core job against its DuckDB reference statement at sf0.01 and on the odd tables."""

import pytest

from reelflow.plans import core
from tests.compare import assert_same_rows, duck, duck_columns
from tests.conftest import data_root, sf_dir

CASES = {
    "conform_ratings": core.CONFORM_RATINGS_SQL,
    "conform_movies": core.CONFORM_MOVIES_SQL,
    "conform_tags": core.CONFORM_TAGS_SQL,
    "epoch_to_text": core.EPOCH_TO_TEXT_SQL,
    "min_support_keys": core.MIN_SUPPORT_KEYS_SQL,
    "restrict_to_keys": core.RESTRICT_TO_KEYS_SQL,
    "distinct_rows": core.DISTINCT_ROWS_SQL,
    "mean_by_key": core.MEAN_BY_KEY_SQL,
    "mean_over_key": core.MEAN_OVER_KEY_SQL,
    "rank_within_key": core.RANK_WITHIN_KEY_SQL,
    "top_k": core.TOP_K_SQL,
    "round_to_decimal": core.ROUND_TO_DECIMAL_SQL,
    "top_rated": core.TOP_RATED_SQL,
    "split_genres": core.SPLIT_GENRES_SQL,
    "matched_rows": core.MATCHED_ROWS_SQL,
    "new_rows": core.NEW_ROWS_SQL,
    "retained_rows": core.RETAINED_ROWS_SQL,
    "union_rows": core.UNION_ROWS_SQL,
    "upsert_ratings": core.UPSERT_RATINGS_SQL,
    "upsert_movies": core.UPSERT_MOVIES_SQL,
    "upsert_empty_target": core.UPSERT_EMPTY_TARGET_SQL,
    "upsert_tags": core.UPSERT_TAGS_SQL,
}

ORDERED = {"top_k", "top_rated"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    d = sf_dir(folder) if folder != "odd" else f"{data_root()}/odd"
    df = getattr(core, name)(spark, d)
    con = duck(d)
    assert df.columns == duck_columns(con, CASES[name])
    assert_same_rows(df, con, CASES[name], ordered=name in ORDERED)
