"""One case per rule of the merge, the top-rated report and the genre split."""

from decimal import Decimal

import pytest

from reelflow.operators import merge
from reelflow.operators.aggregates import top_rated
from reelflow.operators.conform import RATINGS, conform, empty_table

R = "userId int, movieId int, rating double, timestamp string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_two_batch_rows_with_one_key_both_stay(spark):
    t = spark.createDataFrame([(1, 1, 3.0, "a")], R)
    b = spark.createDataFrame([(1, 1, 4.0, "b"), (1, 1, 5.0, "c")], R)
    assert rows(merge.upsert(t, b, RATINGS.keys)) == [(1, 1, 4.0, "b"), (1, 1, 5.0, "c")]


@pytest.mark.parametrize("target_distinct", [False, True])
def test_identical_rows_collapse(spark, target_distinct):
    t = spark.createDataFrame([(2, 2, 3.0, "a")] * (1 if target_distinct else 2), R)
    b = spark.createDataFrame([(1, 1, 4.0, "b"), (1, 1, 4.0, "b")], R)
    assert rows(merge.upsert(t, b, RATINGS.keys, target_distinct)) == \
        [(1, 1, 4.0, "b"), (2, 2, 3.0, "a")]


@pytest.mark.parametrize("target_distinct", [False, True])
def test_null_keys_match_nothing(spark, target_distinct):
    t = spark.createDataFrame([(None, 1, 3.0, "a"), (None, 2, 1.0, "x")], R)
    b = spark.createDataFrame([(None, 1, 4.0, "b"), (None, 2, 1.0, "x")], R)
    assert rows(merge.upsert(t, b, RATINGS.keys, target_distinct)) == \
        [(None, 1, 3.0, "a"), (None, 1, 4.0, "b"), (None, 2, 1.0, "x")]


def test_null_value_in_batch_is_stored(spark):
    t = spark.createDataFrame([(1, 1, 3.0, "a")], R)
    b = spark.createDataFrame([(1, 1, None, "b")], R)
    assert rows(merge.upsert(t, b, RATINGS.keys)) == [(1, 1, None, "b")]


def test_empty_batch_gives_distinct_target(spark):
    t = spark.createDataFrame([(1, 1, 3.0, "a"), (1, 1, 3.0, "a")], R)
    assert rows(merge.upsert(t, empty_table(spark, RATINGS), RATINGS.keys)) == [(1, 1, 3.0, "a")]


def test_empty_target_gives_distinct_batch_with_stored_types(spark):
    raw = spark.createDataFrame([(1, 1, 4, 0), (1, 1, 4, 0)],
                                "userId long, movieId long, rating long, timestamp long")
    out = merge.upsert(empty_table(spark, RATINGS), conform(raw, RATINGS), RATINGS.keys)
    assert out.schema.simpleString() == \
        "struct<userId:int,movieId:int,rating:double,timestamp:string>"
    assert rows(out) == [(1, 1, 4.0, "1970-01-01 00:00:00")]


def test_change_sets_split_the_batch(spark):
    t = spark.createDataFrame([(1, 1, 3.0, "a"), (2, 2, 3.0, "a")], R)
    b = spark.createDataFrame([(1, 1, 4.0, "b"), (3, 3, 4.0, "b"), (None, 1, 1.0, "c")], R)
    m, n = merge.matched_rows(t, b, RATINGS.keys), merge.new_rows(t, b, RATINGS.keys)
    assert rows(m) == [(1, 1, 4.0, "b")]
    assert rows(n) == [(3, 3, 4.0, "b"), (None, 1, 1.0, "c")]
    assert rows(merge.retained_rows(t, b, RATINGS.keys)) == [(2, 2, 3.0, "a")]


def test_upsert_laws(spark):
    t = spark.createDataFrame([(1, 1, 3.0, "a"), (2, 2, 3.0, "a"), (None, 5, 2.0, "z")], R)
    b = spark.createDataFrame([(1, 1, 4.0, "b"), (3, 3, 4.0, "b"), (None, 5, 2.0, "z")], R)
    once = merge.upsert(t, b, RATINGS.keys)
    twice = merge.upsert(once, b, RATINGS.keys, target_distinct=True)
    assert rows(once) == rows(twice)
    keys = {(r[0], r[1]) for r in t.collect()} | {(r[0], r[1]) for r in b.collect()}
    assert {(r[0], r[1]) for r in once.collect()} == keys


def _top(spark, data):
    return [(r.movieId, r.avg_rating) for r in top_rated(spark.createDataFrame(data, R))
            .orderBy("position").collect()]


def test_threshold_counts_rows_inclusive(spark):
    data = [(u, 1, 4.0, "t") for u in range(4)] + [(u, 2, 3.0, "t") for u in range(5)]
    assert _top(spark, data) == [(2, Decimal("3.00"))]


def test_null_ratings_count_toward_threshold_but_not_mean(spark):
    data = [(u, 1, 4.0, "t") for u in range(4)] + [(9, 1, None, "t")]
    assert _top(spark, data) == [(1, Decimal("4.00"))]


def test_all_null_ratings_sort_last(spark):
    data = [(u, 1, None, "t") for u in range(5)] + [(u, 2, 1.0, "t") for u in range(5)]
    assert _top(spark, data) == [(2, Decimal("1.00")), (1, None)]


def test_null_movie_is_absent(spark):
    data = [(u, None, 5.0, "t") for u in range(5)] + [(u, 2, 1.0, "t") for u in range(5)]
    assert _top(spark, data) == [(2, Decimal("1.00"))]


def test_rounding_before_ordering(spark):
    m1 = [5.0] * 6 + [4.0] * 29  # 146 / 35 = 4.1714
    m2 = [5.0] + [4.0] * 5  # 25 / 6 = 4.1667
    data = [(u, 1, r, "t") for u, r in enumerate(m1)] + [(u, 2, r, "t") for u, r in enumerate(m2)]
    assert _top(spark, data) == [(2, Decimal("4.17")), (1, Decimal("4.17"))]


def test_twelve_tied_movies_keep_ten_largest_ids(spark):
    data = [(u, m, 3.0, "t") for m in range(1, 13) for u in range(5)]
    assert [m for m, _ in _top(spark, data)] == list(range(12, 2, -1))


def test_exact_half_rounds_up(spark):
    ratings = [2.5] * 15 + [1.0] * 3 + [1.5] * 2  # sum 43.5 over 20 rows = 2.175
    assert sum(ratings) == 43.5
    data = [(u, 1, r, "t") for u, r in enumerate(ratings)]
    assert _top(spark, data) == [(1, Decimal("2.18"))]
