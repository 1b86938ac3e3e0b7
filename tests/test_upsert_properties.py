"""Upsert laws on random small tables, against a plain Python model of the merge."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.operators import merge
from reelflow.operators.conform import RATINGS

R = "userId int, movieId int, rating double, timestamp string"

row = st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(1, 3)),
                st.one_of(st.none(), st.sampled_from([0.5, 3.0, 5.0])), st.sampled_from(["a", "b"]))
table = st.lists(row, max_size=8)


def model_upsert(target, batch):
    keys = {(r[0], r[1]) for r in batch if r[0] is not None and r[1] is not None}
    kept = [r for r in target if r[0] is None or r[1] is None or (r[0], r[1]) not in keys]
    return set(kept) | set(batch)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=table, batch=table)
def test_upsert_matches_model_and_laws(spark, target, batch):
    t = spark.createDataFrame(target, R)
    b = spark.createDataFrame(batch, R)
    once = merge.upsert(t, b, RATINGS.keys)
    got = Counter(map(tuple, once.collect()))
    assert set(got) == model_upsert(target, batch)
    assert all(n == 1 for n in got.values())
    twice = Counter(map(tuple, merge.upsert(once, b, RATINGS.keys, target_distinct=True).collect()))
    assert twice == got
    matched = Counter(map(tuple, merge.matched_rows(t, b, RATINGS.keys).collect()))
    new = Counter(map(tuple, merge.new_rows(t, b, RATINGS.keys).collect()))
    assert matched + new == Counter(batch)
    assert {(r[0], r[1]) for r in got} == {(r[0], r[1]) for r in target + batch}
