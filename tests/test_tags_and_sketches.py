"""Tag reports and approximate reports, checked against brute force and their error bounds."""

import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from reelflow.plans import analytics as an
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root, sf_dir

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return sf_dir(folder) if folder != "odd" else f"{data_root()}/odd"


def _normal(tag):
    if tag is None:
        return None
    t = " ".join(unicodedata.normalize("NFC", tag).split()).lower()
    return t or None


def _tags(folder):
    return pq.read_table(f"{_dir(folder)}/tags_feed.parquet").to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_tag_counts_brute_force(spark, folder):
    users, rows = defaultdict(set), Counter()
    for r in _tags(folder):
        t = _normal(r["tag"])
        if t is None or r["movieId"] is None:
            continue
        users[(r["movieId"], t)].add(r["userId"])
        rows[(r["movieId"], t)] += 1
    want = Counter((m, t, len(users[(m, t)]), rows[(m, t)]) for (m, t) in rows)
    got = Counter(tuple(r) for r in an.tag_counts(spark, _dir(folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tag_reports_match_reference_sql(spark, folder):
    con = duck(_dir(folder))
    assert_same_rows(an.tag_counts(spark, _dir(folder)), con, an.TAG_COUNTS_SQL)
    assert_same_rows(an.top_tags_per_movie(spark, _dir(folder)), con, an.TOP_TAGS_PER_MOVIE_SQL)


def test_tag_normal_form_folds_case_space_and_accents(spark):
    # Made-up tags for the test: one word written five ways.
    rows = [(1, 10, "Café Noir"), (2, 10, "  café   noir "), (3, 10, "CAFÉ NOIR"),
            (3, 10, "café noir"), (4, 10, ""), (5, 10, None), (6, None, "café noir")]
    from reelflow.operators.tags import normalised_tags, tag_counts
    df = spark.createDataFrame(rows, "userId long, movieId long, tag string")
    got = tag_counts(normalised_tags(df)).collect()
    assert [tuple(r) for r in got] == [(10, "café noir", 3, 4)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_tags_bounds(spark, folder):
    counts = Counter(t for t in (_normal(r["tag"]) for r in _tags(folder)) if t is not None)
    n = sum(counts.values())
    got = {r["tag"]: r["approx_rows"] for r in an.approx_top_tags(spark, _dir(folder)).collect()}
    for tag, c in counts.items():
        if c >= 0.005 * n:
            assert tag in got
    for tag, est in got.items():
        assert counts[tag] >= 0.0025 * n
        assert abs(est - counts[tag]) <= 0.0025 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_raters_bounds(spark, folder):
    con = duck(_dir(folder))
    exact = {m: (u, r) for m, u, r in con.execute(
        "SELECT movieId, count(DISTINCT userId), count(*) FROM ratings_feed "
        "WHERE movieId IS NOT NULL AND userId IS NOT NULL GROUP BY 1").fetchall()}
    got = an.approx_distinct_raters(spark, _dir(folder)).collect()
    assert len(got) == len(exact)
    for m, est, rows in got:
        users, n = exact[m]
        assert rows == n
        if users <= 100:
            assert est == users
        else:
            assert abs(est - users) <= 0.06 * users


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_position_bound(spark, folder):
    con = duck(_dir(folder))
    lists = dict(con.execute(
        f"SELECT movieId, list(rating ORDER BY rating) FROM ({an.CURRENT_RATINGS_SQL}) "
        "GROUP BY 1 HAVING count(*) >= 5").fetchall())
    got = an.approx_median_rating(spark, _dir(folder)).collect()
    assert {r["movieId"] for r in got} == set(lists)
    for m, med, n in got:
        values = lists[m]
        assert n == len(values)
        target = math.ceil(n / 2)
        slack = max(1, int(0.01 * n))
        positions = [i + 1 for i, v in enumerate(values) if v == med]
        assert any(abs(p - target) <= slack for p in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_stratified_subset_and_repeatable(spark, folder):
    con = duck(_dir(folder))
    current = Counter(tuple(r) for r in con.execute(an.CURRENT_RATINGS_SQL).fetchall())
    per_movie = Counter(r[1] for r in current)
    df = an.sample_ratings_per_movie(spark, _dir(folder))
    rows = [tuple(r) for r in df.collect()]
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    kept = Counter(r[1] for r in rows)
    for r in rows:
        assert r in current
    for m, n in per_movie.items():
        assert abs(kept[m] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    again = [tuple(r) for r in an.sample_ratings_per_movie(spark, _dir(folder)).collect()]
    assert sorted(rows, key=repr) == sorted(again, key=repr)
