"""Jobs for a website and for its owners: movie profiles, weekly charts and user retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import profiles
from reelflow.operators.current import current_ratings
from reelflow.operators.tags import normalised_tags
from reelflow.plans.analytics import CURRENT_RATINGS_SQL, TOP_TAGS_PER_MOVIE_SQL
from reelflow.sources.feeds import MOVIES_FEED, RATINGS_FEED, TAGS_FEED, read_feed


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, year, genres, rating figures and main tags of every catalogue movie."""
    return profiles.movie_profiles(
        read_feed(spark, data_dir, MOVIES_FEED), current_ratings(read_feed(spark, data_dir, RATINGS_FEED)),
        normalised_tags(read_feed(spark, data_dir, TAGS_FEED)))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort of users by first month, the share that rated again in each later month."""
    return profiles.user_retention(read_feed(spark, data_dir, RATINGS_FEED))


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rated movies of every week, with last week's position and weeks in the chart."""
    return profiles.weekly_chart(read_feed(spark, data_dir, RATINGS_FEED), read_feed(spark, data_dir, MOVIES_FEED))


# --- reference SQL (DuckDB over the feed tables) -------------------------------------

_LATEST = """SELECT movieId, title, genres FROM movies_feed QUALIFY row_number() OVER (
  PARTITION BY movieId ORDER BY batch_date DESC, title NULLS LAST, genres NULLS LAST) = 1"""

_TIMED = """SELECT *, make_timestamp("timestamp" * 1000000) AS t FROM ratings_feed
  WHERE "timestamp" >= 788918400 AND "timestamp" < epoch(CAST(batch_date AS TIMESTAMP)) + 86400"""

MOVIE_PROFILES_SQL = f"""
WITH m AS ({_LATEST}), cur AS ({CURRENT_RATINGS_SQL}), top AS ({TOP_TAGS_PER_MOVIE_SQL}),
r AS (SELECT movieId, count(*) AS n, CAST(CAST(avg(rating) AS VARCHAR) AS DECIMAL(3,2)) AS avg_rating FROM cur GROUP BY 1),
t AS (SELECT movieId, list(tag ORDER BY position) AS top_tags FROM top GROUP BY 1)
SELECT movieId, title, TRY_CAST(regexp_extract(trim(title), '\\((\\d{{4}})(-\\d{{4}})?\\)$', 1) AS INT) AS release_year,
       coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(genres, '|'), lambda x: lower(trim(x))),
                lambda x: x <> '' AND x <> '(no genres listed)'))), []) AS genres,
       coalesce(n, 0) AS n_ratings, avg_rating, coalesce(top_tags, []) AS top_tags
FROM m LEFT JOIN r USING (movieId) LEFT JOIN t USING (movieId)"""

USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT userId, date_trunc('month', t) AS m FROM ({_TIMED}) WHERE userId IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY userId) AS c FROM a),
n AS (SELECT c, m, count(*) AS n_active FROM c GROUP BY c, m)
SELECT CAST(n.c AS DATE) AS cohort_month, CAST(date_diff('month', n.c, n.m) AS INT) AS month_no, n.n_active,
       f.n_active AS cohort_size, n.n_active / f.n_active AS retention
FROM n JOIN n f ON f.c = n.c AND f.m = n.c"""

WEEKLY_CHART_SQL = f"""
WITH u AS (SELECT CAST(date_trunc('week', t) AS DATE) AS week_start, movieId, count(DISTINCT userId) AS n_users
           FROM ({_TIMED}) WHERE userId IS NOT NULL AND movieId IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_users DESC, movieId DESC) AS position
      FROM u QUALIFY position <= 10)
SELECT c.week_start, CAST(c.position AS INT) AS position, c.movieId, title, c.n_users,
       CAST(p.position AS INT) AS previous_position,
       (SELECT count(*) FROM c e WHERE e.movieId = c.movieId AND e.week_start <= c.week_start) AS weeks_in_chart
FROM c LEFT JOIN c p ON p.movieId = c.movieId AND p.week_start = c.week_start - 7
LEFT JOIN ({_LATEST}) m ON m.movieId = c.movieId"""
