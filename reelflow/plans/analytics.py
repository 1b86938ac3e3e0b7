"""Reports over the current ratings, the latest catalogue and the raw deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import genres as gen
from reelflow.operators import history, quality, sketches, stats
from reelflow.operators import tags as tg
from reelflow.operators.current import current_ratings
from reelflow.operators.conform import RATINGS, conform
from reelflow.sources.feeds import (FILE_ARRIVALS, FIRST_DELTA_DATE, FULL_LOAD_DATE,
                                    LAST_DELTA_DATE, MOVIES_FEED, RATINGS_FEED, TAGS_FEED, day,
                                    read_feed)

# Split date of the model evaluations: train on deliveries up to it, test on later ones.
MID_MONTH = dt.date(2026, 3, 15)


def _ratings(spark, d):
    return read_feed(spark, d, RATINGS_FEED)


def _current(spark, d, as_of=None):
    return current_ratings(_ratings(spark, d), as_of)


def _latest_movies(spark, d):
    return gen.latest_movies(read_feed(spark, d, MOVIES_FEED))


def _movie_genres(spark, d):
    return gen.movie_genres(_latest_movies(spark, d))


# --- current ratings -----------------------------------------------------------------

def latest_rating_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of every (userId, movieId), raw values and types."""
    return _current(spark, data_dir)


def as_of_ratings(spark: SparkSession, data_dir: str, as_of: dt.date = MID_MONTH) -> DataFrame:
    """The current ratings as they stood at the end of delivery day ``as_of``."""
    return _current(spark, data_dir, as_of)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: count, mean, spread and range of its current ratings."""
    return stats.movie_rating_stats(_current(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and rating value: the number of current ratings."""
    return stats.rating_histogram(_current(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: volume, mean, first and last rating time and active days."""
    return stats.user_activity(_current(spark, data_dir))


def rating_drift(spark: SparkSession, data_dir: str, before: dt.date = FULL_LOAD_DATE,
                 after: dt.date = LAST_DELTA_DATE) -> DataFrame:
    """How each well-rated movie's mean moved between two delivery days."""
    return stats.rating_drift(_ratings(spark, data_dir), before, after)


def approx_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median current rating of movies with at least five current ratings."""
    return sketches.median_rating(_current(spark, data_dir))


def sample_ratings_per_movie(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                             seed: int = 7) -> DataFrame:
    """A repeatable ten-percent Bernoulli sample of the current ratings of every movie."""
    return sketches.bernoulli_sample(_current(spark, data_dir), ["userId", "movieId"],
                                     fraction, seed)


# --- raw feed ------------------------------------------------------------------------

def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters and exact row count per movie, over all deliveries."""
    return sketches.distinct_raters(_ratings(spark, data_dir))


def ratings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rating volume by the UTC day ratings were given."""
    return stats.ratings_per_day(_ratings(spark, data_dir))


def late_ratings(spark: SparkSession, data_dir: str, full_load: dt.date = FULL_LOAD_DATE) -> DataFrame:
    """Per daily delivery: late rows, their maximum lateness and rows from the future."""
    return quality.late_ratings(_ratings(spark, data_dir), full_load)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that one delivery gives with conflicting values."""
    return quality.duplicate_keys(_ratings(spark, data_dir))


def batch_change_summary(spark: SparkSession, data_dir: str, first: dt.date = FIRST_DELTA_DATE,
                         last: dt.date = LAST_DELTA_DATE) -> DataFrame:
    """Per daily delivery: keys that update stored ratings and keys that are new."""
    return quality.batch_change_summary(spark, _ratings(spark, data_dir), first, last)


def rating_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of every rating key with its validity interval."""
    return history.rating_history_scd2(_ratings(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
                  batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """Rows added and removed by the first daily upsert of the ratings table."""
    feed = _ratings(spark, data_dir)
    t = conform(day(feed, target_date), RATINGS)
    b = conform(day(feed, batch_date), RATINGS)
    return history.upsert_diff(t, b, RATINGS.keys)


def delivery_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: whether both required files arrived by the 06:00 UTC run."""
    return quality.delivery_readiness(read_feed(spark, data_dir, FILE_ARRIVALS))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies that no catalogue delivery ever names, with their traffic."""
    return stats.orphan_ratings(_ratings(spark, data_dir), read_feed(spark, data_dir, MOVIES_FEED))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day and reason, how many raw ratings rows fail validation."""
    return quality.quarantine_summary(_ratings(spark, data_dir))


def ratings_before_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day, ratings of movies whose catalogue row had not arrived yet."""
    return quality.ratings_before_catalogue(_ratings(spark, data_dir),
                                            read_feed(spark, data_dir, MOVIES_FEED))


# --- catalogue -----------------------------------------------------------------------

def movies_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies that have no current rating."""
    return stats.movies_without_ratings(_latest_movies(spark, data_dir), _current(spark, data_dir))


def parse_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's latest title split into name and release year."""
    return gen.movie_years(_latest_movies(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue movies in each genre."""
    return gen.genre_counts(_movie_genres(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two genres are given to the same movie."""
    return gen.genre_cooccurrence(_latest_movies(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume and mean per genre over the current ratings."""
    return gen.genre_rating_stats(_current(spark, data_dir), _movie_genres(spark, data_dir))


def top_rated_by_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten best-rated movies of each genre (five or more current ratings)."""
    means = gen.qualified_movie_means(_current(spark, data_dir))
    return gen.top_rated_by_group(means, _movie_genres(spark, data_dir), "genre", k)


def top_rated_by_decade(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten best-rated movies of each release decade (five or more current ratings)."""
    years = gen.movie_years(_latest_movies(spark, data_dir)).where(F.col("release_year").isNotNull())
    decades = years.select("movieId", (F.col("release_year") - F.col("release_year") % 10)
                           .cast("int").alias("decade"))
    means = gen.qualified_movie_means(_current(spark, data_dir))
    return gen.top_rated_by_group(means, decades, "decade", k)


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rating count and mean per genre."""
    return gen.user_genre_profile(_current(spark, data_dir), _movie_genres(spark, data_dir))


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and mean of current ratings per genre, by the month they were given."""
    return gen.genre_trend(_current(spark, data_dir), _movie_genres(spark, data_dir))


# --- tags ----------------------------------------------------------------------------

def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users gave each movie each normalised tag."""
    return tg.tag_counts(tg.normalised_tags(read_feed(spark, data_dir, TAGS_FEED)))


def top_tags_per_movie(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three most used tags of every tagged movie."""
    return tg.top_tags_per_movie(tg.normalised_tags(read_feed(spark, data_dir, TAGS_FEED)), k)


def approx_top_tags(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """Tags used by at least half a percent of all tag rows, with their counts."""
    tags = tg.normalised_tags(read_feed(spark, data_dir, TAGS_FEED), require_movie=False)
    return tg.frequent_tags(tags, min_share)


def user_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tags of each user over all deliveries, most used first."""
    return tg.user_tag_profile(tg.normalised_tags(read_feed(spark, data_dir, TAGS_FEED)))


# --- reference SQL -------------------------------------------------------------------
# DuckDB statements over the feed tables, used by the tests as an independent check.

CURRENT_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp", batch_date FROM ratings_feed
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
QUALIFY row_number() OVER (PARTITION BY userId, movieId
        ORDER BY batch_date DESC, "timestamp" DESC NULLS LAST, rating DESC) = 1"""

LATEST_MOVIES_SQL = """
SELECT movieId, title, genres FROM movies_feed
QUALIFY row_number() OVER (PARTITION BY movieId
        ORDER BY batch_date DESC, title ASC NULLS FIRST, genres ASC NULLS FIRST) = 1"""

MOVIE_GENRES_SQL = f"""
SELECT DISTINCT movieId, g AS genre FROM (
  SELECT movieId, lower(trim(unnest(string_split(genres, '|')))) AS g FROM ({LATEST_MOVIES_SQL}))
WHERE g <> '' AND g <> '(no genres listed)'"""

_CUR = f"WITH cur AS ({CURRENT_RATINGS_SQL})"

LATEST_RATING_PER_KEY_SQL = f"{_CUR} SELECT * FROM cur"

AS_OF_RATINGS_SQL = CURRENT_RATINGS_SQL.replace(
    "WHERE userId", "WHERE batch_date <= DATE '2026-03-15' AND userId")

MOVIE_RATING_STATS_SQL = f"""{_CUR}
SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating,
       stddev_samp(rating) AS stddev_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM cur GROUP BY movieId"""

RATING_HISTOGRAM_SQL = f"{_CUR} SELECT movieId, rating, count(*) AS n FROM cur GROUP BY movieId, rating"

USER_ACTIVITY_SQL = f"""{_CUR}, t AS (
  SELECT *, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                 THEN to_timestamp("timestamp") END AS ts FROM cur)
SELECT userId, count(*) AS n_ratings, avg(rating) AS avg_rating, min(ts) AS first_rated,
       max(ts) AS last_rated, count(DISTINCT CAST(ts AS DATE)) AS n_days
FROM t GROUP BY userId"""

RATING_DRIFT_SQL = f"""
WITH a AS ({CURRENT_RATINGS_SQL.replace("WHERE userId", "WHERE batch_date <= DATE '2026-02-28' AND userId")}),
b AS ({CURRENT_RATINGS_SQL.replace("WHERE userId", "WHERE batch_date <= DATE '2026-03-30' AND userId")}),
ma AS (SELECT movieId, avg(rating) AS avg_before FROM a GROUP BY movieId HAVING count(*) >= 5),
mb AS (SELECT movieId, avg(rating) AS avg_after FROM b GROUP BY movieId HAVING count(*) >= 5)
SELECT movieId, avg_before, avg_after, avg_after - avg_before AS change FROM ma JOIN mb USING (movieId)"""

RATINGS_PER_DAY_SQL = """
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies
FROM ratings_feed WHERE "timestamp" BETWEEN -62135596800 AND 253402300799 GROUP BY 1"""

LATE_RATINGS_SQL = """
WITH t AS (SELECT batch_date,
                  date_diff('day', CAST(make_timestamp("timestamp" * 1000000) AS DATE), batch_date) AS late
           FROM ratings_feed WHERE batch_date > DATE '2026-02-28'
             AND "timestamp" BETWEEN -62135596800 AND 253402300799)
SELECT batch_date, count(*) AS n_rows, count(*) FILTER (WHERE late >= 2) AS n_late,
       CAST(max(late) AS INT) AS max_lateness, count(*) FILTER (WHERE late < 0) AS n_future
FROM t GROUP BY batch_date"""

DUPLICATE_KEYS_SQL = """
SELECT batch_date, userId, movieId, count(DISTINCT (rating, "timestamp")) AS n_versions,
       count(*) AS n_rows
FROM ratings_feed WHERE userId IS NOT NULL AND movieId IS NOT NULL
GROUP BY batch_date, userId, movieId HAVING count(DISTINCT (rating, "timestamp")) >= 2"""

BATCH_CHANGE_SUMMARY_SQL = """
WITH k AS (SELECT DISTINCT userId, movieId, batch_date FROM ratings_feed
           WHERE userId IS NOT NULL AND movieId IS NOT NULL),
f AS (SELECT userId, movieId, min(batch_date) AS first_date FROM k GROUP BY 1, 2),
kd AS (SELECT k.batch_date, count(*) AS n_keys,
              count(*) FILTER (WHERE k.batch_date > f.first_date) AS n_updates
       FROM k JOIN f USING (userId, movieId) GROUP BY 1),
c AS (SELECT batch_date, count(*) AS n_rows,
             count(*) FILTER (WHERE userId IS NULL OR movieId IS NULL) AS n_null_key
      FROM ratings_feed GROUP BY 1)
SELECT batch_date, n_rows, n_null_key, n_keys, n_updates, n_keys - n_updates AS n_inserts
FROM c JOIN kd USING (batch_date)
WHERE batch_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'"""

RATING_HISTORY_SCD2_SQL = """
WITH v AS (SELECT DISTINCT userId, movieId, rating, "timestamp", batch_date FROM ratings_feed
           WHERE userId IS NOT NULL AND movieId IS NOT NULL),
d AS (SELECT DISTINCT userId, movieId, batch_date FROM v),
n AS (SELECT userId, movieId, batch_date,
             lead(batch_date) OVER (PARTITION BY userId, movieId ORDER BY batch_date) AS valid_to
      FROM d)
SELECT v.userId, v.movieId, v.rating, v."timestamp", v.batch_date AS valid_from, n.valid_to,
       n.valid_to IS NULL AS is_current
FROM v JOIN n USING (userId, movieId, batch_date)"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS n_rows, min(batch_date) AS first_batch_date,
       max(batch_date) AS last_batch_date
FROM ratings_feed WHERE movieId IS NOT NULL
  AND movieId NOT IN (SELECT movieId FROM movies_feed)
GROUP BY movieId"""

MOVIES_WITHOUT_RATINGS_SQL = f"""{_CUR},
lm AS ({LATEST_MOVIES_SQL}),
fb AS (SELECT movieId, min(batch_date) AS first_batch_date FROM movies_feed GROUP BY 1)
SELECT movieId, title, first_batch_date FROM lm JOIN fb USING (movieId)
WHERE movieId NOT IN (SELECT movieId FROM cur)"""

PARSE_RELEASE_YEAR_SQL = f"""
WITH lm AS ({LATEST_MOVIES_SQL}),
t AS (SELECT movieId, trim(title) AS tt,
             regexp_extract(trim(title), '^(.*)\\((\\d{{4}})(-\\d{{4}})?\\)$', 2) AS y,
             regexp_extract(trim(title), '^(.*)\\((\\d{{4}})(-\\d{{4}})?\\)$', 1) AS nm FROM lm)
SELECT movieId, CASE WHEN y <> '' THEN trim(nm) ELSE tt END AS name,
       CASE WHEN y <> '' THEN CAST(y AS INT) END AS release_year FROM t"""

GENRE_COUNTS_SQL = f"SELECT genre, count(*) AS n_movies FROM ({MOVIE_GENRES_SQL}) GROUP BY genre"

GENRE_COOCCURRENCE_SQL = f"""
WITH g AS ({MOVIE_GENRES_SQL})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM g a JOIN g b ON a.movieId = b.movieId AND a.genre < b.genre GROUP BY 1, 2"""

GENRE_RATING_STATS_SQL = f"""{_CUR}, g AS ({MOVIE_GENRES_SQL})
SELECT genre, count(DISTINCT movieId) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM cur JOIN g USING (movieId) GROUP BY genre"""

_QUALIFIED = f"""{_CUR}, q AS (
  SELECT movieId, CAST(CAST(avg(rating) AS VARCHAR) AS DECIMAL(3,2)) AS avg_rating
  FROM cur GROUP BY movieId HAVING count(*) >= 5)"""

TOP_RATED_BY_GENRE_SQL = f"""{_QUALIFIED}, g AS ({MOVIE_GENRES_SQL})
SELECT genre, movieId, avg_rating, CAST(position AS INT) AS position FROM (
  SELECT genre, movieId, avg_rating,
         row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movieId DESC) AS position
  FROM q JOIN g USING (movieId)) WHERE position <= 10"""

TOP_RATED_BY_DECADE_SQL = f"""{_QUALIFIED}, y AS (
  SELECT movieId, release_year - release_year % 10 AS decade FROM ({PARSE_RELEASE_YEAR_SQL})
  WHERE release_year IS NOT NULL)
SELECT decade, movieId, avg_rating, CAST(position AS INT) AS position FROM (
  SELECT decade, movieId, avg_rating,
         row_number() OVER (PARTITION BY decade ORDER BY avg_rating DESC, movieId DESC) AS position
  FROM q JOIN y USING (movieId)) WHERE position <= 10"""

USER_GENRE_PROFILE_SQL = f"""{_CUR}, g AS ({MOVIE_GENRES_SQL})
SELECT userId, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM cur JOIN g USING (movieId) GROUP BY userId, genre"""

NORMAL_TAGS_SQL = """
SELECT userId, movieId, nullif(lower(regexp_replace(trim(nfc_normalize(tag)), '\\s+', ' ', 'g')), '') AS tag
FROM tags_feed"""

TAG_COUNTS_SQL = f"""
SELECT movieId, tag, count(DISTINCT userId) AS n_users, count(*) AS n_rows
FROM ({NORMAL_TAGS_SQL}) WHERE tag IS NOT NULL AND movieId IS NOT NULL GROUP BY movieId, tag"""

TOP_TAGS_PER_MOVIE_SQL = f"""
SELECT movieId, tag, n_users, CAST(position AS INT) AS position FROM (
  SELECT movieId, tag, n_users,
         row_number() OVER (PARTITION BY movieId ORDER BY n_users DESC, tag ASC) AS position
  FROM ({TAG_COUNTS_SQL})) WHERE position <= 3"""

SNAPSHOT_DIFF_SQL = """
WITH rb AS (
  SELECT CAST(userId AS INT) AS userId, CAST(movieId AS INT) AS movieId,
         CASE WHEN rating BETWEEN 0.5 AND 5.0 THEN rating END AS rating,
         CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
              THEN strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') END
           AS "timestamp", batch_date
  FROM ratings_feed),
t AS (SELECT * EXCLUDE (batch_date) FROM rb WHERE batch_date = DATE '2026-02-28'),
b AS (SELECT * EXCLUDE (batch_date) FROM rb WHERE batch_date = DATE '2026-03-01'),
u AS (SELECT * FROM t ANTI JOIN b USING (userId, movieId) UNION SELECT * FROM b)
SELECT *, 'added' AS change FROM (SELECT * FROM u EXCEPT SELECT * FROM t)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM t EXCEPT SELECT * FROM u)"""

DELIVERY_READINESS_SQL = """
WITH e AS (SELECT batch_date, table_name, min(arrived_at) AS a FROM file_arrivals GROUP BY 1, 2),
d AS (SELECT DISTINCT batch_date FROM file_arrivals),
p AS (SELECT d.batch_date, m.a AS movies, r.a AS ratings,
             CAST(CAST(d.batch_date AS TIMESTAMP) + INTERVAL 6 HOUR AS TIMESTAMPTZ) AS sched
      FROM d LEFT JOIN e m ON m.batch_date = d.batch_date AND m.table_name = 'movies'
             LEFT JOIN e r ON r.batch_date = d.batch_date AND r.table_name = 'ratings')
SELECT batch_date AS run_date,
       coalesce(movies <= sched, false) AND coalesce(ratings <= sched, false) AS ready,
       concat_ws(',', CASE WHEN movies IS NULL OR movies > sched THEN 'movies' END,
                      CASE WHEN ratings IS NULL OR ratings > sched THEN 'ratings' END) AS missing,
       CASE WHEN movies IS NOT NULL AND ratings IS NOT NULL THEN greatest(movies, ratings) END
         AS first_ready_at
FROM p"""

QUARANTINE_SUMMARY_SQL = """
SELECT batch_date, reason, count(*) AS n_rows FROM (
  SELECT batch_date, CASE
    WHEN userId IS NULL OR movieId IS NULL THEN 'null_key'
    WHEN rating IS NULL THEN 'null_rating'
    WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_range'
    WHEN rating * 2 <> round(rating * 2) THEN 'rating_grid'
    WHEN "timestamp" IS NULL THEN 'null_timestamp'
    WHEN "timestamp" < 788918400
      OR "timestamp" >= (epoch(CAST(batch_date AS TIMESTAMP)) + 86400) THEN 'timestamp_range'
    END AS reason
  FROM ratings_feed) WHERE reason IS NOT NULL GROUP BY 1, 2"""

RATINGS_BEFORE_CATALOGUE_SQL = """
WITH f AS (SELECT movieId, min(batch_date) AS listed FROM movies_feed GROUP BY 1)
SELECT r.batch_date, count(*) AS n_rows, count(DISTINCT r.movieId) AS n_movies,
       CAST(max(date_diff('day', r.batch_date, f.listed)) AS INT) AS max_wait_days
FROM ratings_feed r JOIN f USING (movieId) WHERE r.batch_date < f.listed GROUP BY 1"""

GENRE_TREND_SQL = f"""{_CUR}, g AS ({MOVIE_GENRES_SQL}),
t AS (SELECT movieId, rating,
             date_trunc('month', CAST(make_timestamp("timestamp" * 1000000) AS DATE)) AS month
      FROM cur WHERE "timestamp" BETWEEN -62135596800 AND 253402300799)
SELECT CAST(month AS DATE) AS month, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM t JOIN g USING (movieId) GROUP BY 1, 2"""
