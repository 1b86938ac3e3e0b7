"""Jobs for the building blocks of the daily load and its reports.

Each job reads the feed tables under ``data_dir`` and returns a lazy DataFrame. The
stored table ``T`` is the conformed full-load delivery and the batch ``B`` the
conformed first daily delivery, unless dates are given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.time import epoch_to_text as epoch_text
from reelflow.operators import aggregates as agg
from reelflow.operators import genres
from reelflow.operators import merge
from reelflow.operators.conform import MOVIES, RATINGS, TAGS, conform, empty_table
from reelflow.sources.feeds import (FIRST_DELTA_DATE, FULL_LOAD_DATE, LAST_DELTA_DATE,
                                    MOVIES_FEED, RATINGS_FEED, TAGS_FEED, day,
                                    days_between, read_feed)


def conformed_ratings(spark: SparkSession, data_dir: str,
                      batch_date: dt.date | None = None) -> DataFrame:
    feed = read_feed(spark, data_dir, RATINGS_FEED)
    if batch_date is not None:
        feed = day(feed, batch_date)
    return conform(feed, RATINGS)


def conformed_movies(spark: SparkSession, data_dir: str,
                     batch_date: dt.date | None = None) -> DataFrame:
    feed = read_feed(spark, data_dir, MOVIES_FEED)
    if batch_date is not None:
        feed = day(feed, batch_date)
    return conform(feed, MOVIES)


def conformed_tags(spark: SparkSession, data_dir: str,
                   batch_date: dt.date | None = None) -> DataFrame:
    feed = read_feed(spark, data_dir, TAGS_FEED)
    if batch_date is not None:
        feed = day(feed, batch_date)
    return conform(feed, TAGS)


def _target_and_batch(spark, data_dir, target_date, batch_date):
    return (conformed_ratings(spark, data_dir, target_date),
            conformed_ratings(spark, data_dir, batch_date))


# --- conform -------------------------------------------------------------------------

def conform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row cast to the stored schema; off-scale ratings become NULL."""
    return conformed_ratings(spark, data_dir)


def conform_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row cast to the stored movies schema, values unchanged."""
    return conformed_movies(spark, data_dir)


def conform_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag row cast to the stored tags schema, epoch seconds as UTC text."""
    return conformed_tags(spark, data_dir)


def epoch_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw epoch seconds of each rating next to their UTC text form."""
    feed = read_feed(spark, data_dir, RATINGS_FEED)
    return feed.select("userId", "movieId", F.col("timestamp").alias("epoch"),
                       epoch_text("timestamp").alias("timestamp"))


# --- per-key aggregates and ranking --------------------------------------------------

def min_support_keys(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Movies with at least ``min_rows`` rating rows."""
    return agg.min_support_keys(conformed_ratings(spark, data_dir), "movieId", min_rows)


def restrict_to_keys(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Ratings of the movies that meet the support threshold."""
    r = conformed_ratings(spark, data_dir)
    return agg.restrict_to_keys(r, agg.min_support_keys(r, "movieId", min_rows), "movieId")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed ratings with rows equal in all four columns collapsed."""
    return merge.distinct_rows(conformed_ratings(spark, data_dir))


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean rating per movie (NULL movieId is a group of its own)."""
    return agg.mean_by_key(conformed_ratings(spark, data_dir))


def mean_over_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conformed rating with its movie's mean attached."""
    return agg.mean_over_key(conformed_ratings(spark, data_dir))


def rank_within_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conformed rating numbered within its movie from the highest rating."""
    order = [F.col("rating").desc_nulls_last(), F.col("userId").asc_nulls_last(),
             F.col("timestamp").asc_nulls_last()]
    return agg.rank_within_key(conformed_ratings(spark, data_dir), "movieId", order)


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest unrounded mean, no support threshold."""
    means = agg.mean_by_key(conformed_ratings(spark, data_dir).where(F.col("movieId").isNotNull()))
    return agg.top_k(means, [F.col("avg_rating").desc_nulls_last(), F.col("movieId").desc()], k)


def round_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per movie rounded half-up to DECIMAL(3,2)."""
    return agg.round_to_decimal(conformed_ratings(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str, min_rows: int = 5, k: int = 10) -> DataFrame:
    """The flagship report: the ten best rounded means among movies with five or more rows."""
    return agg.top_rated(conformed_ratings(spark, data_dir), min_rows=min_rows, k=k)


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre report: one row per movie and item of its pipe-separated genre list."""
    return genres.split_genres(conformed_movies(spark, data_dir))


# --- merge change sets ---------------------------------------------------------------

def matched_rows(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
                 batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """Batch rows that update a key the stored ratings already hold."""
    t, b = _target_and_batch(spark, data_dir, target_date, batch_date)
    return merge.matched_rows(t, b, RATINGS.keys)


def new_rows(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
             batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """Batch rows that insert a key the stored ratings do not hold."""
    t, b = _target_and_batch(spark, data_dir, target_date, batch_date)
    return merge.new_rows(t, b, RATINGS.keys)


def retained_rows(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
                  batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """Stored rows whose key the batch does not name."""
    t, b = _target_and_batch(spark, data_dir, target_date, batch_date)
    return merge.retained_rows(t, b, RATINGS.keys)


def union_rows(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
               batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """Retained stored rows stacked on the batch, before the final deduplication."""
    t, b = _target_and_batch(spark, data_dir, target_date, batch_date)
    return merge.union_rows(merge.retained_rows(t, b, RATINGS.keys), b)


def upsert_ratings(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
                   batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """One day's ratings merged into the stored ratings by (userId, movieId)."""
    t, b = _target_and_batch(spark, data_dir, target_date, batch_date)
    return merge.upsert(t, b, RATINGS.keys)


def upsert_movies(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
                  first: dt.date = FIRST_DELTA_DATE, last: dt.date = LAST_DELTA_DATE) -> DataFrame:
    """The month's catalogue corrections and additions merged by movieId."""
    feed = read_feed(spark, data_dir, MOVIES_FEED)
    t = conform(day(feed, target_date), MOVIES)
    b = conform(days_between(feed, first, last), MOVIES)
    return merge.upsert(t, b, MOVIES.keys)


def upsert_empty_target(spark: SparkSession, data_dir: str,
                        batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """A batch merged into an empty stored table: its distinct rows, stored types kept."""
    b = conformed_ratings(spark, data_dir, batch_date)
    return merge.upsert(empty_table(spark, RATINGS), b, RATINGS.keys)


def upsert_tags(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
                batch_date: dt.date = dt.date(2026, 3, 2)) -> DataFrame:
    """One tags delivery replacing every stored tag of each movie it names."""
    t = conformed_tags(spark, data_dir, target_date)
    b = conformed_tags(spark, data_dir, batch_date)
    return merge.upsert(t, b, TAGS.keys)


# --- reference SQL -------------------------------------------------------------------
# DuckDB statements over the feed tables registered as views under their names. They
# state what the jobs above return and are used by the tests as an independent check.

CONFORMED_RATINGS_SQL = """
SELECT CAST(userId AS INT) AS userId, CAST(movieId AS INT) AS movieId,
       CASE WHEN rating BETWEEN 0.5 AND 5.0 THEN rating END AS rating,
       CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') END
         AS "timestamp",
       batch_date
FROM ratings_feed"""

_R = f"WITH rb AS ({CONFORMED_RATINGS_SQL}), r AS (SELECT * EXCLUDE (batch_date) FROM rb)"
_TB = (f"WITH rb AS ({CONFORMED_RATINGS_SQL}), "
       "t AS (SELECT * EXCLUDE (batch_date) FROM rb WHERE batch_date = DATE '2026-02-28'), "
       "b AS (SELECT * EXCLUDE (batch_date) FROM rb WHERE batch_date = DATE '2026-03-01')")

CONFORM_RATINGS_SQL = f"{_R} SELECT * FROM r"

CONFORM_MOVIES_SQL = "SELECT CAST(movieId AS INT) AS movieId, title, genres FROM movies_feed"

CONFORM_TAGS_SQL = """
SELECT CAST(userId AS INT) AS userId, CAST(movieId AS INT) AS movieId, tag,
       CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') END
         AS "timestamp"
FROM tags_feed"""

EPOCH_TO_TEXT_SQL = """
SELECT userId, movieId, "timestamp" AS epoch,
       CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') END
         AS "timestamp"
FROM ratings_feed"""

MIN_SUPPORT_KEYS_SQL = f"""{_R}
SELECT movieId FROM r WHERE movieId IS NOT NULL GROUP BY movieId HAVING count(*) >= 5"""

RESTRICT_TO_KEYS_SQL = f"""{_R}
SELECT userId, movieId, rating, "timestamp" FROM r WHERE movieId IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY movieId) >= 5"""

DISTINCT_ROWS_SQL = f"{_R} SELECT DISTINCT * FROM r"

MEAN_BY_KEY_SQL = f"{_R} SELECT movieId, avg(rating) AS avg_rating FROM r GROUP BY movieId"

MEAN_OVER_KEY_SQL = f"""{_R}
SELECT *, avg(rating) OVER (PARTITION BY movieId) AS avg_rating FROM r"""

RANK_WITHIN_KEY_SQL = f"""{_R}
SELECT *, CAST(row_number() OVER (PARTITION BY movieId ORDER BY rating DESC NULLS LAST,
       userId ASC NULLS LAST, "timestamp" ASC NULLS LAST) AS INT) AS row_number FROM r"""

TOP_K_SQL = f"""{_R}, m AS (
  SELECT movieId, avg(rating) AS avg_rating FROM r WHERE movieId IS NOT NULL GROUP BY movieId)
SELECT movieId, avg_rating,
       CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movieId DESC) AS INT) AS position
FROM m ORDER BY avg_rating DESC NULLS LAST, movieId DESC LIMIT 10"""

ROUND_TO_DECIMAL_SQL = f"""{_R}
SELECT movieId, CAST(CAST(avg(rating) AS VARCHAR) AS DECIMAL(3,2)) AS avg_rating
FROM r GROUP BY movieId"""

TOP_RATED_SQL = f"""{_R}, m AS (
  SELECT movieId, CAST(CAST(avg(rating) AS VARCHAR) AS DECIMAL(3,2)) AS avg_rating
  FROM r WHERE movieId IS NOT NULL GROUP BY movieId HAVING count(*) >= 5)
SELECT movieId, avg_rating,
       CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movieId DESC) AS INT) AS position
FROM m ORDER BY avg_rating DESC NULLS LAST, movieId DESC LIMIT 10"""

SPLIT_GENRES_SQL = """
SELECT CAST(movieId AS INT) AS movieId, title, unnest(string_split(genres, '|')) AS genres
FROM movies_feed WHERE genres IS NOT NULL"""

MATCHED_ROWS_SQL = f"{_TB} SELECT * FROM b SEMI JOIN t USING (userId, movieId)"

NEW_ROWS_SQL = f"{_TB} SELECT * FROM b ANTI JOIN t USING (userId, movieId)"

RETAINED_ROWS_SQL = f"{_TB} SELECT * FROM t ANTI JOIN b USING (userId, movieId)"

UNION_ROWS_SQL = f"""{_TB}
SELECT * FROM t ANTI JOIN b USING (userId, movieId) UNION ALL SELECT * FROM b"""

UPSERT_RATINGS_SQL = f"""{_TB}
SELECT * FROM t ANTI JOIN b USING (userId, movieId) UNION SELECT * FROM b"""

UPSERT_MOVIES_SQL = """
WITH m AS (SELECT CAST(movieId AS INT) AS movieId, title, genres, batch_date FROM movies_feed),
t AS (SELECT movieId, title, genres FROM m WHERE batch_date = DATE '2026-02-28'),
b AS (SELECT movieId, title, genres FROM m
      WHERE batch_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-30')
SELECT * FROM t ANTI JOIN b USING (movieId) UNION SELECT * FROM b"""

UPSERT_EMPTY_TARGET_SQL = f"{_TB} SELECT DISTINCT * FROM b"

UPSERT_TAGS_SQL = f"""
WITH c AS ({CONFORM_TAGS_SQL.replace('FROM tags_feed', ', batch_date FROM tags_feed')}),
t AS (SELECT * EXCLUDE (batch_date) FROM c WHERE batch_date = DATE '2026-02-28'),
b AS (SELECT * EXCLUDE (batch_date) FROM c WHERE batch_date = DATE '2026-03-02')
SELECT * FROM t ANTI JOIN b USING (movieId) UNION SELECT * FROM b"""
