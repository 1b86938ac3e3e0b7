"""Summaries over current ratings and over the raw feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.time import epoch_to_timestamp, epoch_to_utc_date, epoch_in_range
from reelflow.operators.current import valid_ratings


def movie_rating_stats(current: DataFrame) -> DataFrame:
    """Per movie: count, mean, sample standard deviation, min and max of current ratings."""
    return current.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def rating_histogram(current: DataFrame) -> DataFrame:
    """Per movie and distinct rating value: the number of current ratings with it."""
    return current.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("n"))


def user_activity(current: DataFrame) -> DataFrame:
    """Per user: volume, mean, first and last rating time, and distinct active UTC days.

    Times outside years 1-9999 (e.g. milliseconds) count as unknown, like NULL.
    """
    ts = epoch_to_timestamp("timestamp")
    return current.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.min(ts).alias("first_rated"), F.max(ts).alias("last_rated"),
        F.count_distinct(epoch_to_utc_date("timestamp")).alias("n_days"))


def rating_drift(feed: DataFrame, before: dt.date, after: dt.date,
                 min_ratings: int = 5) -> DataFrame:
    """Per movie well rated at both dates: mean of current ratings as of each, and change.

    Both current tables come from one aggregate over the feed: the latest row per key
    up to ``after`` and, in the same pass, the latest row per key up to ``before``.
    """
    rows = valid_ratings(feed).where(F.col("batch_date") <= F.lit(after).cast("date"))
    v = F.struct("batch_date", "timestamp", "rating")
    early = F.col("batch_date") <= F.lit(before).cast("date")
    per_key = rows.groupBy("userId", "movieId").agg(
        F.max(v).alias("_a"), F.max(F.when(early, v)).alias("_b"))
    per_movie = per_key.groupBy("movieId").agg(
        F.count("_b").alias("n_before"), F.avg("_b.rating").alias("avg_before"),
        F.count("_a").alias("n_after"), F.avg("_a.rating").alias("avg_after"))
    return (per_movie.where((F.col("n_before") >= min_ratings) & (F.col("n_after") >= min_ratings))
            .select("movieId", "avg_before", "avg_after",
                    (F.col("avg_after") - F.col("avg_before")).alias("change")))


def ratings_per_day(feed: DataFrame) -> DataFrame:
    """Per UTC day the ratings were given: rows, distinct users and distinct movies."""
    day = epoch_to_utc_date("timestamp")
    return (feed.where(epoch_in_range("timestamp"))
            .groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("userId").alias("n_users"),
                 F.count_distinct("movieId").alias("n_movies")))


def movies_without_ratings(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Catalogue movies with no current rating: title of the latest row, first delivery.

    The rated ids are deduplicated first (partially, inside each task), so a movie with
    a tenth of all ratings reaches the join as one row per task, not as its ratings.
    """
    rated = current.select("movieId").distinct()
    return (latest.join(rated, "movieId", "left_anti")
            .select("movieId", "title", "first_batch_date"))


def orphan_ratings(feed: DataFrame, movies_feed: DataFrame) -> DataFrame:
    """Rated movies that no catalogue delivery names, with their rating traffic.

    The ratings are reduced to one row per movie before the anti join with the
    catalogue ids, so the join handles movies, not rating rows.
    """
    per_movie = (feed.where(F.col("movieId").isNotNull()).groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.min("batch_date").alias("first_batch_date"),
                      F.max("batch_date").alias("last_batch_date")))
    return per_movie.join(movies_feed.select("movieId"), "movieId", "left_anti")
