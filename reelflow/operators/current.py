"""The current ratings table: one valid row per (userId, movieId).

A row is valid when userId, movieId and rating are present and the rating is on the
scale. Per key the current row is the one of the latest delivery (batch_date), then
the latest timestamp (NULL lowest), then the highest rating. Rows stay in their raw
types (BIGINT ids, BIGINT epoch seconds, DATE batch_date).

The choice is a top-1 window per key. Spark plans the ``row_number() = 1`` filter as
a group limit that keeps one row per key inside each task before the shuffle (like a
partial aggregate), and keys are (user, movie) pairs, which spread even when one
user or one movie is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.ratings import on_scale

RAW_RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp", "batch_date"]


def valid_ratings(feed: DataFrame) -> DataFrame:
    """Feed rows with both ids, a rating, and the rating on the 0.5-5.0 scale."""
    return feed.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                      & F.col("rating").isNotNull() & on_scale("rating"))


def current_ratings(feed: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Current rating of every key as it stood at the end of delivery day ``as_of``.

    ``as_of=None`` uses every delivery. Output: userId, movieId, rating, timestamp,
    batch_date with their raw types; no key repeats.
    """
    rows = feed
    if as_of is not None:
        rows = rows.where(F.col("batch_date") <= F.lit(as_of).cast("date"))
    latest_first = Window.partitionBy("userId", "movieId").orderBy(
        F.col("batch_date").desc(), F.col("timestamp").desc_nulls_last(), F.col("rating").desc())
    return (valid_ratings(rows).select(*RAW_RATING_COLUMNS)
            .withColumn("_n", F.row_number().over(latest_first))
            .where(F.col("_n") == 1).drop("_n"))
