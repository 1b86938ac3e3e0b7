"""Data-quality checks on raw deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.ratings import on_grid, on_scale
from reelflow.functions.time import epoch_in_range, epoch_to_utc_date

# Earliest plausible rating time: 1995-01-01 00:00:00 UTC, in epoch seconds.
EARLIEST_RATING_EPOCH = 788918400

QUARANTINE_REASONS = ["null_key", "null_rating", "rating_range", "rating_grid",
                      "null_timestamp", "timestamp_range"]


def quarantine_reason(feed: DataFrame):
    """The first failing check of a raw ratings row, NULL when the row is clean."""
    next_day = (F.unix_date("batch_date").cast("bigint") + 1) * 86400
    ts = F.col("timestamp")
    return (F.when(F.col("userId").isNull() | F.col("movieId").isNull(), "null_key")
            .when(F.col("rating").isNull(), "null_rating")
            .when(~on_scale("rating"), "rating_range")
            .when(~on_grid("rating"), "rating_grid")
            .when(ts.isNull(), "null_timestamp")
            .when((ts < EARLIEST_RATING_EPOCH) | (ts >= next_day), "timestamp_range"))


def quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into (bad rows with ``reason``, clean rows); together the input."""
    tagged = feed.withColumn("reason", quarantine_reason(feed))
    bad = tagged.where(F.col("reason").isNotNull())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, clean


def duplicate_keys(feed: DataFrame) -> DataFrame:
    """Keys one delivery gives with at least two distinct (rating, timestamp) pairs."""
    keyed = feed.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    versions = (keyed.groupBy("batch_date", "userId", "movieId", "rating", "timestamp")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("batch_date", "userId", "movieId")
            .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("_n").alias("n_rows"))
            .where(F.col("n_versions") >= 2))


def late_ratings(feed: DataFrame, after: dt.date) -> DataFrame:
    """Per delivery day after ``after``: rows, late rows (2+ days), max lateness, future rows."""
    lateness = F.datediff(F.col("batch_date"), epoch_to_utc_date("timestamp"))
    rows = (feed.where((F.col("batch_date") > F.lit(after).cast("date")) & epoch_in_range("timestamp"))
            .select("batch_date", lateness.alias("_late")))
    return rows.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_late") >= 2, 1)).alias("n_late"),
        F.max("_late").cast("int").alias("max_lateness"),
        F.count(F.when(F.col("_late") < 0, 1)).alias("n_future"))


def batch_change_summary(spark: SparkSession, feed: DataFrame, first: dt.date,
                         last: dt.date) -> DataFrame:
    """Per delivery day: rows, NULL-key rows, distinct keys, keys seen before, new keys.

    Distinct (key, day) pairs are formed once; each pair learns the first day its key
    was delivered from a window over the key, which spreads because keys are pairs.
    """
    counts = feed.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("userId").isNull() | F.col("movieId").isNull(), 1)).alias("n_null_key"))
    key_days = (feed.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
                .where(F.col("batch_date") <= F.lit(last).cast("date"))
                .select("userId", "movieId", "batch_date").distinct())
    first_seen = F.min("batch_date").over(Window.partitionBy("userId", "movieId"))
    keys = (key_days.withColumn("_first", first_seen)
            .groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("n_keys"),
                 F.count(F.when(F.col("batch_date") > F.col("_first"), 1)).alias("n_updates")))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"),
                                                       F.lit(last).cast("date"))).alias("batch_date"))
    zero = F.lit(0).cast("bigint")
    return (spine.join(counts, "batch_date", "left").join(keys, "batch_date", "left")
            .select("batch_date",
                    F.coalesce("n_rows", zero).alias("n_rows"),
                    F.coalesce("n_null_key", zero).alias("n_null_key"),
                    F.coalesce("n_keys", zero).alias("n_keys"),
                    F.coalesce("n_updates", zero).alias("n_updates"),
                    (F.coalesce("n_keys", zero) - F.coalesce("n_updates", zero)).alias("n_inserts")))


def delivery_readiness(arrivals: DataFrame, required: tuple[str, ...] = ("movies", "ratings"),
                       run_hour_utc: int = 6) -> DataFrame:
    """Per delivery day: may the run start at its scheduled time, what is missing, and when
    it could first start. A file counts by its earliest arrival; other files are optional.
    """
    req = sorted(required)
    earliest = (arrivals.where(F.col("table_name").isin(req))
                .groupBy("batch_date")
                .pivot("table_name", req)
                .agg(F.min("arrived_at")))
    days = arrivals.select("batch_date").distinct()
    t = days.join(earliest, "batch_date", "left")
    scheduled = F.timestamp_seconds(F.unix_date("batch_date").cast("bigint") * 86400
                                    + run_hour_utc * 3600)
    late = {name: F.col(name).isNull() | (F.col(name) > scheduled) for name in req}
    ready = ~F.greatest(*[late[n] for n in req]) if len(req) > 1 else ~late[req[0]]
    missing = F.concat_ws(",", *[F.when(late[n], F.lit(n)) for n in req])
    present = F.lit(True)
    for n in req:
        present = present & F.col(n).isNotNull()
    first_ready = F.when(present, F.greatest(*[F.col(n) for n in req]) if len(req) > 1 else F.col(req[0]))
    return t.select(F.col("batch_date").alias("run_date"), ready.alias("ready"),
                    missing.alias("missing"), first_ready.alias("first_ready_at"))


def quarantine_summary(feed: DataFrame) -> DataFrame:
    """Per delivery day and reason: how many raw ratings rows would be set aside."""
    return (feed.select("batch_date", quarantine_reason(feed).alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("batch_date", "reason").agg(F.count(F.lit(1)).alias("n_rows")))


def ratings_before_catalogue(feed: DataFrame, movies_feed: DataFrame) -> DataFrame:
    """Per delivery day: ratings rows naming a movie whose first catalogue delivery comes
    later, how many such movies, and the longest wait until the catalogue row came.

    Both sides are reduced to one row per movie (and day) before the join.
    """
    first = movies_feed.groupBy("movieId").agg(F.min("batch_date").alias("_listed"))
    early = (feed.where(F.col("movieId").isNotNull())
             .groupBy("batch_date", "movieId").agg(F.count(F.lit(1)).alias("_n"))
             .join(first, "movieId")
             .where(F.col("batch_date") < F.col("_listed")))
    return early.groupBy("batch_date").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_movies"),
        F.max(F.datediff("_listed", "batch_date")).cast("int").alias("max_wait_days"))
