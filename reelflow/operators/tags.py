"""Tag usage: counts of normalised tags per movie and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import normal_tag
from reelflow.operators.aggregates import rank_within_key, top_k_per_group


def normalised_tags(tags_feed: DataFrame, require_movie: bool = True) -> DataFrame:
    """Feed rows with ``tag`` replaced by its normal form; empty or NULL tags dropped."""
    rows = tags_feed.select("userId", "movieId", normal_tag("tag").alias("tag"))
    rows = rows.where(F.col("tag").isNotNull())
    if require_movie:
        rows = rows.where(F.col("movieId").isNotNull())
    return rows


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per (movieId, tag): distinct users who gave it and rows, repeats included."""
    return tags.groupBy("movieId", "tag").agg(
        F.count_distinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n_rows"))


def top_tags_per_movie(tags: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tags of each movie given by most users (ties: tag ascending)."""
    users = tags.groupBy("movieId", "tag").agg(F.count_distinct("userId").alias("n_users"))
    return top_k_per_group(users, "movieId", [F.col("n_users").desc(), F.col("tag").asc()],
                           k, spread_by=["tag"]).select("movieId", "tag", "n_users", "position")


def tag_usage(tags: DataFrame) -> DataFrame:
    """Per normal tag: rows and distinct non-null movies."""
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.count_distinct("movieId").alias("n_movies"))


def frequent_tags(tags: DataFrame, min_share: float = 0.005, tracked: int = 10_000) -> DataFrame:
    """Tags used by at least ``min_share`` of all rows, with their estimated row counts.

    One aggregate keeps a summary of at most ``tracked`` tags per task, whose counts are off
    by less than 0.05% of all rows. Tags down to three quarters of the share are returned,
    so that none is missed by a low estimate.
    """
    most = int(2 / min_share)
    found = tags.agg(F.expr(f"approx_top_k(tag, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.inline("top"), "total")
            .where(F.col("count") >= 0.75 * min_share * F.col("total"))
            .select(F.col("item").alias("tag"), F.col("count").alias("approx_rows")))


def user_tag_profile(tags: DataFrame) -> DataFrame:
    """Every tag of each user with its distinct movies and rows, repeats included, numbered from
    the tag given to most movies on (ties: tag ascending). Rows without a movie don't count."""
    uses = tags.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()).groupBy("userId", "tag").agg(
        F.count_distinct("movieId").alias("n_movies"), F.count(F.lit(1)).alias("n_rows"))
    return rank_within_key(uses, "userId", [F.col("n_movies").desc(), F.col("tag").asc()], "position")
