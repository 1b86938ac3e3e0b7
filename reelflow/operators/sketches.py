"""Approximate aggregates and sampling with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_raters(feed: DataFrame, log_size: int = 14) -> DataFrame:
    """Per movie: estimated distinct users and exact row count, in one pass.

    A sketch of ``2 ** log_size`` slots per movie counts few users exactly and has a
    relative standard error of about 0.6% for many.
    """
    rows = feed.where(F.col("movieId").isNotNull() & F.col("userId").isNotNull())
    return rows.groupBy("movieId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", log_size)).alias("approx_users"),
        F.count(F.lit(1)).alias("exact_rows"))


def median_rating(current: DataFrame, min_ratings: int = 5, accuracy: int = 10000) -> DataFrame:
    """Per movie with enough current ratings: an approximate median rating and the count.

    ``percentile_approx`` keeps a small quantile summary per movie and merges summaries
    across tasks; its rank error is at most n / ``accuracy``.
    """
    return (current.groupBy("movieId")
            .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
                 F.count(F.lit(1)).alias("n_ratings"))
            .where(F.col("n_ratings") >= min_ratings))


def bernoulli_sample(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, independently and repeatably.

    The draw hashes the row's key with the seed, so it does not depend on partitioning
    or task order and a recomputed partition keeps exactly the same rows. Every stratum
    (e.g. movie) thus keeps its share up to binomial noise.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1 << 30)) / float(1 << 30)
    return df.where(u < fraction)
