"""Per-key aggregates, ranking and top-k.

Skew is the rule here, not the exception: one movie may hold a tenth of all ratings.
So per-key values are computed with hash aggregates (partial aggregation before the
shuffle) and joined back, instead of window functions that would put a whole hot key
into one task; ranking within a key runs on a global range-partitioned sort; and top-k
per group is taken in two phases over salted sub-groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.ratings import exact_rating, half_up_mean
from reelflow.sources.fs import join, shared_work_dir


def _list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def min_support_keys(df: DataFrame, key: str = "movieId", min_rows: int = 5) -> DataFrame:
    """Non-null keys with at least ``min_rows`` rows (every row counts, repeats included)."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).count()
            .where(F.col("count") >= min_rows)
            .select(key))


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str = "movieId") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``; NULL keys are dropped.

    A left-semi hash join: a task holds its part of ``keys`` and lets the rows pass, so the rows of
    a hot key need no memory, as they would if they were sorted.
    """
    return df.join(keys.select(key).hint("shuffle_hash"), key, "left_semi").select(*df.columns)


def mean_by_key(df: DataFrame, key: str = "movieId", value: str = "rating",
                alias: str = "avg_rating") -> DataFrame:
    """One row per key (NULL key forms its own group) with the mean of non-null values."""
    return df.groupBy(key).agg(F.avg(value).alias(alias))


def mean_over_key(df: DataFrame, key: str = "movieId", value: str = "rating",
                  alias: str = "avg_rating") -> DataFrame:
    """Every row of ``df`` with the mean of its key's group attached.

    The means come from a partially aggregated ``groupBy`` and are joined back with a
    null-safe equi-join, so a hot key never has to fit into one window task.
    """
    means = df.groupBy(F.col(key).alias("_k")).agg(F.avg(value).alias(alias))
    joined = df.join(means, df[key].eqNullSafe(means["_k"]), "left")
    return joined.select(*[df[c] for c in df.columns], means[alias])


def rank_within_key(df: DataFrame, key: str, order: Sequence[Column],
                    alias: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Attach ``row_number`` 1, 2, ... within each ``key`` group in ``order``.

    ``order`` must make rows that tie on it identical, so positions among ties do not
    matter. Works for arbitrarily large groups: rows are range-partitioned on the full
    sort key, which splits a hot key over many tasks, and sorted inside each
    partition. A row's position is its index inside its partition plus the number of
    rows of the same key in earlier partitions, taken from a small (partition, key)
    table. Range bounds are sampled anew whenever the rows are sorted, so the sorted rows
    are stored once in the shared work folder and both readers see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(key).asc_nulls_last(), *order]
    ordered = (df.repartitionByRange(n, *sort_key).sortWithinPartitions(*sort_key)
               .withColumn("_mid", F.monotonically_increasing_id()))
    path = join(shared_work_dir(spark, "rank_within_key"), "sorted")
    ordered.write.parquet(path)
    ordered = spark.read.schema(ordered.schema).parquet(path)
    # monotonically_increasing_id = (partition index << 33) + index inside partition.
    pid = F.shiftright(F.col("_mid"), 33)
    ordered = (ordered.withColumn("_pid", pid)
               .withColumn("_local", F.col("_mid") - F.shiftleft(pid, 33)))
    per_part = (ordered.groupBy(F.col("_pid").alias("_p"), F.col(key).alias("_k"))
                .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ordered.join(
        per_part,
        (ordered["_pid"] == per_part["_p"]) & ordered[key].eqNullSafe(per_part["_k"]),
        "inner")
    pos = (per_part["_offset"] + ordered["_local"] - per_part["_first"] + 1).cast("int")
    return joined.select(*[ordered[c] for c in df.columns], pos.alias(alias))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10,
          position: str | None = "position") -> DataFrame:
    """The first ``k`` rows in ``order``; ties past the k-th row are cut, not kept.

    Plans as a single take-ordered step (each task keeps its own k best rows), so only
    ``k`` rows per task cross the network.
    """
    best = df.orderBy(*order).limit(k)
    if position is None:
        return best
    # At most k rows reach this window.
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                    k: int, position: str = "position", spread_by: Sequence[str] = (),
                    buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based position.

    ``order`` must break every tie. Top-k is decomposable, so it runs in two phases:
    first within (group, bucket), where the bucket hashes ``spread_by`` columns, then
    within the group over at most ``k * buckets`` survivors. A group holding most rows
    is thus ranked by many tasks instead of one.
    """
    g = _list(group)
    if spread_by:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
        w1 = Window.partitionBy(*g, bucket).orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy(*g).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w2)).where(F.col(position) <= k)


def round_to_decimal(df: DataFrame, key: str = "movieId", value: str = "rating",
                     alias: str = "avg_rating") -> DataFrame:
    """Mean of non-null values per key (NULL key included), rounded half-up to DECIMAL(3,2)."""
    agg = df.groupBy(key).agg(F.sum(exact_rating(value)).alias("_s"),
                              F.count(value).alias("_n"))
    return agg.select(key, half_up_mean("_s", "_n").alias(alias))


def key_stats(df: DataFrame, key: str = "movieId", value: str = "rating") -> DataFrame:
    """Per non-null key: row count (``n_rows``), non-null value count and exact sum.

    The building block of every rounded-mean report: one hash aggregate, one shuffle.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(value).alias("n_values"),
                 F.sum(exact_rating(value)).alias("rating_sum")))


def top_rated(df: DataFrame, key: str = "movieId", value: str = "rating",
              min_rows: int = 5, k: int = 10, alias: str = "avg_rating") -> DataFrame:
    """The ``k`` best rounded means among keys with at least ``min_rows`` rows.

    Rows count toward the threshold whatever their value (NULL ratings and repeats
    included); the mean skips NULLs. Rounding comes before ordering, so 4.167 ties with
    4.171 and the larger key goes first. Output: key, ``avg_rating`` DECIMAL(3,2) and
    ``position`` 1..k.
    """
    stats = key_stats(df, key, value).where(F.col("n_rows") >= min_rows)
    scored = stats.select(key, half_up_mean("rating_sum", "n_values").alias(alias))
    return top_k(scored, [F.col(alias).desc_nulls_last(), F.col(key).desc()], k)
