"""Ranks over many sorted partitions, text with line breaks, tag profiles and the snapshot list."""

import datetime as dt

from pyspark.sql import functions as F

from reelflow.operators.aggregates import rank_within_key, round_to_decimal
from reelflow.operators.tags import user_tag_profile
from reelflow.plans.storage import snapshot_inventory


def test_ranks_are_complete_when_the_sort_is_not_reused(spark):
    rows = spark.range(1_000_000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 1000).alias("k"),
        F.xxhash64("id").alias("v"), F.col("id").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_within_key(rows, "k", [F.col("v").asc()], partitions=16)
        found = ranked.groupBy("k").agg(F.count("*").alias("n"), F.max("row_number").alias("last"),
                                        F.count_distinct("row_number").alias("different"))
        assert ranked.count() == 1_000_000
        assert found.where("n <> last or n <> different").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_means_keep_all_digits_of_a_rating(spark):
    ratings = spark.createDataFrame([(1, 2.17499999), (1, 2.17500001), (2, 2.174999999)], "movieId int, rating double")
    assert {r[0]: str(r[1]) for r in round_to_decimal(ratings).collect()} == {1: "2.18", 2: "2.17"}


def test_all_tags_of_a_user_are_numbered(spark):
    tags = spark.createDataFrame([(1, 1, "b"), (1, 2, "b"), (1, None, "a"), *[(1, 1, "c")] * 3, (2, 1, "a"), (None, 1, "a"),
                                  *((3, 1, f"t{i:02}") for i in range(40))], "userId long, movieId long, tag string")
    found = user_tag_profile(tags)
    assert found.columns == ["userId", "tag", "n_movies", "n_rows", "position"]
    assert sorted(map(tuple, found.collect())) == [
        (1, "b", 2, 2, 1), (1, "c", 1, 3, 2), (2, "a", 1, 1, 1), *((3, f"t{i:02}", 1, 1, i + 1) for i in range(40))]


def test_inventory_lists_merged_snapshots_of_all_days(spark, scratch):
    first = dt.date(2026, 3, 1)
    days = [first + dt.timedelta(i) for i in range(4)]
    ratings = [(1, 1, 4.0, 9, days[0])] * 2 + [(1, 1, 3.0, 9, days[1]), (None, 1, 3.0, 9, days[1]), (2, 1, 3.0, 9, days[2])]
    spark.createDataFrame(ratings, "userId long, movieId long, rating double, timestamp long, batch_date date").write.parquet(
        f"{scratch}/ratings_feed.parquet")
    spark.createDataFrame([(1, "A", "B", days[0])], "movieId long, title string, genres string, batch_date date").write.parquet(
        f"{scratch}/movies_feed.parquet")
    spark.createDataFrame([(1, 1, "a", 9, days[0]), (1, 2, "a", 9, days[2])],
                          "userId long, movieId long, tag string, timestamp long, batch_date date").write.parquet(
        f"{scratch}/tags_feed.parquet")
    assert sorted(map(tuple, snapshot_inventory(spark, scratch).collect())) == [
        ("movies", days[0], True, 1), ("movies", days[1], False, None), ("ratings", days[0], True, 2),
        ("ratings", days[1], True, 2), ("ratings", days[2], True, 3), ("ratings", days[3], False, None),
        ("tags", days[0], True, 1), ("tags", days[2], True, 2), ("tags", days[3], False, None)]
