"""The original four example cases (merge twice, genre split, top rated), with schemas."""

from decimal import Decimal

from pyspark.sql import functions as F

from reelflow.operators.aggregates import top_rated
from reelflow.operators.conform import MOVIES, RATINGS, conform
from reelflow.operators.merge import upsert

RAW_RATINGS = "userId int, movieId int, rating int, timestamp bigint"
MOVIES_DDL = "movieId int, title string, genres string"


def test_ratings_upsert_batch_wins_even_when_older(spark):
    target = spark.createDataFrame([(1, 1, 4, 964982703), (2, 1, 5, 964982703),
                                    (3, 1, 5, 964982703)], RAW_RATINGS)
    batch = spark.createDataFrame([(1, 1, 5, 964982092), (4, 6, 5, 964982703)], RAW_RATINGS)
    out = upsert(conform(target, RATINGS), conform(batch, RATINGS), RATINGS.keys)
    assert out.schema.simpleString() == \
        "struct<userId:int,movieId:int,rating:double,timestamp:string>"
    assert sorted(map(tuple, out.collect())) == [
        (1, 1, 5.0, "2000-07-30 18:34:52"), (2, 1, 5.0, "2000-07-30 18:45:03"),
        (3, 1, 5.0, "2000-07-30 18:45:03"), (4, 6, 5.0, "2000-07-30 18:45:03")]


def test_movies_upsert(spark):
    target = spark.createDataFrame([
        (1, "Toy Story (1995)", "Adventure|Animation|Children|Comedy|Fantasy"),
        (2, "Jumanji (1995)", "Adventure|Children|Fantasy"),
        (3, "Grumpier Old Men (1995)", "Comedy|Romance")], MOVIES_DDL)
    batch = spark.createDataFrame([
        (1, "Toy Story (1996)", "Adventure|Animation|Children|Comedy|Fantasy"),
        (4, "Harry porter", "Adventure|Children|Fantasy")], MOVIES_DDL)
    out = upsert(conform(target, MOVIES), conform(batch, MOVIES), MOVIES.keys)
    assert out.schema.simpleString() == "struct<movieId:int,title:string,genres:string>"
    assert sorted(map(tuple, out.collect())) == [
        (1, "Toy Story (1996)", "Adventure|Animation|Children|Comedy|Fantasy"),
        (2, "Jumanji (1995)", "Adventure|Children|Fantasy"),
        (3, "Grumpier Old Men (1995)", "Comedy|Romance"),
        (4, "Harry porter", "Adventure|Children|Fantasy")]


TOP_RATED_INPUT = {
    6: [4, 5, 5, 2, 5, 4], 5: [4, 5, 5, 2, 2, 4], 2: [4, 3, 5, 4, 3, 3], 3: [4, 3, 5, 5, 2, 2],
    4: [4, 5, 5, 2, 2, 2], 10: [4, 2, 5, 4, 3, 1], 9: [4, 1, 5, 3, 5, 1], 7: [4, 1, 5, 1, 2, 4],
    8: [4, 1, 5, 1, 1, 1], 1: [4, 5, 5], 11: [5, 5, 5, 5],
}


def test_top_rated_threshold_rounding_and_ties(spark):
    rows = [(u + 1, m, r, 964982703) for m, rs in TOP_RATED_INPUT.items() for u, r in enumerate(rs)]
    assert len(rows) == 61
    out = top_rated(conform(spark.createDataFrame(rows, RAW_RATINGS), RATINGS))
    assert out.schema.simpleString() == "struct<movieId:int,avg_rating:decimal(3,2),position:int>"
    got = [(r.movieId, r.avg_rating) for r in out.orderBy("position").collect()]
    assert got == [(6, Decimal("4.17")), (5, Decimal("3.67")), (2, Decimal("3.67")),
                   (3, Decimal("3.50")), (4, Decimal("3.33")), (10, Decimal("3.17")),
                   (9, Decimal("3.17")), (7, Decimal("2.83")), (8, Decimal("2.17"))]
    assert [r.position for r in out.orderBy("position").collect()] == list(range(1, 10))


def test_top_rated_plan_is_one_aggregate_without_window_or_join(spark):
    rows = [(u + 1, m, r, 964982703) for m, rs in TOP_RATED_INPUT.items() for u, r in enumerate(rs)]
    df = conform(spark.createDataFrame(rows, RAW_RATINGS), RATINGS)
    plan = top_rated(df.where(F.col("movieId") > 0))._jdf.queryExecution().executedPlan().toString()
    before_limit = plan.split("TakeOrderedAndProject")[-1]
    assert "Join" not in plan
    assert "Window" not in before_limit
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
