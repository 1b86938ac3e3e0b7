"""Rows that are ready to serve: movie profiles from all feeds, and cohorts of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.ratings import half_up_mean
from reelflow.functions.text import clean_genre_items, release_year
from reelflow.functions.time import epoch_to_utc_date
from reelflow.operators.aggregates import key_stats, top_k_per_group
from reelflow.operators.quality import EARLIEST_RATING_EPOCH
from reelflow.operators.tags import top_tags_per_movie


def latest_catalogue(movies_feed: DataFrame) -> DataFrame:
    """(movieId, title, genres) of each movie's latest delivery (ties: the smallest title, then the
    smallest genres, NULL last)."""
    order = F.struct((-F.unix_date("batch_date")).alias("day"), F.col("title").isNull(), "title", F.col("genres").isNull(), "genres")
    return movies_feed.groupBy("movieId").agg(F.min(order).alias("row")).select("movieId", "row.title", "row.genres")


def movie_profiles(movies_feed: DataFrame, current: DataFrame, tags: DataFrame, n_tags: int = 3) -> DataFrame:
    """One row per catalogue movie, from its latest delivery.

    ``genres`` are its cleaned genre items and ``top_tags`` the normalised ``tags`` that most users gave
    it; lists may be empty but not NULL. ``current`` has the current ratings. Ratings and tags are
    reduced to one row per movie before they are joined.
    """
    ratings = key_stats(current).select("movieId", "n_rows", half_up_mean("rating_sum", "n_values").alias("avg_rating"))
    top = top_tags_per_movie(tags, n_tags).groupBy("movieId").agg(
        F.sort_array(F.collect_list(F.struct("position", "tag"))).alias("top"))
    none = F.array().cast("array<string>")
    return latest_catalogue(movies_feed).join(ratings, "movieId", "left").join(top, "movieId", "left").select(
        "movieId", "title", release_year("title").alias("release_year"),
        F.coalesce(F.array_sort(clean_genre_items("genres")), none).alias("genres"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_ratings"), "avg_rating",
        F.coalesce(F.col("top.tag"), none).alias("top_tags"))


def plausible_times(feed: DataFrame) -> DataFrame:
    """Ratings rows given between 1995 and the end of their delivery day, by their timestamp."""
    next_day = (F.unix_date("batch_date").cast("bigint") + 1) * 86400
    return feed.where((F.col("timestamp") >= EARLIEST_RATING_EPOCH) & (F.col("timestamp") < next_day))


def user_retention(feed: DataFrame) -> DataFrame:
    """Of the users who began rating in a month, how many rated in each later month.

    One shuffle by user collects each user's distinct months, of which there are few whatever the
    number of ratings; all else works on counts per pair of months.
    """
    month = F.trunc(epoch_to_utc_date("timestamp"), "month")
    users = (plausible_times(feed).where("userId is not null").select("userId", month.alias("month"))
             .groupBy("userId").agg(F.collect_set("month").alias("months")))
    active = (users.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n_active")))
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("n_active").alias("cohort_size"))

    def number(column: str):
        return F.year(column) * 12 + F.month(column)
    return active.join(sizes, "cohort_month").select(
        "cohort_month", (number("month") - number("cohort_month")).alias("month_no"), "n_active", "cohort_size",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def weekly_chart(feed: DataFrame, movies_feed: DataFrame, k: int = 10) -> DataFrame:
    """Each week's ``k`` movies with the most users who rated them (ties: the larger movieId first).

    Weeks begin on Monday. ``previous_position`` is the movie's position in the chart of the week just
    before, and ``weeks_in_chart`` counts the charts so far that have it.
    """
    week = F.trunc(epoch_to_utc_date("timestamp"), "week").alias("week_start")
    rated = plausible_times(feed).where("userId is not null and movieId is not null").select(week, "movieId", "userId").distinct()
    users = rated.groupBy("week_start", "movieId").agg(F.count(F.lit(1)).alias("n_users"))
    chart = top_k_per_group(users, "week_start", [F.desc("n_users"), F.desc("movieId")], k, spread_by=["movieId"])
    movie = Window.partitionBy("movieId").orderBy("week_start")
    last_week = F.lag("week_start").over(movie) == F.date_sub("week_start", 7)
    titles = latest_catalogue(movies_feed).select("movieId", "title")
    return chart.select("*", F.when(last_week, F.lag("position").over(movie)).alias("previous_position"),
                        F.row_number().over(movie).cast("bigint").alias("weeks_in_chart")).join(titles, "movieId", "left").select(
        "week_start", "position", "movieId", "title", "n_users", "previous_position", "weeks_in_chart")
