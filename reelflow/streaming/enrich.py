"""Ratings joined with their catalogue row across two streams.

A rating of a movie that the catalogue doesn't list yet is held, and comes out once the movie's first
catalogue row has arrived. The catalogue and the held ratings are stored tables that both streams'
micro-batches only add to, so they survive restarts.

A micro-batch of ratings notes how many catalogue batches it knew, as part of its held rows' label,
before it emits anything. A replay goes by that note: it makes the same choice again, whatever has
arrived since. What it held is released by the first look at the catalogue that has the movie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.sources.fs import join
from reelflow.streaming.state import VersionedTable, batch_label, label_batch

RATING = ["userId", "movieId", "rating", "timestamp", "batch_date"]
ENRICHED = ("userId bigint, movieId bigint, rating double, timestamp bigint, batch_date date,"
            " title string, genres string, emitted_on date")


def catalogue_versions(rows: DataFrame) -> DataFrame:
    """The catalogue row of each movie over time, from ``rows`` (movieId, title, genres, batch_date,
    arrived): valid from its delivery day until the movie's next one. Of several rows of a day,
    that with the smallest title, then the smallest genres counts (NULL last). ``listed`` is the
    movie's first day and ``arrived`` the first batch that had it.
    """
    order = F.struct(F.col("title").isNull(), "title", F.col("genres").isNull(), F.col("genres").alias("genres"))
    days = rows.groupBy("movieId", "batch_date").agg(F.min(order).alias("row"), F.min("arrived").alias("arrived"))
    movie = Window.partitionBy("movieId")
    return days.select(
        "movieId", "row.title", "row.genres", F.col("batch_date").alias("valid_from"),
        F.lead("batch_date").over(movie.orderBy("batch_date")).alias("valid_until"),
        F.min("batch_date").over(movie).alias("listed"), F.min("arrived").over(movie).alias("arrived"))


def enriched(ratings: DataFrame, versions: DataFrame) -> DataFrame:
    """Ratings of listed movies with the catalogue row as of the day they come out: the later of the
    rating's delivery and the movie's first listing. Tasks hold their part of the catalogue and let the
    ratings pass, as those of a hot movie would be many to sort."""
    emitted_on = F.greatest("batch_date", "listed")
    return ratings.join(versions.hint("shuffle_hash"), "movieId").where(
        (F.col("valid_from") <= emitted_on) & (F.col("valid_until").isNull() | (F.col("valid_until") > emitted_on))).select(
        *RATING, "title", "genres", emitted_on.alias("emitted_on"))


class Enrichment:
    """Both streams' sinks and what they have stored below ``root``.

    Run the catalogue's stream first, then ``release``, then the ratings' stream, each until its
    input is used up; so a delivery day's catalogue is complete before its ratings are looked at.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.catalogue, self.held, self.released, self.direct = (
            VersionedTable(spark, join(root, name)) for name in ("catalogue", "held", "released", "direct"))

    def add_catalogue(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.select("movieId", "title", "genres", "batch_date", F.lit(batch_id).cast("bigint").alias("arrived"))
        self.catalogue.write(rows, batch_label(batch_id))

    def _known(self) -> int:
        latest = self.catalogue.latest()
        return label_batch(latest) + 1 if latest else 0

    def _versions(self, known: int) -> DataFrame:
        labels = [x for x in self.catalogue.labels() if label_batch(x) < known]
        rows = self.catalogue.read_many(labels) if labels else self.spark.createDataFrame(
            [], "movieId bigint, title string, genres string, batch_date date, arrived bigint")
        return catalogue_versions(rows)

    def release(self) -> None:
        """Emit held ratings of movies that the catalogue has listed since the last release."""
        known, labels, last = self._known(), self.held.labels(), self.released.latest()
        before = label_batch(last) if last else 0
        if labels and known > before:
            new = self._versions(known).where(F.col("arrived") >= before)
            self.released.write(enriched(self.held.read_many(labels), new), batch_label(known))

    def add_ratings(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings = batch_df.select(*RATING).where("movieId is not null")
        noted = [x for x in self.held.labels() if label_batch(x) == batch_id]
        known = int(noted[0].partition("-")[2]) if noted else self._known()
        versions = self._versions(known)
        if not noted:
            listed = versions.select("movieId").distinct()
            self.held.write(ratings.join(listed.hint("shuffle_hash"), "movieId", "left_anti").select(*RATING), batch_label(batch_id, f"{known:08d}"))
        self.direct.write(enriched(ratings, versions), batch_label(batch_id))

    def emitted(self) -> DataFrame:
        """All ratings that have come out so far."""
        parts = [table.read_many(table.labels()) for table in (self.direct, self.released) if table.labels()]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], ENRICHED)
