"""Jobs that store and read back tables: snapshots, reports and the quarantine table.

Each job writes into a new folder under the session's shared checkpoint folder and
returns what it reads back, so the result reflects the stored files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.conform import MOVIES, RATINGS, TAGS, TableSpec, conform
from reelflow.operators.genres import split_genres
from reelflow.operators.quality import quarantine
from reelflow.plans.core import CONFORM_MOVIES_SQL, CONFORM_TAGS_SQL, CONFORMED_RATINGS_SQL
from reelflow.sources.csv import read_csv_report, write_csv_report
from reelflow.sources.feeds import (FIRST_DELTA_DATE, FULL_LOAD_DATE, MOVIES_FEED, RATINGS_FEED,
                                    TAGS_FEED, day, read_feed)
from reelflow.sources.fs import join, shared_work_dir
from reelflow.sources.snapshots import SnapshotStore


def _tb(spark, data_dir, target_date, batch_date):
    feed = read_feed(spark, data_dir, RATINGS_FEED)
    return conform(day(feed, target_date), RATINGS), conform(day(feed, batch_date), RATINGS)


def snapshot_scan(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
                  batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """Store two dated ratings snapshots, then read every snapshot date as one relation."""
    t, b = _tb(spark, data_dir, target_date, batch_date)
    store = SnapshotStore(spark, shared_work_dir(spark, "snapshot_scan"))
    store.write(t, RATINGS.name, target_date)
    store.write(b, RATINGS.name, batch_date)
    return store.read_all(RATINGS.name)


def snapshot_sink(spark: SparkSession, data_dir: str, target_date: dt.date = FULL_LOAD_DATE,
                  batch_date: dt.date = FIRST_DELTA_DATE) -> DataFrame:
    """Write one date's snapshot twice; the second write replaces the first as a whole."""
    t, b = _tb(spark, data_dir, target_date, batch_date)
    store = SnapshotStore(spark, shared_work_dir(spark, "snapshot_sink"))
    store.write(t, RATINGS.name, batch_date)
    store.write(b, RATINGS.name, batch_date)
    return store.read(RATINGS.name, batch_date)


def csv_report_sink(spark: SparkSession, data_dir: str,
                    full_load_date: dt.date = FULL_LOAD_DATE) -> DataFrame:
    """Write the genre split of the full-load catalogue twice to one report folder as a
    single CSV file with a header, then read the report back by header."""
    movies = conform(day(read_feed(spark, data_dir, MOVIES_FEED), full_load_date), MOVIES)
    report = split_genres(movies)
    path = join(shared_work_dir(spark, "csv_report_sink"), "split_genres")
    write_csv_report(report, path)
    write_csv_report(report, path)
    return read_csv_report(spark, path, MOVIES)


QUARANTINED = "userId bigint, movieId bigint, rating double, timestamp bigint, batch_date date, reason string, day date"


def conform_with_quarantine(feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the failing raw ratings rows with their reason to ``quarantine_path`` (Parquet,
    one folder per delivery day) and return the conformed clean rows, ready for the merge.

    A rerun replaces the folders of all days in ``feed``, so no row is there twice, and a
    corrected delivery takes its old bad rows away. For that, a day without bad rows has one row
    without a reason, which ``read_quarantine`` leaves out.
    """
    bad, clean = quarantine(feed)
    days = feed.select("batch_date").distinct().join(bad.select("batch_date"), "batch_date", "left_anti")
    (bad.unionByName(days, allowMissingColumns=True).withColumn("day", F.col("batch_date"))
     .write.mode("overwrite").partitionBy("day").option("partitionOverwriteMode", "dynamic").parquet(quarantine_path))
    return conform(clean, RATINGS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """All quarantined rows with their reason; none if every delivery was clean."""
    return spark.read.schema(QUARANTINED).parquet(quarantine_path).where("reason is not null").drop("day")


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw ratings row; bad rows go to the quarantine table with the first
    failing check as reason, and the clean rows are conformed and stored beside it. Returns
    the quarantine table as stored."""
    work = shared_work_dir(spark, "quarantine_ratings")
    path = join(work, "ratings_quarantine")
    conform_with_quarantine(read_feed(spark, data_dir, RATINGS_FEED), path).write.parquet(join(work, RATINGS.name))
    return read_quarantine(spark, path)


def store_deliveries(store: SnapshotStore, feed: DataFrame, spec: TableSpec) -> list[dt.date]:
    """Store one snapshot of the table per delivery day of ``feed``: the first day's rows as they
    are, then each day merged into the snapshot before it. Returns the days."""
    days = [r[0] for r in feed.select("batch_date").distinct().orderBy("batch_date").collect()]
    for before, d in zip([None, *days], days):
        rows = conform(day(feed, d), spec)
        if before:
            store.merge(rows, spec.name, spec.keys, d)
        else:
            store.write(rows, spec.name, d)
    return days


def store_all(store: SnapshotStore, feeds: dict[TableSpec, DataFrame],
              then: Callable[[SnapshotStore, DataFrame, TableSpec, dt.date], None] | None = None) -> None:
    """Store the merged snapshots of all delivery days of several feeds at once, as a day's merge
    alone leaves most cores idle. ``then`` follows with each feed, its spec and its last day."""
    def fill(spec: TableSpec, feed: DataFrame) -> None:
        days = store_deliveries(store, feed, spec)
        if days and then:
            then(store, feed, spec, days[-1])
    with ThreadPoolExecutor(len(feeds)) as pool:
        list(pool.map(inheritable_thread_target(store.spark)(fill), feeds, feeds.values()))


def stopped_write(store: SnapshotStore, feed: DataFrame, spec: TableSpec, last: dt.date) -> None:
    """A write of the day after ``last`` that stops before it is complete."""
    (conform(day(feed, last), spec).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(store.staging_dir(spec.name, last + dt.timedelta(days=1))))


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the merged snapshots of all delivery days of ratings, movies and tags, and in each
    table a write of the day after that stops before it is complete; then list every stored
    snapshot with its row count and whether it is complete."""
    store = SnapshotStore(spark, shared_work_dir(spark, "snapshot_inventory"))
    feeds = {spec: read_feed(spark, data_dir, name) for spec, name in ((RATINGS, RATINGS_FEED), (MOVIES, MOVIES_FEED), (TAGS, TAGS_FEED))}
    store_all(store, feeds, stopped_write)
    return store.inventory([spec.name for spec in feeds])


def _inventory_sql(table: str, keys: str, columns: str, conformed: str) -> str:
    """Rows per snapshot date: a key's distinct rows count from their day until its next day, and
    rows with a NULL key part from their first day on. The first snapshot keeps repeats."""
    full_key = " AND ".join(f"{k} IS NOT NULL" for k in keys.split(", "))
    return f"""
SELECT '{table}' AS table_name, snapshot_date, n_rows IS NOT NULL AS complete, n_rows FROM (
  WITH c AS ({conformed}),
  days AS (SELECT batch_date, count(*) AS delivered FROM c GROUP BY 1),
  keyed AS (SELECT {keys}, batch_date, count(*) AS n FROM (SELECT DISTINCT * FROM c WHERE {full_key}) GROUP BY ALL),
  spans AS (SELECT batch_date, lead(batch_date) OVER (PARTITION BY {keys} ORDER BY batch_date) AS until, n FROM keyed),
  loose AS (SELECT min(batch_date) AS batch_date FROM c WHERE NOT ({full_key}) GROUP BY {columns}),
  steps AS (SELECT batch_date, n FROM spans UNION ALL SELECT until, -n FROM spans WHERE until IS NOT NULL
            UNION ALL SELECT batch_date, 1 FROM loose UNION ALL SELECT batch_date, 0 FROM days),
  sizes AS (SELECT batch_date, sum(sum(n)) OVER (ORDER BY batch_date) AS n FROM steps GROUP BY batch_date)
  SELECT batch_date AS snapshot_date, CAST(CASE WHEN batch_date = (SELECT min(batch_date) FROM days)
         THEN delivered ELSE n END AS BIGINT) AS n_rows FROM days JOIN sizes USING (batch_date)
  UNION ALL SELECT CAST(max(batch_date) + INTERVAL 1 DAY AS DATE), NULL FROM days)"""


SNAPSHOT_INVENTORY_SQL = " UNION ALL ".join([
    _inventory_sql("ratings", "userId, movieId", 'userId, movieId, rating, "timestamp"', CONFORMED_RATINGS_SQL),
    _inventory_sql("movies", "movieId", "movieId, title, genres",
                   CONFORM_MOVIES_SQL.replace("genres FROM", "genres, batch_date FROM")),
    _inventory_sql("tags", "movieId", 'userId, movieId, tag, "timestamp"',
                   CONFORM_TAGS_SQL.replace("FROM tags_feed", ", batch_date FROM tags_feed"))])

QUARANTINE_RATINGS_SQL = """
SELECT * FROM (SELECT *, CASE
  WHEN userId IS NULL OR movieId IS NULL THEN 'null_key'
  WHEN rating IS NULL THEN 'null_rating'
  WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_range'
  WHEN rating * 2 <> round(rating * 2) THEN 'rating_grid'
  WHEN "timestamp" IS NULL THEN 'null_timestamp'
  WHEN "timestamp" < 788918400
    OR "timestamp" >= (epoch(CAST(batch_date AS TIMESTAMP)) + 86400) THEN 'timestamp_range'
  END AS reason
FROM ratings_feed) WHERE reason IS NOT NULL"""

_TB_SQL = """
WITH rb AS (
  SELECT CAST(userId AS INT) AS userId, CAST(movieId AS INT) AS movieId,
         CASE WHEN rating BETWEEN 0.5 AND 5.0 THEN rating END AS rating,
         CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
              THEN strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') END
           AS "timestamp", batch_date
  FROM ratings_feed)"""

SNAPSHOT_SCAN_SQL = _TB_SQL + """
SELECT * EXCLUDE (batch_date) FROM rb WHERE batch_date IN (DATE '2026-02-28', DATE '2026-03-01')"""

SNAPSHOT_SINK_SQL = _TB_SQL + """
SELECT * EXCLUDE (batch_date) FROM rb WHERE batch_date = DATE '2026-03-01'"""

CSV_REPORT_SINK_SQL = """
SELECT CAST(movieId AS INT) AS movieId, title, unnest(string_split(genres, '|')) AS genres
FROM movies_feed WHERE batch_date = DATE '2026-02-28' AND genres IS NOT NULL"""
