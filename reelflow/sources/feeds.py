"""The stacked delivery feeds: one table per source file type, with a ``batch_date``.

``ratings_feed``, ``movies_feed`` and ``tags_feed`` stack every delivered file of a
table with the day it was delivered; ``file_arrivals`` logs when each file landed.
They are read as Parquet ``<data_dir>/<name>.parquet``; filters on ``batch_date`` reach
the scan as pushed filters, and projections prune the columns read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS_FEED = "ratings_feed"
MOVIES_FEED = "movies_feed"
TAGS_FEED = "tags_feed"
FILE_ARRIVALS = "file_arrivals"

# The delivery calendar of the feeds: the full load, then one delta per day.
FULL_LOAD_DATE = dt.date(2026, 2, 28)
FIRST_DELTA_DATE = dt.date(2026, 3, 1)
LAST_DELTA_DATE = dt.date(2026, 3, 30)


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(data_dir, name))


def day(feed: DataFrame, batch_date: dt.date | str) -> DataFrame:
    """Rows delivered on ``batch_date``."""
    return feed.where(F.col("batch_date") == F.lit(batch_date).cast("date"))


def days_between(feed: DataFrame, first: dt.date | str | None,
                 last: dt.date | str | None) -> DataFrame:
    """Rows delivered from ``first`` to ``last`` inclusive (either bound may be open)."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("batch_date") >= F.lit(first).cast("date"))
    if last is not None:
        cond = cond & (F.col("batch_date") <= F.lit(last).cast("date"))
    return feed.where(cond)
