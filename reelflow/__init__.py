"""reelflow: daily batch loading and ratings analytics on Spark DataFrames.

Raw deliveries of a movie-rating service (ratings, movies, tags) are conformed to
declared schemas, stored as dated Parquet snapshots, merged day by day by key, and
summarised into reports. Every step is a lazy DataFrame transformation, so the same
code runs on one machine or on a cluster.

Sub-packages:

- ``functions``  column expressions (casts, time text, tag and title normalisation)
- ``operators``  DataFrame -> DataFrame building blocks (merge, aggregates, ranking)
- ``sources``    readers and writers (feed tables, CSV deliveries, snapshots, reports)
- ``plans``      end-to-end jobs over the feed tables, one function per report or load
- ``streaming``  Structured Streaming versions of the daily loads and counters
"""

__version__ = "0.1.0"
