"""Corrections of stored snapshots: erase users, withdraw a delivery, prune old copies.

Each new copy of a snapshot is complete before it takes the old one's place, so a job that is
stopped can simply be run again. Folders that these jobs leave behind and may not delete are
returned, because old copies can still hold what was to go.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.aggregates import top_rated
from reelflow.operators.conform import TableSpec
from reelflow.operators.merge import DAY, all_keys_present, batch_keys, newest_rows, retained_rows
from reelflow.plans.loads import TOP_RATED_REPORT
from reelflow.sources.csv import write_csv_report
from reelflow.sources.fs import join, shared_work_dir
from reelflow.sources.snapshots import KEY_ONLY, SnapshotStore

# Snapshots rewritten at the same time; each is a small job that leaves most cores idle.
AT_ONCE = 4


@dataclass(frozen=True)
class Correction:
    """What a job did, one row per table and date, and folders that are still to be deleted."""

    report: DataFrame
    to_delete: list[str]


def _each(spark: SparkSession, work: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


def erase_users(store: SnapshotStore, specs: Sequence[TableSpec], users: DataFrame) -> Correction:
    """Remove all rows of ``users`` (userId) from every snapshot of the tables in ``specs``.

    Report: table_name, snapshot_date, n_removed, n_rows (rows left). One pass finds the
    snapshots that have such rows, and only the files of these are written anew. Replaced copies and unfinished
    writes are deleted, or returned if another run has written them: until they are deleted, the
    users' rows are still in the store. Rows without a userId belong to no one and stay.
    """
    spark = store.spark
    path = join(shared_work_dir(spark, "erase_users"), "users")
    users.select("userId").where("userId is not null").distinct().write.parquet(path)
    gone = spark.read.parquet(path)

    def marked(rows: DataFrame) -> DataFrame:
        known = rows.join(gone.withColumn("marked", F.lit(True)), "userId", "left")
        return known.select(*rows.columns, F.coalesce("marked", F.lit(False)).alias("marked"))

    def found(spec: TableSpec) -> list[tuple]:
        store.recover(spec.name)
        return [(spec, d, m, n) for d, (n, m) in sorted(store.sizes(spec.name, marked).items())]

    def rewrite(item: tuple) -> None:
        spec, d, n_removed, _ = item
        if not n_removed:
            return
        after, stored = store.after(spec.name, d), store.changes(spec.name, d)
        kept = stored.join(gone, "userId", "left_anti").select(*stored.columns)
        if after is None:
            staged = store.stage(kept.drop(DAY, KEY_ONLY), spec.name, d, distinct=store.is_distinct(spec.name, d))
        else:
            if "userId" not in spec.keys:
                # The older rows that the erased ones had replaced must not come back.
                ended = stored.join(gone, "userId", "left_semi").where(all_keys_present(list(spec.keys)))
                kept = kept.unionByName(ended.select(*spec.keys, DAY, F.lit(True).alias(KEY_ONLY)).distinct(), allowMissingColumns=True)
            staged = store.stage_changes(kept, spec.name, spec.keys, d, after)
        store.publish(staged, spec.name, d)
    snapshots = [x for part in _each(spark, found, specs) for x in part]
    _each(spark, rewrite, snapshots)
    report = [(spec.name, d, n_removed, n - n_removed) for spec, d, n_removed, n in snapshots]
    return Correction(
        spark.createDataFrame(report, "table_name string, snapshot_date date, n_removed bigint, n_rows bigint"),
        [path for spec in specs for path in store.discard_leftovers(spec.name)])


def withdraw_delivery(store: SnapshotStore, spec: TableSpec, delivered: DataFrame, day: dt.date,
                      reports_dir: str | None = None) -> None:
    """Make the stored table as if the delivery of ``day`` had never arrived.

    ``delivered`` has the conformed rows of all deliveries with their ``batch_date``. The day's
    snapshot goes, every later one is replaced, and earlier ones stay as they are. A snapshot that
    follows another keeps its own changes. In a full copy only keys that the delivery names can
    change, so only these are merged anew, and all other rows are copied. All new snapshots are written before the first is put in
    place, and the day's own goes last: until it is gone, the job can be run again.
    With ``reports_dir``, the top-rated report is written from the latest snapshot.
    """
    spark = store.spark
    store.recover(spec.name)
    dates = store.complete_dates(spec.name)
    before, later = store.latest_date(spec.name, before=day), [d for d in dates if d > day]
    if day in dates:
        if before is None:
            raise ValueError(f"{spec.name}: {day} is the first delivery; load the later ones anew instead")
        withdrawn = delivered.where(F.col("batch_date") == F.lit(day))
        keys = batch_keys(withdrawn, spec.keys)
        full_key = all_keys_present(list(spec.keys))

        def touched(rows: DataFrame) -> DataFrame:
            return rows.join(keys, list(spec.keys), "left_semi").select(*rows.columns).unionByName(rows.where(~full_key))
        follows = {d: store.after(spec.name, d) for d in later}
        if None in follows.values():
            path = join(shared_work_dir(spark, "withdraw_delivery"), "touched")
            stored = store.read(spec.name, before).withColumn(DAY, F.lit(before))
            after = delivered.where(F.col("batch_date") > F.lit(day)).withColumnRenamed("batch_date", DAY)
            touched(stored.unionByName(after.select(*stored.columns))).write.parquet(path)
            history = spark.read.parquet(path)

        def rebuilt(d: dt.date) -> str:
            if follows[d]:
                return store.stage_changes(store.changes(spec.name, d), spec.name, spec.keys, d,
                                           before if follows[d] == day else follows[d])
            untouched = retained_rows(store.read(spec.name, d).where(full_key), withdrawn, spec.keys)
            merged = newest_rows(history.where(F.col(DAY) <= F.lit(d)), spec.keys, spec.column_names)
            return store.stage(untouched.unionByName(merged), spec.name, d, distinct=True)
        for staged, d in zip(_each(spark, rebuilt, later), later):
            store.publish(staged, spec.name, d)
        store.retire(spec.name, store.snapshot_dir(spec.name, day))
    if reports_dir is not None:
        latest = store.read(spec.name, store.latest_date(spec.name))
        write_csv_report(top_rated(latest), join(reports_dir, TOP_RATED_REPORT))


def prune_snapshots(store: SnapshotStore, tables: Sequence[str], latest: int = 7) -> Correction:
    """Keep the ``latest`` complete snapshots of each table and the last one of every month.

    Report: table_name, snapshot_date, n_rows of those that stay. All others, unfinished writes
    included, are deleted, or taken out of the table and returned if another run has written them.
    """
    to_delete = []
    for table in tables:
        store.recover(table)
        dates = store.complete_dates(table)
        kept = {*dates[-latest:], *{(d.year, d.month): d for d in dates}.values()}
        store.release(table, set(dates) - kept)
        for name in store.fs.list_dirs(store.table_dir(table)):
            if name[0] not in "_." and name not in {d.strftime("%Y%m%d") for d in kept}:
                store.retire(table, join(store.table_dir(table), name))
        to_delete += store.discard_leftovers(table)
    return Correction(store.inventory(list(tables)).where("complete").drop("complete"), to_delete)
