"""Merge by key: the change sets of a batch against a stored table and the upsert.

Semantics of ``upsert(target, batch, keys)``::

    DISTINCT((target rows whose key matches no batch key) UNION ALL batch)

The batch always wins, even when its rows are older; a whole row is replaced, NULLs
included; two different batch rows with one key both stay; identical rows collapse;
a NULL key part matches nothing, so such rows stay on both sides; no key is deleted.

Plan shape: one left-anti join (the batch keys are small next to the target, and
adaptive execution turns the join into a broadcast when the runtime size allows),
then one union and one distinct. When the stored table is already distinct, only the
batch side (plus the few NULL-key target rows) needs deduplication, so the daily
merge shuffles the delta instead of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DAY = "_day"
UNTIL = "_until"


def key_list(keys: str | Sequence[str]) -> list[str]:
    """A key given as one column name or several, as a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def all_keys_present(keys: list[str]):
    """True when no part of the key is NULL (a NULL part matches nothing)."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def batch_keys(batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Distinct non-null keys of a batch: the small build side of the merge joins."""
    ks = key_list(keys)
    return batch.select(*ks).where(all_keys_present(ks)).distinct()


def _table_keys(target: DataFrame, keys: list[str]) -> DataFrame:
    # The stored table is large and its keys nearly unique: project, do not aggregate.
    return target.select(*keys).where(all_keys_present(keys))


def matched_rows(target: DataFrame, batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Batch rows whose key occurs in the target, once per batch row (updates)."""
    ks = key_list(keys)
    return batch.join(_table_keys(target, ks), ks, "left_semi").select(*batch.columns)


def new_rows(target: DataFrame, batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Batch rows whose key does not occur in the target (inserts); NULL keys included."""
    ks = key_list(keys)
    return batch.join(_table_keys(target, ks), ks, "left_anti").select(*batch.columns)


def retained_rows(target: DataFrame, batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Target rows whose key the batch does not name; NULL-key rows are retained."""
    ks = key_list(keys)
    return target.join(batch_keys(batch, ks), ks, "left_anti").select(*target.columns)


def union_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset union aligned by column name (``UNION ALL``)."""
    return a.unionByName(b)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; NULL equals NULL. Not a key dedup."""
    return df.distinct()


def upsert(target: DataFrame, batch: DataFrame, keys: str | Sequence[str],
           target_distinct: bool = False) -> DataFrame:
    """Replace or insert ``batch`` rows into ``target`` by ``keys``.

    ``target_distinct`` says the stored table holds no repeated row (true for every
    table this library wrote with ``upsert``). The result is the same either way; the
    flag only lets the plan skip deduplicating the retained target rows.
    """
    ks = key_list(keys)
    batch = batch.select(*target.columns)
    retained = retained_rows(target, batch, ks)
    if not target_distinct:
        return distinct_rows(union_rows(retained, batch))
    # Retained rows with a full key are distinct and cannot equal a batch row (their
    # key is not in the batch). Only NULL-key rows can repeat a batch row.
    full_key = all_keys_present(ks)
    kept = retained.where(full_key)
    null_key = retained.where(~full_key)
    return union_rows(kept, distinct_rows(union_rows(null_key, batch)))


def newest_rows(deliveries: DataFrame, keys: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The stored table after upserting all ``deliveries`` (rows with their ``_day``) in date
    order: each key's distinct rows of its newest day, and all rows with a NULL key part.

    ``columns`` are those of the result, the key among them; all by default. Rows are dealt out by
    their key once, for the choice of the day as well as for the repeats.
    """
    ks, columns = key_list(keys), list(columns or deliveries.columns)
    newest = F.max(DAY).over(Window.partitionBy(*ks))
    current = deliveries.where(all_keys_present(ks)).withColumn("_newest", newest).where(F.col(DAY) == F.col("_newest"))
    loose = deliveries.where(~all_keys_present(ks))
    return current.select(*columns).distinct().unionByName(loose.select(*columns).distinct())


def valid_rows(deliveries: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The stored table as it is after each day, for ``deliveries`` as in ``newest_rows``: its
    distinct rows, each with the first ``_day`` it is there and the day ``_until`` it is replaced, or NULL."""
    ks, columns = key_list(keys), [c for c in deliveries.columns if c != DAY]
    later = Window.partitionBy(*ks).orderBy(F.unix_date(DAY).desc()).rangeBetween(Window.unboundedPreceding, -1)
    keyed = deliveries.where(all_keys_present(ks)).withColumn(UNTIL, F.min(DAY).over(later)).distinct()
    loose = deliveries.where(~all_keys_present(ks)).groupBy(*columns).agg(F.min(DAY).alias(DAY))
    return keyed.unionByName(loose, allowMissingColumns=True)
