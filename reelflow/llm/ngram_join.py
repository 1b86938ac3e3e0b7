"""Documents with mostly the same runs of words, by a join of sets under several token orders.

Two sets of shingles that are alike enough share one of their first shingles under any common order
of all shingles; how many are the first follows from the threshold. So candidates must share one
under each of several orders. The first order puts rare shingles first. Most documents end there:
among their first shingles is none that another document has. Candidates that are left by all orders
are compared on their whole sets.

Many texts can share their first shingles, such as edited copies. They are not paired with each
other. All are compared with the most typical of them, which links those close to it. Any other
pair that is alike enough must also share changes against that text, so these are joined in the
same way: by their first changes, rare ones first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelflow.llm.components import components
from reelflow.llm.storage import joinable, stored
from reelflow.llm.words import SPACED, in_slices, mix, words_of

SHINGLE = 4
THRESHOLD = 85
_ORDERS = mix(np.arange(71, 73, dtype=np.uint64))
_BUCKET_SHINGLES, _AT_ONCE = 1_500_000, 400_000
_PART = "bucket bigint, ids binary, sizes binary, known binary, single binary, common binary"


def _new(values: np.ndarray) -> np.ndarray:
    """Where a sorted array has a value for the first time."""
    return np.concatenate((np.ones(min(len(values), 1), bool), values[1:] != values[:-1]))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashed runs of ``size`` words of some texts at a time, sorted within each text, and
    where each text's begin. A shorter text is one run; one without words has none."""
    places = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    sets, total = [], 0
    for part in words_of(texts, SPACED):
        words = np.concatenate((part.hashes, np.zeros(size, np.uint64)))
        runs = mix(sum(words[i:len(part.hashes) + i] * places[i] for i in range(size)))
        for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()):
            if b - a >= size:
                found = np.sort(runs[a:b - size + 1])
                sets.append(found[_new(found)])
            else:
                short = part.hashes[a:b] * places[:b - a]
                sets.append(mix(short.sum(keepdims=True) + np.uint64(b - a)) if b > a else short)
        total += len(part.hashes)
        if total > _AT_ONCE:
            yield _flat(sets)
            sets, total = [], 0
    if sets:
        yield _flat(sets)


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _set_ids(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128-bit ids of sets as two numbers each; zeros for an empty set."""
    sizes = np.diff(bounds).astype(np.uint64)
    ids = np.zeros((len(sizes), 2), np.uint64)
    for k in range(2):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(runs + _ORDERS[k]))))
        ids[:, k] = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes)
    ids[sizes == 0] = 0
    return ids


def _binary(values: np.ndarray) -> pa.Array:
    """One binary of 16 bytes for each row of ``values``."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def set_features(text: Column, size: int) -> Column:
    """Size and 128-bit id of a text's set of shingles, and the id's first half as a number."""
    def of(texts: pa.Array) -> pa.Array:
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)]
        for runs, bounds in shingle_sets(texts, size):
            sizes.append(np.diff(bounds))
            ids.append(_set_ids(runs, bounds))
        ids = np.concatenate(ids)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes), pa.int64()), _binary(ids), pa.array(
            np.ascontiguousarray(ids[:, 0]).view(np.int64))], names=["n", "set_id", "id"])
    return arrow_udf(in_slices(of), "struct<n: bigint, set_id: binary, id: bigint>")(text)


def _spread(runs: np.ndarray, bounds: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Shingles of some sets by bucket. Those that two of the sets have are known to be shared;
    each is sent once, and the others with the set that they are from."""
    ids = _set_ids(runs, bounds)[:, 0]
    _, first = np.unique(ids, return_index=True)
    owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
    kept = np.isin(owner, first)
    runs, owner = runs[kept], owner[kept]
    bucket = ((runs >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16)
    by_run = np.argsort(runs)
    starts = np.flatnonzero(_new(runs[by_run]))
    times = np.diff(np.append(starts, len(runs)))
    shared, once = np.zeros(len(runs), bool), np.zeros(len(runs), bool)
    shared[by_run] = np.repeat(times > 1, times)
    once[by_run[starts]] = True
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for k in range(buckets):
        own = order[ends[k]:ends[k + 1]]
        if len(own):
            starts = np.flatnonzero(_new(owner[own]))
            known = np.add.reduceat(shared[own].astype(np.int32), starts).astype(np.int32)
            low = runs[own].astype(np.uint32)
            is_shared = shared[own]
            sizes = np.diff(np.append(starts, len(own))).astype(np.int32) - known
            yield (k, ids[owner[own][starts]].tobytes(), sizes.tobytes(), known.tobytes(), low[~is_shared].tobytes(),
                   low[is_shared & once[own]].tobytes())


def _count_shared(parts: pa.Table) -> pa.Table:
    """For each set, how many of its shingles in this bucket another set has."""
    ids, sizes, known, single, common = (np.frombuffer(b"".join(parts[c].to_pylist()), kind) for c, kind in (
        ("ids", np.int64), ("sizes", np.int32), ("known", np.int32), ("single", np.uint32), ("common", np.uint32)))
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(single)
    runs, sets = single[order], ids[owner[order]]
    found = known.astype(np.int64)
    if len(runs):
        starts = np.flatnonzero(_new(runs))
        shared = (np.minimum.reduceat(sets, starts) != np.maximum.reduceat(sets, starts)) | np.isin(runs[starts], common)
        found += np.bincount(owner[order][np.repeat(shared, np.diff(np.append(starts, len(runs))))], minlength=len(ids))
    ids, first = np.unique(ids, return_index=True)
    return pa.table({"id": ids[found[first] > 0], "n_shared": found[first][found[first] > 0]})


def shared_shingles(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    """(id, n_shared): shingles that a set has in common with any other set, for the only column of
    ``texts``. ``id`` is the first half of the set's id. Each bucket has a part of all shingles, and
    a shingle that very many texts have comes there once from each of their batches."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs, bounds in shingle_sets(batch.column(0), size):
                if rows := list(_spread(runs, bounds, buckets)):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["bucket", "ids", "sizes", "known", "single", "common"])
    parts = texts.mapInArrow(of, _PART)
    found = parts.groupBy("bucket").applyInArrow(_count_shared, "id bigint, n_shared bigint")
    return found.groupBy("id").agg(F.sum("n_shared").alias("n_shared"))


def _first(size: Column, threshold: int) -> Column:
    """How many shingles of a set are its first: one more than may be missing from a partner."""
    return (size - F.ceil(size * threshold / 100) + 1).cast("int")


def _whole_sets(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """(set_id, n, runs, first_1, first_2) of each text in ``docs``: all shingles of its set, and the
    first under two other orders."""
    def of(texts: pa.Array) -> pa.Array:
        ids, lists = [np.zeros((0, 2), np.uint64)], [[np.zeros(0, np.uint64)] for _ in range(3)]
        sizes = [[0] for _ in range(3)]
        for runs, bounds in shingle_sets(texts, size):
            ids.append(_set_ids(runs, bounds))
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = runs[a:b]
                count = len(own) * (100 - threshold) // 100 + 1
                for k, some in enumerate((own, *(own[np.argsort(mix(own ^ order))[:count]] for order in _ORDERS))):
                    lists[k].append(some)
                    sizes[k].append(len(some))
        arrays = [pa.ListArray.from_arrays(pa.array(np.cumsum(n).astype(np.int32)), pa.array(np.concatenate(x).view(np.int64)))
                  for n, x in zip(sizes, lists)]
        return pa.StructArray.from_arrays([_binary(np.concatenate(ids)), *arrays], names=["set_id", "runs", "first_1", "first_2"])
    found = arrow_udf(in_slices(of), "struct<set_id: binary, runs: array<bigint>, first_1: array<bigint>, first_2: array<bigint>>")
    return docs.select(found("text").alias("s")).select("s.*").withColumn("n", F.size("runs"))


def _alike(a: str, b: str, threshold: int) -> Column:
    """Whether two sets share first shingles under the other orders, and then enough in all."""
    same = F.size(F.array_intersect(f"{a}.runs", f"{b}.runs"))
    first = F.arrays_overlap(f"{a}.first_1", f"{b}.first_1") & F.arrays_overlap(f"{a}.first_2", f"{b}.first_2")
    return F.when(first, 100 * same >= threshold * (F.col(f"{a}.n") + F.col(f"{b}.n") - same)).otherwise(False)


def _typical(sets: DataFrame, threshold: int) -> DataFrame:
    """(node, typical) for sets that share one of their rarest shingles: the set among them whose
    shingles are the most common."""
    runs = sets.select("node", "n", F.explode("runs").alias("run"))
    counts = runs.groupBy("run").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    own = runs.join(counts, "run").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("n_sets", "run"))).alias("runs"), F.sum("n_sets").alias("total"))
    # Shingles that no other set has come first, and lead to no candidate.
    left = _first(F.col("n"), threshold) - (F.col("n") - F.size("runs"))
    first = stored(own.where(left > 0).select("node", ((F.col("total") + F.col("n") - F.size("runs")) / F.col("n")).alias("common"),
                                              F.explode(F.slice("runs", F.lit(1), left)).alias("r")).select("node", "common", "r.run"), "first-shingles")
    hubs = first.groupBy("run").agg(F.max(F.struct("common", "node")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    return first.join(hubs.select("run", F.col("hub.node").alias("typical")), "run").where("node <> typical").select(
        "node", "typical").distinct()


def _by_changes(near: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) of sets compared with the same typical one, at least one of them not linked with
    it, that can be alike by the changes they share.

    Two sets differ in the changes that only one of them has. Within the threshold these are at most
    (100 - threshold) / (100 + threshold) of both sizes, so the rest of their changes are the same.
    """
    changes = near.select("typical", "node", "n", "linked", F.size("changes").alias("size"), F.explode("changes").alias("change"))
    counts = changes.groupBy("typical", "change").agg(F.count("*").alias("n_sets"), F.min("linked").alias("linked")).where("n_sets > 1 and not linked")
    shared = changes.join(counts.drop("linked"), ["typical", "change"]).groupBy("typical", "node", "n", "linked", "size").agg(
        F.sort_array(F.collect_list(F.struct("n_sets", "change"))).alias("changes"))
    placed = stored(shared.select("typical", "node", "n", "linked", "size", F.posexplode("changes").alias("at", "c"),
                                  (F.col("size") - F.size("changes")).alias("own")).select(
        "typical", "node", "n", "linked", "size", "c.change", (F.col("size") - F.col("own") - F.col("at")).alias("rest")), "changes")
    a, b = placed.alias("a"), placed.alias("b")
    apart = F.floor((F.col("a.n") + F.col("b.n")) * (100 - threshold) / (100 + threshold))
    enough = 2 * F.least("a.rest", "b.rest") >= F.col("a.size") + F.col("b.size") - apart
    return a.where("not linked").join(b, ["typical", "change"]).where(
        (F.col("b.linked") | (F.col("a.node") < F.col("b.node"))) & enough).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def set_links(sets: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Links (a, b) that connect all ``sets`` (node, n, runs, first_1, first_2) that are alike, a stored
    table: each linked pair is there, or is joined by others that are."""
    def paired(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("node").alias(x), F.struct("n", "runs", "first_1", "first_2").alias(f"set_{x}")) for x in "ab")
        return pairs.join(left, "a").join(right, "b")
    hubs = paired(stored(_typical(sets, threshold), "typical").toDF("a", "b"))
    near = stored(hubs.select(
        F.col("b").alias("typical"), F.col("a").alias("node"), "set_a.n", _alike("set_a", "set_b", threshold).alias("linked"),
        F.concat(F.array_except("set_a.runs", "set_b.runs"), F.array_except("set_b.runs", "set_a.runs")).alias("changes")), "near")
    more = paired(stored(_by_changes(near, threshold), "pairs")).where(_alike("set_a", "set_b", threshold)).select("a", "b")
    return stored(near.where("linked").select(F.col("node").alias("a"), F.col("typical").alias("b")).union(more), "links")


def ngram_groups(docs: DataFrame, size: int = SHINGLE, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked if 100 * common shingles >= ``threshold`` * all shingles of both.
    ``component_id`` is the smallest doc_id reachable by links. Documents without words, or with a
    NULL text, have no shingles and are linked with nothing. A doc_id of NULL counts as larger than
    any other.
    """
    found = stored(docs.select("doc_id", set_features(F.col("text"), size).alias("f")).select("doc_id", "f.*"), "sets")
    total = found.agg(F.sum("n")).first()[0] or 0
    shared = shared_shingles(docs.select("text"), size, max(48, -(-total // _BUCKET_SHINGLES)))
    classes = stored(found.where("n > 0").groupBy("set_id", "id").agg(F.first("n").alias("n"), F.min("doc_id").alias("first")), "classes")
    chosen = classes.join(shared, "id").where(100 * F.col("n_shared") >= threshold * F.col("n"))
    chosen = joinable(stored(chosen.select(F.col("first").alias("chosen_id")), "chosen"))
    texts = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi").select("text")
    sets = _whole_sets(texts, size, threshold).where("n > 0").dropDuplicates(["set_id"])
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "whole-sets")
    known = components(set_links(sets, threshold)).join(sets.select(F.col("node").alias("id"), "set_id"), "id").select("set_id", "component")
    known = stored(known.join(classes.select("set_id", "first"), "set_id"), "linked-sets")
    firsts = known.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = classes.join(known.join(firsts, "component").select("set_id", "component_id"), "set_id", "left").select(
        "set_id", F.coalesce("component_id", "first").alias("component_id"))
    worded = found.where("n > 0").join(joinable(stored(labels, "labels")), "set_id")
    return worded.select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(found.where("n = 0").select("doc_id", "n", "doc_id"))
