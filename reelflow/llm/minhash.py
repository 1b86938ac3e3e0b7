"""Groups of near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

Documents with equal shingle sets form one class, and only classes are compared. Bands of four
whole minima of the hashed shingles, 128 in all, give candidates. These get a signature of 1024
minima, of each of which the two lowest bits are kept. The similarity of two candidates is estimated
from the bits that differ, corrected for those that agree by chance. Estimates far below the
threshold are dropped, all others are checked on the whole sets.

Candidates of one band value may be very many. They are not paired with each other: all are
first compared with one of them, then with the one most like that, then with the one that is like
most others, which in a group of edited copies is their common origin. Only what is apart after that
is compared with all the rest.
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

SHINGLE = 5
THRESHOLD = 75
_BANDED, _ROWS, _SIGNED, _BITS = 128, 4, 1024, 2
# Texts that a task works on at a time.
_BATCH = 1000
# Four standard errors of the estimate.
_MARGIN = 0.065
_FACTORS = mix(np.arange(1, _SIGNED + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(10001, _SIGNED + 10001, dtype=np.uint64)).astype(np.uint32)
_PLACES = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
_FEATURES = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.int64()), ("bands", pa.list_(pa.int64()))])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of all runs of five words of each text; of the whole text if it has
    fewer words, and none if it has no words."""
    sets = []
    for part in words_of(texts, SPACED):
        words = np.concatenate((part.hashes, np.zeros(SHINGLE, np.uint64)))
        runs = mix(sum(words[i:len(part.hashes) + i] * _PLACES[i] for i in range(SHINGLE)))
        for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()):
            if b - a >= SHINGLE:
                sets.append(np.unique(runs[a:b - SHINGLE + 1]))
            else:
                short = part.hashes[a:b] * _PLACES[:b - a]
                sets.append(mix(short.sum(keepdims=True) + np.uint64(b - a)) if b > a else short)
    return sets


def _minima(sets: list[np.ndarray], count: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The first ``count`` minima of sets with members, some sets at a time, spread to 64 bits."""
    for i in range(0, len(sets), 500):
        some = sets[i:i + 500]
        starts = np.concatenate(([0], np.cumsum([len(s) for s in some])[:-1]))
        short = (np.concatenate(some) >> np.uint64(16)).astype(np.uint32)
        yield slice(i, i + len(some)), mix(np.stack([np.minimum.reduceat(short * a + b, starts) for a, b in zip(
            _FACTORS[:count], _OFFSETS[:count])], axis=1).astype(np.uint64))


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def features(text: Column) -> Column:
    """Size and id of a text's shingle set, and its band values."""
    def of(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts)
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        ids = np.array([mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] for s in sets], np.uint64).view(np.int64)
        bands = np.zeros((len(sets), _BANDED // _ROWS), np.int64)
        for some, minima in _minima([sets[i] for i in full], _BANDED):
            rows = minima.reshape(len(minima), -1, _ROWS) * (mix(np.arange(1, _ROWS + 1, dtype=np.uint64)) | np.uint64(1))
            bands[full[some]] = mix(rows.sum(axis=2) + np.arange(_BANDED // _ROWS, dtype=np.uint64)).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(ids), _lists(bands)], fields=list(_FEATURES))
    return arrow_udf(in_slices(of), "struct<n_shingles: bigint, set_id: bigint, bands: array<bigint>>")(text)


def signature(text: Column) -> Column:
    """The lowest bits of all minima of a text with words: first one bit of each, then the next."""
    def of(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), _BITS * _SIGNED // 64), np.int64)
        for some, minima in _minima(shingle_sets(texts), _SIGNED):
            bits[some] = np.concatenate([np.packbits((minima >> np.uint64(k)).astype(np.uint8) & 1, axis=1).view(np.int64)
                                         for k in range(_BITS)], axis=1)
        return _lists(bits)
    return arrow_udf(in_slices(of), "array<bigint>")(text)


def estimate(a: Column, b: Column) -> Column:
    """Similarity from two signatures: bits of the minima agree by chance once in 2 ** bits."""
    words = _SIGNED // 64
    differ = sum(F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + words].bitwiseXOR(b[i + words])))
                 for i in range(words))
    chance = 0.5 ** _BITS
    return (1 - differ / _SIGNED - chance) / (1 - chance)


def _similar(threshold: int):
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(shingle_sets(left), shingle_sets(right)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(bool(both) and 100 * both >= threshold * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())
    return arrow_udf(in_slices(check), "boolean")


def _links(pairs: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that reach the threshold on the whole texts."""
    left, right = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return stored(pairs.join(left, "a").join(right, "b").where(_similar(threshold)("text_a", "text_b"))
                  .select("a", "b"), "links", _BATCH)


def _class_components(docs: DataFrame, found: DataFrame, threshold: int) -> DataFrame:
    """(id, component) of all classes that are linked with others."""
    classes = stored(found.where("n_shingles > 0").select("set_id", "bands", "doc_id", "text_key")
                     .dropDuplicates(["set_id"]), "classes")
    bands = classes.select(F.col("set_id").alias("id"), "bands", F.posexplode("bands").alias("k", "band")).select(
        "band", "id", F.slice("bands", 1, F.col("k")).alias("earlier"))
    shared = stored(bands.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "bands")
    members = stored(bands.join(joinable(shared), "band"), "members")
    wanted = stored(members.select("id").distinct().join(
        classes.select(F.col("set_id").alias("id"), "doc_id", "text_key"), "id"), "candidates")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).alias("d")
    chosen = joinable(wanted).alias("w")
    texts = stored(texts.join(chosen, F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (
        F.col("d.text_key") == F.col("w.text_key"))).select("id", "text").dropDuplicates(["id"]), "texts")

    bits = stored(texts.select("id", signature(F.col("text")).alias("bits")), "signatures", _BATCH)
    least = threshold / 100 - _MARGIN
    first = _compared(members.select(F.col("id").alias("a"), F.col("centre").alias("b")), bits)
    hubs = (members.select("band", F.col("id").alias("a"), F.col("centre").alias("b")).join(first, ["a", "b"])
            .groupBy("band").agg(F.max(F.struct("like", "a")).alias("best")).select("band", F.col("best.a").alias("b")))
    second = _compared(members.select("band", F.col("id").alias("a")).join(hubs, "band").select("a", "b"), bits)
    tried = first.union(second)
    likes = tried.where(F.col("like") >= threshold / 100).groupBy(F.col("b").alias("id")).agg(F.count("*").alias("n"))
    hubs = (members.select("band", "id").join(likes, "id").groupBy("band").agg(F.max(F.struct("n", "id")).alias("best"))
            .select("band", F.col("best.id").alias("b")))
    third = _compared(members.select("band", F.col("id").alias("a")).join(hubs, "band").select("a", "b"), bits)
    # Two links a document: the first tie it to the nearest of many hubs, the others tie these together.
    chosen = _most_like(tried, least).union(_most_like(third, least)).distinct()
    links = _links(chosen, texts, threshold)
    known = components(links)
    more = _links(stored(_apart(members, bits, known, least), "apart"), texts, threshold)
    if more.isEmpty():
        return known
    return components(known.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def _compared(pairs: DataFrame, bits: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (a, b) of different ids with their estimate as ``like``."""
    left, right = (bits.select(F.col("id").alias(x), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    return stored(pairs.where("a <> b").distinct().join(left, "a").join(right, "b").select(
        "a", "b", estimate(F.col("bits_a"), F.col("bits_b")).alias("like")), "estimates")


def _most_like(pairs: DataFrame, least: float) -> DataFrame:
    """For each ``a`` the ``b`` with the highest estimate."""
    best = pairs.where(F.col("like") >= least).groupBy("a").agg(F.max(F.struct("like", "b")).alias("best"))
    return best.select("a", "best.b")


def _apart(members: DataFrame, bits: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """All candidates in different components whose estimate is at least ``least``.

    In each band value, members outside its largest component are compared with all others. A pair
    that shares several band values is taken at the first of them only.
    """
    placed = stored(members.select("band", "id", "earlier").join(known, "id", "left").select(
        "band", "id", "earlier", F.coalesce("component", "id").alias("component")), "placed")
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = stored(sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
                  .where("parts > 1").select("band", F.col("main.component").alias("main")), "open-bands")
    open_bands = stored(placed.join(joinable(main), "band").join(bits, "id"), "open-members")
    left, right = (open_bands.select("band", F.col("id").alias(x), F.col("component").alias(f"part_{x}"),
                                     F.col("bits").alias(f"bits_{x}"), F.col("earlier").alias(f"earlier_{x}"),
                                     F.col("main").alias(f"main_{x}")) for x in "ab")
    return left.where("part_a <> main_a").join(right, "band").where(
        (F.col("part_a") != F.col("part_b")) & ((F.col("a") < F.col("b")) | (F.col("part_b") == F.col("main_b")))
        & (estimate(F.col("bits_a"), F.col("bits_b")) >= least)
        & ~F.arrays_overlap("earlier_a", "earlier_b")).select("a", "b")


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, text_key, n_shingles, component, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked if 100 * common shingles >= ``threshold`` * all shingles of both.
    ``component`` tells the groups apart, and ``component_id`` is the smallest doc_id reachable by
    links. Documents without words have no
    shingles and are linked with nothing. A doc_id of NULL counts as larger than any other.
    ``text_key`` is ``xxhash64(text)``.
    """
    found = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), features(F.col("text")).alias("f"))
                   .select("doc_id", "text_key", "f.*"), "features", _BATCH)
    known = _class_components(docs, found, threshold)
    classes = found.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    placed = classes.join(known, classes["set_id"] == known["id"], "left").select(
        "set_id", "first", F.coalesce("component", "set_id").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    result = stored(placed.join(firsts, "component").select("set_id", "component", "component_id"), "result")
    worded = found.where("n_shingles > 0").join(joinable(result), "set_id")
    columns = ("doc_id", "text_key", "n_shingles", "component", "component_id")
    return worded.select(*columns).union(
        found.where("n_shingles = 0").select(
            "doc_id", "text_key", "n_shingles", F.lit(None).cast("long"), "doc_id"))


def drop_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest doc_id.

    Of several texts with that doc_id, and of equal rows, one stays. Documents without words all
    stay. Other columns may have any names.
    """
    found = stored(near_duplicates(docs, threshold).where("n_shingles > 0"), "groups")
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("component").agg(F.min("text_key").alias("text_key")))
    rows = (found.groupBy("component", "component_id", "doc_id", "text_key").agg(F.count("*").alias("n")).alias("r")
            .join(kept.alias("k"), F.col("r.component") == F.col("k.component"))
            .select("r.doc_id", "r.text_key", "n", (F.col("r.doc_id").eqNullSafe(F.col("r.component_id")) & (
                F.col("r.text_key") == F.col("k.text_key"))).alias("stays")))
    changed = joinable(stored(rows.where("not stays or n > 1"), "dropped")).alias("c")
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"),
                         F.xxhash64("text").alias("text_key")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_key") == F.col("c.text_key"))
    repeated = packed.join(changed.where("stays"), same).select("row", "d.doc_id", "d.text_key")
    return (packed.join(changed, same, "left_anti").select("row")
            .union(repeated.dropDuplicates(["doc_id", "text_key"]).select("row")).select("row.*"))
