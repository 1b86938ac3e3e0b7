"""Find benchmark passages in training documents with suffix arrays, and drop what holds them.

Every task builds suffix arrays over the words of its documents, shard by shard, and looks up
each benchmark suffix by binary search. The benchmark is the bounded side: it goes to the tasks
in blocks of limited size, and each block adds its matches to those of the blocks before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelflow.llm.words import ALNUM, in_slices, words_of

WINDOW = 10
_SHARD_BYTES = 2 << 20
_MATCH = ("struct<n_words: bigint, n_hit: bigint, runs: array<bigint>, items: array<string>,"
          " longest: bigint, longest_at: bigint>")
_NO_MATCH = {"n_words": 0, "n_hit": 0, "runs": [], "items": [], "longest": 0, "longest_at": None}


class Windows(NamedTuple):
    """Distinct benchmark windows of one length: their words, the items that hold each, and one
    place (counted over all items) where each occurs."""

    words: np.ndarray
    items: list[list[str]]
    places: np.ndarray


def benchmark_windows(item_ids: list[str], texts: list[str | None], window: int) -> list[Windows]:
    """All runs of ``window`` words of each item, and whole items that have fewer words."""
    found: dict[int, dict[bytes, tuple[int, set[str]]]] = {}
    words_by: dict[int, list[np.ndarray]] = {}
    place = 0
    for part in words_of(pa.array(texts, pa.string()), ALNUM):
        for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
            words, item = part.hashes[a:b], str(item_ids[part.first + i])
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                run = words[start:start + length]
                known = found.setdefault(length, {})
                if run.tobytes() not in known:
                    known[run.tobytes()] = (place + start, set())
                    words_by.setdefault(length, []).append(run)
                known[run.tobytes()][1].add(item)
            place += len(words) + 1
    return [Windows(np.array(words_by[n]), [sorted(x[1]) for x in known.values()],
                    np.array([x[0] for x in known.values()])) for n, known in found.items()]


def suffix_array(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the ``depth`` words that follow, by prefix doubling."""
    size, order = 1, ranks
    while size < depth:
        step = min(size, depth - size)
        after = np.zeros_like(order)
        after[:-step] = order[step:]
        pairs = order * (int(order.max(initial=0)) + 1) + after
        by = np.argsort(pairs)
        ranked = np.cumsum(np.concatenate(([True], np.diff(pairs[by]) != 0))) if len(by) else by
        order = np.empty_like(order)
        order[by] = ranked
        size += step
    return np.argsort(order)


def _search(suffixes: np.ndarray, ranks: np.ndarray, queries: np.ndarray, after: bool) -> np.ndarray:
    """For each query, how many suffixes come before it or, with ``after``, don't come after it."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(suffixes))
    steps = np.arange(queries.shape[1])
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(suffixes) - 1)
        differs = ranks[np.minimum(suffixes[middle][:, None] + steps, len(ranks) - 1)] - queries
        first = differs[np.arange(len(queries)), (differs != 0).argmax(axis=1)]
        right = ((first <= 0) if after else (first < 0)) & (low < high)
        low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(middle, high))
    return low


def _occurrences(hashes: np.ndarray, bounds: np.ndarray, windows: list[Windows], depth: int):
    """Yield, for each window length, the positions at which windows occur and which ones."""
    known, ranks = np.unique(hashes, return_inverse=True)
    # A rank of 0 between documents, so that no match runs over an end.
    text = np.insert(ranks.astype(np.int64) + 1, bounds[1:], 0)
    text = np.concatenate((text, np.zeros(depth, np.int64)))
    suffixes = None
    for group in windows:
        at = np.minimum(np.searchsorted(known, group.words), len(known) - 1)
        here = np.flatnonzero((known[at] == group.words).all(axis=1))
        if not len(here):
            continue
        if suffixes is None:
            suffixes = suffix_array(text, depth)
        queries = at[here] + 1
        low, high = _search(suffixes, text, queries, False), _search(suffixes, text, queries, True)
        counts = high - low
        if not counts.any():
            continue
        which = np.repeat(here, counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = suffixes[np.repeat(low, counts) + within]
        yield group, places - np.searchsorted(bounds[1:] + np.arange(len(bounds) - 1), places), which


def match_shard(hashes: np.ndarray, bounds: np.ndarray, windows: list[Windows], window: int,
                before: list[dict | None]) -> list[dict]:
    """Matches of each document of a shard; ``before`` are its matches with earlier blocks."""
    change = np.zeros(len(hashes) + 1, np.int64)
    items: dict[int, set[str]] = {}
    longest: dict[int, tuple[int, int]] = {}
    for i, old in enumerate(before):
        if old and old["runs"]:
            np.add.at(change, bounds[i] + np.array(old["runs"][::2]), 1)
            np.add.at(change, bounds[i] + np.array(old["runs"][1::2]), -1)
            items[i], longest[i] = set(old["items"]), (old["longest"], -old["longest_at"])
    for group, at, which in _occurrences(hashes, bounds, windows, window) if len(hashes) else ():
        length = group.words.shape[1]
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        docs = np.searchsorted(bounds, at, "right") - 1
        for doc, one in np.unique(np.stack((docs, which)), axis=1).T.tolist():
            items.setdefault(doc, set()).update(group.items[one])
        # A verbatim match goes on while document and benchmark advance together.
        by = np.argsort(at)
        at, docs, places = at[by], docs[by], group.places[which[by]]
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(places) != 1) | (np.diff(docs) != 0)) + 1
        starts, ends = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(at)]))
        for doc, n, start in zip(docs[starts].tolist(), (ends - starts + length - 1).tolist(), at[starts].tolist()):
            longest[doc] = max(longest.get(doc, (0, 0)), (n, int(bounds[doc]) - start))
    hit = np.cumsum(change[:-1]) > 0
    out = []
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if i not in items:
            out.append({**_NO_MATCH, "n_words": b - a})
            continue
        own = np.diff(np.concatenate(([False], hit[a:b], [False])).astype(np.int8))
        runs = np.stack((np.flatnonzero(own == 1), np.flatnonzero(own == -1)), axis=1).ravel()
        out.append({"n_words": b - a, "n_hit": int(hit[a:b].sum()), "runs": runs.tolist(),
                    "items": sorted(items[i]), "longest": longest[i][0], "longest_at": -longest[i][1]})
    return out


def benchmark_matches(text: Column, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = 32 << 20) -> Column:
    """What documents with the given ``text`` share word for word with ``benchmark`` (item_id, text).

    A struct per document: ``n_words``; ``n_hit``, the words inside any run of ``window``
    benchmark words (or inside a whole item that is shorter); ``runs``, where those words lie, as
    starts and ends in turn; ``items``, the ids found; ``longest`` and ``longest_at``, length and
    start of the longest verbatim match. NULL and empty texts have no words and no match; an
    item without words matches nothing; an item_id of NULL is reported as "None".
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where(F.octet_length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    spark, matches = benchmark.sparkSession, None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast(
            [tuple(x) for x in benchmark_windows([r.id for r in rows], [r.text for r in rows], window)])

        def match(texts: pa.Array, before: pa.Array | None = None, shared=shared) -> pa.Array:
            out, windows = [], [Windows(*x) for x in shared.value]
            for part in words_of(texts, ALNUM, _SHARD_BYTES):
                n = len(part.bounds) - 1
                old = before[part.first:part.first + n].to_pylist() if before is not None else [None] * n
                out += match_shard(part.hashes, part.bounds, windows, window, old)
            return pa.array(out, pa.struct([
                ("n_words", pa.int64()), ("n_hit", pa.int64()), ("runs", pa.list_(pa.int64())),
                ("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_at", pa.int64())]))

        if matches is None:
            def match_first(texts: pa.Array) -> pa.Array:
                return match(texts)
            matches = arrow_udf(in_slices(match_first), _MATCH)(text)
        else:
            def match_next(texts: pa.Array, before: pa.Array) -> pa.Array:
                return match(texts, before)
            matches = arrow_udf(in_slices(match_next), _MATCH)(text, matches)
    return matches


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose ``text`` shares no run of ``window`` words with ``benchmark``."""
    return docs.where(benchmark_matches(F.col("text"), benchmark, window)["n_hit"] == 0)
