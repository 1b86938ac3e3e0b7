"""Exact search for the vectors with the highest inner products.

Vectors have whole-number components, most of which may be zero. A block of candidates is kept as
postings: per component (term), which vectors have it and with what weight. Queries are handled
term at a time: the weight of each query times each posting is added to a dense array of scores,
one row per query. The best of each block are then selected and merged over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.storage import stored

_QUERIES, _CANDIDATES = 256, 8192
_FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, terms) with every component x as floor(``scale`` * x).

    Vectors that are NULL, or have a component that is NULL, NaN or infinite, are left out.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(parts, lambda x: F.floor(x * scale).cast("long")).alias("terms"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    ends = np.concatenate(([0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))))
    out = np.zeros((len(vectors), int(np.diff(ends).max(initial=0))), np.int64)
    rows = np.repeat(np.arange(len(vectors)), np.diff(ends))
    out[rows, np.arange(ends[-1]) - ends[rows]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates for all queries, one term after the other."""
    # Small weights fit shorter numbers, which are added faster.
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.int32 if largest < 2 ** 31 else np.int64
    scores = np.zeros((len(queries), len(candidates)), kind)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        asked, having = np.flatnonzero(queries[:, term]), np.flatnonzero(candidates[:, term])
        weights = candidates[having, term].astype(kind)
        for q in asked.tolist():
            if 2 * len(having) > len(candidates):
                scores[q] += kind(queries[q, term]) * candidates[:, term].astype(kind)
            else:
                scores[q, having] += kind(queries[q, term]) * weights
    return scores


def best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each query's ``k`` highest scores, ties to the smaller id, without the
    query's own vector. ``ids`` are in ascending order."""
    rows, columns = [], []
    for i, own in enumerate(query_ids.tolist()):
        line = scores[i]
        n = min(k + 1, len(line))
        least = np.partition(line, len(line) - n)[len(line) - n]
        found = np.flatnonzero(line >= least)
        found = found[ids[found] != own]
        found = found[np.argsort(-line[found].astype(np.int64), kind="stable")[:k]]
        rows.append(np.full(len(found), i))
        columns.append(found)
    return np.concatenate(rows), np.concatenate(columns)


def search(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` candidates with the highest inner product.

    Both tables have (vec_id, terms). Ties go to the smaller vec_id; a query's own vec_id is no
    candidate, and rows with a vec_id of NULL take no part. Queries go to the tasks in blocks of
    limited size, and every block meets every candidate.
    """
    queries = stored(queries.where("vec_id is not null").select("vec_id", "terms"), "queries")
    candidates = candidates.where("vec_id is not null").select("vec_id", "terms")
    n = queries.count()
    per_pass = _QUERIES * 64
    found = []
    for i in range(max(1, -(-n // per_pass))):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n // per_pass)))) == i).toArrow()
        shared = queries.sparkSession.sparkContext.broadcast(
            (rows["vec_id"].to_numpy(), _matrix(rows["terms"].combine_chunks()) if len(rows) else np.zeros((0, 0), np.int64)))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, asked = shared.value
            for batch in batches:
                for start in range(0, len(batch), _CANDIDATES):
                    part = batch.slice(start, _CANDIDATES)
                    order = np.argsort(part["vec_id"].to_numpy(), kind="stable")
                    ids, vectors = part["vec_id"].to_numpy()[order], _matrix(part["terms"])[order]
                    for q in range(0, len(query_ids), _QUERIES):
                        scores = accumulate(asked[q:q + _QUERIES], vectors)
                        rows, columns = best(query_ids[q:q + _QUERIES], ids, scores, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(query_ids[q + rows]), pa.array(ids[columns]),
                             pa.array(scores[rows, columns].astype(np.int64))], ["query_id", "vec_id", "score"])

        found.append(candidates.mapInArrow(find, _FOUND))
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
