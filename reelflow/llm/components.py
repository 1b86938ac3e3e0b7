"""Connected components of an undirected graph as repeated joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself: the larger
    neighbours, or else the smaller ones and the node."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    if larger:
        moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (both.where("b < a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest.select("a", "least")))
    return moved.where("a <> b").distinct()


def _contracted(edges: np.ndarray) -> pa.RecordBatch:
    """Edges from each node to the smallest one that ``edges``, two rows of numbers, connect it with."""
    nodes, at = np.unique(edges, return_inverse=True)
    a, b = at.reshape(2, -1)
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        both = np.minimum(least[a], least[b])
        np.minimum.at(least, before[a], both)
        np.minimum.at(least, before[b], both)
        least = least[least]
    moved = least != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[least[moved]])], ["a", "b"])


def _open(edges: DataFrame) -> bool:
    """Whether any node is linked to two smaller ones, or to a smaller and a larger one."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    sums = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not sums.where("up > 0 and up + down > 1").isEmpty()


def components(edges: DataFrame, at_once: int = 1_000_000) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b), a stored table of two numbers.

    ``component`` is the smallest id that can be reached. Tasks first contract the edges that they
    read, about ``at_once`` each. As long as components lie in several of these parts, rounds of
    large-star and small-star steps bring them together, so no task needs all edges of a component,
    and a node with many neighbours is reduced before it is shuffled.
    """
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for batch in batches:
            some.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            size += len(batch)
            if size >= 2 * at_once:
                yield _contracted(np.concatenate(some, axis=1))
                some, size = [], 0
        if size:
            yield _contracted(np.concatenate(some, axis=1))

    while True:
        parts = edges.count() // at_once + 1
        edges = stored(edges.where("a <> b").coalesce(parts).mapInArrow(contract, "a long, b long"), "components")
        if not _open(edges):
            break
        edges = stored(_star(_star(edges, True), False), "stars")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
