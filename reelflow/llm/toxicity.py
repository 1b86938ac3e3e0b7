"""Score documents for toxicity with a factorization machine over hashed terms.

A linear model adds up the weights of single terms. The factorization machine also gives every
term a short vector, and adds the product of the vectors of each pair of terms in a document, so
that an insult next to the mention of a group can count for more than both alone.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelflow.llm.words import in_slices

STEM = 5
# A-Z become a-z; other ASCII characters than letters and digits become spaces.
_CLEAN = {c: chr(c).lower() if chr(c).isalnum() else " " for c in range(128)}


class Model(NamedTuple):
    """``terms`` are sorted hashes; terms that training didn't select have no effect."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct words of a text, and of the first letters of longer ones."""
    words = set((text or "").translate(_CLEAN).split())
    words.update([w[:STEM] + "*" for w in words if len(w) > STEM])
    hashes = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.uint32, len(words))
    hashes.sort()
    return hashes


def _places(known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``terms`` stand in the sorted ``known``, and which of them do."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    here = np.flatnonzero(known[at] == terms)
    return at[here], here


def _margin(model: Model, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of documents and the sums of their terms' vectors; the terms of the i-th are
    ``at[starts[i]:starts[i + 1]]``."""
    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
        return sums[starts[1:]] - sums[starts[:-1]]
    vectors = model.factors[at]
    sums = total(vectors)
    pairs = (sums ** 2).sum(axis=1) - total((vectors ** 2).sum(axis=1))
    return model.bias + total(model.weights[at]) + pairs / 2, sums


def train(term_lists: list[np.ndarray], labels: np.ndarray, max_terms: int = 20_000, rank: int = 4,
          epochs: int = 60, rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> Model:
    """Fit by AdaGrad on the log loss, both classes weighing the same.

    Only terms of at least three documents take part, at most ``max_terms`` of them, by how
    far their share of either class is apart in standard errors. Without documents of both
    classes the model scores every text with the share of label 1 (0 without any label).
    """
    n, ones = len(labels), int(labels.sum())
    if not 0 < ones < n:
        return Model(30.0 if ones else -30.0, np.zeros(0, np.uint32), np.zeros(0), np.zeros((0, rank)))
    known, both = np.unique(np.concatenate(term_lists), return_counts=True)
    known, both = known[both >= 3], both[both >= 3]
    found, counts = np.unique(np.concatenate([x for x, label in zip(term_lists, labels) if label]), return_counts=True)
    toxic = np.zeros(len(known))
    at, here = _places(known, found)
    toxic[at] = counts[here]
    share = both / n
    apart = np.abs(toxic / ones - (both - toxic) / (n - ones)) / np.sqrt(
        np.maximum(share * (1 - share), 1e-9) * (1 / ones + 1 / (n - ones)))
    chosen = np.sort(np.argsort(-apart, kind="stable")[:max_terms])
    chosen = chosen[apart[chosen] > 3]
    lists = [_places(known[chosen], x)[0] for x in term_lists]
    starts = np.concatenate(([0], np.cumsum([len(x) for x in lists])))
    docs, at = np.repeat(np.arange(n), np.diff(starts)), np.concatenate(lists)
    rng = np.random.default_rng(seed)
    model = Model(0.0, known[chosen], np.zeros(len(chosen)), rng.normal(0, 0.01, (len(chosen), rank)))
    importance = np.where(labels == 1, n / (2 * ones), n / (2 * (n - ones)))
    steps = [1e-6, np.full(len(chosen), 1e-6), np.full((len(chosen), rank), 1e-6)]
    for _ in range(epochs):
        margin, sums = _margin(model, starts, at)
        error = importance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
        slope = error[docs]
        bias = error.sum()
        weights = np.bincount(at, slope, len(chosen)) + decay * model.weights / n
        factors = np.stack([np.bincount(at, slope * (sums[docs, k] - model.factors[at, k]), len(chosen))
                            for k in range(rank)], axis=1) + decay * model.factors / n
        for step, gradient in zip(steps[1:], (weights, factors)):
            step += gradient ** 2
        steps[0] += bias ** 2
        model = Model(float(model.bias - rate * bias / np.sqrt(steps[0])), model.terms,
                      model.weights - rate * weights / np.sqrt(steps[1]),
                      model.factors - rate * factors / np.sqrt(steps[2]))
    return model


def scores(model: Model, texts: list[str | None]) -> np.ndarray:
    """Probability of label 1 for each text; NULL and empty texts get that of no known term."""
    found = [_places(model.terms, hashed_terms(text))[0] for text in texts]
    starts = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int64)
    margin, _ = _margin(model, starts, np.concatenate([np.zeros(0, np.int64), *found]))
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(labelled: DataFrame, max_docs: int = 20_000) -> Model:
    """Train on a random sample of at most about ``max_docs`` rows of (text, label).

    The sample is drawn by a hash of the text, so a repeated run gets the same model. Rows
    whose label is NULL are left out.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).where("label is not null")
    n = rows.count()
    draw = F.xxhash64(F.lit("toxicity"), "text")

    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([hashed_terms(x).tobytes() for x in texts.to_pylist()], pa.binary())

    sample = (rows.where(F.pmod(draw, F.lit(1 << 20)) < int(min(1.0, max_docs / max(n, 1)) * (1 << 20)))
              .select(arrow_udf(in_slices(terms), "binary")("text").alias("terms"), "label", draw.alias("draw")).toArrow())
    order = np.lexsort((sample["label"].to_numpy(), sample["draw"].to_numpy()))
    terms_of = sample["terms"].combine_chunks()
    found = [np.frombuffer(terms_of[int(i)].as_buffer(), np.uint32) for i in order]
    return train(found, sample["label"].to_numpy()[order])


def toxicity(text: Column, model: Model, spark) -> Column:
    """Toxicity of a text from 0 to 1. The model is bounded by its number of terms."""
    shared = spark.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(Model(*shared.value), texts.to_pylist()), pa.float64())

    return arrow_udf(in_slices(score), "double")(text)
