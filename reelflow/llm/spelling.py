"""Spelling variants: words one edit apart, found by PartEnum signatures of their letters.

A word's letters with their counts are a binary vector. One inserted, deleted or replaced letter
changes it in at most two places, so of five parts of the alphabet at least three agree. Each
word gets a signature for every choice of three parts, and words that share one are compared.
An edit can't be near both ends of a word, so a signature also has the two letters at one end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelflow.llm.storage import stored
from reelflow.llm.words import mix

LETTERS = "A-Za-zÀ-ÿ"
_PARTS, _EDITS = 5, 2
_HELD = 100_000


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all runs of letters in the only column of ``texts``, with A-Z as a-z."""
    run = re.compile(f"[{LETTERS}]+")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def rows() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return found
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                for text in batch.column(0).slice(start, 100).to_pylist():
                    counts.update(run.findall((text or "").encode().lower().decode()))
                if len(counts) > _HELD:
                    yield rows()
        yield rows()
    return texts.mapInArrow(of, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: Column) -> Column:
    """Values of which words of four letters or more, one edit apart, share at least one."""
    def of(words: pa.Array) -> pa.Array:
        known = words.to_pylist()
        if not known:
            return pa.array([], pa.list_(pa.int64()))
        letters = np.frombuffer("".join(known).encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.cumsum([len(w) for w in known])
        starts = np.concatenate(([0], ends[:-1]))
        values = mix(letters + np.uint64(1))
        part = values % np.uint64(_PARTS)
        sums = [np.add.reduceat(np.where(part == k, values, np.uint64(0)), starts) for k in range(_PARTS)]
        sides = [mix(letters[at] << np.uint64(32) | letters[at + 1] << np.uint64(1) | np.uint64(side))
                 for side, at in enumerate((starts, ends - 2))]
        found = [mix(mix(sum(sums[k] for k in kept) + np.uint64(i)) + side) for side in sides
                 for i, kept in enumerate(combinations(range(_PARTS), _PARTS - _EDITS))]
        rows = np.stack(found, axis=1).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(known) + 1, dtype=np.int32) * len(found)), pa.array(rows.ravel()))
    return arrow_udf(of, "array<bigint>")(word)


def _near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart once. Spark takes the signed words for as small as the file of
    the words, so the join is told to sort them instead of sending them all to the driver."""
    signed = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    others = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = signed.join(others.hint("merge"), "signature").where(
        (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select("word", "n", "near", "near_n").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of ``words`` (word, n) that are one edit apart, both ways.

    ``words`` has distinct words of at least four letters.
    """
    pairs = stored(_near_pairs(words), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): each step follows twice as many forms at once."""
    found = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "roots")
    while not found.where("open").isEmpty():
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "roots")
    return found.drop("open")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Groups ``words`` (word, n) by spelling; one row each.

    ``n_near`` is the number of words one edit away. ``form`` is the most frequent of them (ties: the
    first in code-point order) if it is at least ``times`` as frequent as the word, else NULL, and
    ``form_n`` its count. ``root`` is where the forms lead in the end; the word itself without one.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best")).select(
        "word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
