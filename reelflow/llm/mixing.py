"""Mix the sources of a corpus to target weights, counted in words.

Each source gets a share of the mix by its weight. A source too small for its share is read in
whole epochs first; the rest of its target is filled with a weighted random sample without
replacement (Efraimidis and Spirakis): every document draws an exponential key divided by its
quality weight, and the documents with the smallest keys are taken until their words reach the
target. Keys are hashes of the document, so a repeated run takes the same documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelflow.llm.words import SPACED, utf8_bytes

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
_BINS = 4096
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def measures(text: Column) -> Column:
    """Number of words of a text, and its quality weight from 0.1 to 1: the share of letters among
    its bytes other than white space. Junk with symbols between the words scores low."""
    def of(texts: pa.Array) -> pa.Array:
        sizes, letters = [np.zeros(0, np.int64)], [np.zeros(0)]
        for start in range(0, len(texts), 500):
            data, bounds = utf8_bytes(texts.slice(start, 500))
            inside = SPACED[data]
            first = inside & ~np.concatenate(([False], inside[:-1]))
            edges = bounds[:-1][np.diff(bounds) > 0]
            first[edges] = inside[edges]
            words, letter, other = (np.diff(np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[bounds])
                                    for x in (first, _LETTER[data], inside))
            sizes.append(words)
            letters.append(letter / np.maximum(other, 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.array(0.1 + 0.9 * np.concatenate(letters))], ["size", "quality"])
    return arrow_udf(of, "struct<size: bigint, quality: double>")(text)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in code point order, NULL last, take ``weights`` in turn. Together the targets equal
    all sizes; none exceeds ``max_epochs`` times its source's size, and what a source can't
    take is shared among the others by weight. That is the least level L with targets
    min(cap, weight * L), found by going through the sources in order of cap / weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    full = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * max_epochs)
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("open", F.max((F.col("ratio") > F.col("level")).cast("int")).over(full) == 1)
            .withColumn("shared", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("open"), F.least(F.col("cap").cast("double"), F.col("weight") * F.col("shared")))
                    .otherwise(F.col("cap").cast("double")).alias("target")))


def mix(docs: DataFrame, keep: tuple[str, ...] = ("*",), weights: tuple[float, ...] = SOURCE_WEIGHTS,
        max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Every row of ``docs`` with the number of times the mix takes it.

    Returns (doc, size, source_size, target, copies); ``doc`` holds the columns ``keep``
    of the row, which may have any names beside ``doc_id``, ``text`` and ``source``. ``size`` is the number
    of words. NULL and empty texts have size 0 and are taken once per whole epoch. A source's
    words come within half a document of its target. Equal rows are drawn as separate ones.

    The running sum over a source needs no task that holds the source: documents fall into key
    ranges, whose sums are added up first and then carried into each range.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 11) + 0.5) / F.lit(float(1 << 53))
    rows = (docs.select(F.struct(*keep).alias("doc"), F.col("source").alias("source"), measures(F.col("text")).alias("m"),
                        uniform.alias("uniform"))
            .withColumn("size", F.col("m.size")).withColumn("key", -F.ln("uniform") / F.col("m.quality"))
            .withColumn("bin", F.floor(F.lit(_BINS) * F.col("key") / (1 + F.col("key"))).cast("int"))
            .drop("m", "uniform"))
    sums = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (sums.withColumn("offset", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0))).alias("b")
            .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
            .select("b.source", "bin", "offset", "source_size", "target"))
    within = Window.partitionBy("r.source", "r.bin").orderBy("r.key", "r.size")
    middle = (F.col("offset") + F.sum("r.size").over(within.rowsBetween(Window.unboundedPreceding, 0))
              - F.col("r.size") / 2)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(1))
    return (rows.alias("r").join(bins.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source"))
                                 & (F.col("r.bin") == F.col("b.bin")))
            .withColumn("epochs", epochs)
            .withColumn("copies", F.col("epochs") + ((F.col("epochs") < max_epochs) & (
                middle <= F.col("target") - F.col("epochs") * F.col("source_size"))).cast("int"))
            .select("doc", "r.size", "source_size", "target", F.col("copies").cast("int").alias("copies")))
