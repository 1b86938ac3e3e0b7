"""A word bigram model with Katz backoff, trained and evaluated on partitioned tables.

    P(w | h) = discount * count(h, w) / (count(h) + 0.5)   if h w was seen in training
             = backoff(h) * P(w)                            otherwise

Good-Turing estimates discount the counts up to five, and backoff(h) is what makes the
probabilities after h sum to one. Half a count is set aside after every context, so one that
was seen with frequent successors only still leaves something for others. (After a context that
had every word of the vocabulary behind it, that half count is given to none.)

Words not met in training have half a count together. All pairs are counted by their own words; how
many words are known to all tasks changes the cost, not the model. The most frequent words
(``Vocabulary``) have short numbers, and their probabilities and backoff weights go to every task.
Those of all other words stay in tables, by the words' hashes, as do pairs with such a word.

Scores are sums over the words of a text. A task first adds up what it knows itself, as if no pair
had been seen, and sends pairs and rare words to their tables for the difference. Pairs of two very
frequent words, which could overload a partition, are few and known to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelflow.llm.storage import stored
from reelflow.llm.words import SPACED, mix, words_of

END = mix(np.array([0xE0D], np.uint64))
VOCABULARY = 1 << 18
_CORE = 1024
_DISCOUNTED = 5
_PAIRS_PER_BUCKET, _LEAST_BUCKETS = 4_000_000, 36
_PARTIAL = "key long, n_tokens long, n_known long, base double, score double"


class Vocabulary(NamedTuple):
    """Frequent words: ``hashes`` in ascending order, with their ``numbers`` from 1 on by falling
    count. ``counts[0]`` is that of all other words together."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Numbers of words, 0 for those that are not frequent."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.numbers[at], 0)


def _with_ends(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, starts and words of chunks of texts, each text with an end behind it."""
    for part in words_of(texts, SPACED):
        yield part.first, part.bounds + np.arange(len(part.bounds)), np.insert(part.hashes, part.bounds[1:], END[0])


def _pairs(vocabulary: Vocabulary, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each word's predecessor and of the word. A text begins after the number behind
    the last one."""
    after = vocabulary.look_up(words)
    before = np.concatenate(([0], after[:-1]))
    before[starts[:-1]] = len(vocabulary.counts)
    return before, after


def _rare_pairs(vocabulary: Vocabulary, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the pairs with a word outside the vocabulary, and codes of both words: the number
    of a frequent one, the hash of any other."""
    before, after = _pairs(vocabulary, starts, words)
    at = np.flatnonzero((before == 0) | (after == 0))
    before, after, own = before[at], after[at], words.view(np.int64)
    return at, np.where(before > 0, before, own[at - 1]), np.where(after > 0, after, own[at])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words for _, _, words in _with_ends(batch["text"])]
            if found:
                words, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])
    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int) -> tuple[Vocabulary, int]:
    """At most ``most`` words, all those from some count on, and that count."""
    step = F.floor(F.log2("n") * 8)
    classes = words.groupBy(step.alias("step")).agg(F.count("*").alias("size"), F.min("n").alias("least")).collect()
    least, size = 1 << 62, 0
    for row in sorted(classes, reverse=True):
        size += row["size"]
        if size > most:
            break
        least = row["least"]
    total = words.agg(F.sum("n")).first()[0] or 0
    rows = words.where(F.col("n") >= least).toArrow()
    hashes, counts = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.lexsort((hashes, -counts))
    by_hash = np.argsort(hashes[order])
    return Vocabulary(hashes[order][by_hash], by_hash + 1,
                      np.concatenate(([total - counts.sum()], counts[order])).astype(np.int64)), least


def _packed(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    order = np.argsort(buckets, kind="stable")
    ends = np.flatnonzero(np.diff(buckets[order], append=-1)) + 1
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        yield {"bucket": int(buckets[order[a]])} | {k: v[order[a:b]].tobytes() for k, v in columns.items()}


def _bucket(before: np.ndarray, after: np.ndarray, buckets: int) -> np.ndarray:
    return (mix((before.astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def count_pairs(docs: DataFrame, vocabulary: Vocabulary, buckets: int) -> DataFrame:
    """Counts of all pairs of frequent words, packed as arrays of numbers: (bucket, before, after, n,
    ones), with how many pairs of the row were seen once, twice and so on."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    width = len(vocabulary.counts) + 1

    def totals(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(codes)
        codes = codes[order]
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        return codes[starts], np.add.reduceat(n[order], starts) if len(starts) else n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(*shared.value)
        for batch in batches:
            for _, starts, words in _with_ends(batch["text"]):
                before, after = _pairs(known, starts, words)
                near = (before > 0) & (after > 0)
                before, after = before[near], after[near]
                codes, n = totals(before * width + after, np.ones(len(after), np.uint32))
                before, after = (codes // width).astype(np.uint32), (codes % width).astype(np.uint32)
                yield pa.RecordBatch.from_pylist([*_packed(_bucket(before, after, buckets), {
                    "before": before, "after": after, "n": n.astype(np.uint32)})], pa.schema(
                        [("bucket", pa.int64()), *((x, pa.binary()) for x in ("before", "after", "n"))]))

    def merge(rows: pa.Table) -> pa.Table:
        before, after, n = (_joined(rows[x], np.uint32) for x in ("before", "after", "n"))
        codes, n = totals(before.astype(np.int64) * width + after, n.astype(np.int64))
        out = []
        for i in range(0, len(codes), 1 << 20):
            part, some = codes[i:i + (1 << 20)], n[i:i + (1 << 20)]
            out.append({"bucket": rows["bucket"][0].as_py(), "before": (part // width).astype(np.uint32).tobytes(),
                        "after": (part % width).astype(np.uint32).tobytes(), "n": some.tobytes(),
                        "ones": np.bincount(np.minimum(some, _DISCOUNTED + 2), minlength=_DISCOUNTED + 3)[1:-1].tolist()})
        return pa.Table.from_pylist(out)

    packed = docs.select("text").mapInArrow(count, "bucket long, before binary, after binary, n binary")
    return packed.groupBy("bucket").applyInArrow(
        merge, "bucket long, before binary, after binary, n binary, ones array<bigint>")


def count_rare_pairs(docs: DataFrame, vocabulary: Vocabulary, others: DataFrame) -> DataFrame:
    """(before, after, n, single) for all pairs with a word of ``others`` (word, n), those outside the
    vocabulary; ``single`` is the probability of the second word alone."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    total = float(vocabulary.counts.sum()) + 0.5

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(*shared.value)
        for batch in batches:
            for _, starts, words in _with_ends(batch["text"]):
                _, before, after = _rare_pairs(known, starts, words)
                yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(after)], ["before", "after"])

    # Pairs lie with their rare word, so that frequent ones overload no partition.
    frequent = _is_frequent("after", vocabulary)
    rows = (docs.select("text").mapInArrow(found, "before long, after long")
            .withColumn("word", F.when(frequent, F.col("before")).otherwise(F.col("after"))).repartition("word")
            .groupBy("word", "before", "after").agg(F.count("*").alias("n")))
    own = others.select("word", F.col("n").alias("own"))
    alone = _of_frequent(docs.sparkSession, vocabulary.counts.astype(np.float64), "after")
    return rows.join(own, "word").select(
        "before", "after", "n", (F.coalesce(alone, F.col("own").cast("double")) / total).alias("single"))


def _is_frequent(code: str, vocabulary: Vocabulary) -> Column:
    """Whether a code is a number, that of the begins included."""
    return F.col(code).between(1, len(vocabulary.counts))


def _of_frequent(spark: SparkSession, values: np.ndarray, code: str) -> Column:
    """The value of a frequent word by its number, NULL for any other word."""
    shared = spark.sparkContext.broadcast(values)

    def look_up(codes: pa.Array) -> pa.Array:
        codes = codes.to_numpy(zero_copy_only=False)
        inside = (codes > 0) & (codes < len(shared.value))
        return pa.array(shared.value[np.where(inside, codes, 0)], mask=~inside)
    return arrow_udf(look_up, "double")(code)


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def discounts(ones: list[int]) -> np.ndarray:
    """Factors for the counts 0 to 5 and above, by Good-Turing with Katz's correction. Without
    enough counts for an estimate, half a count is taken off."""
    out = np.ones(_DISCOUNTED + 2)
    common = (_DISCOUNTED + 1) * ones[_DISCOUNTED] / max(ones[0], 1)
    for r in range(1, _DISCOUNTED + 1):
        factor = ((r + 1) * ones[r] / max(r * ones[r - 1], 1) - common) / (1 - common) if common < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


class Model(NamedTuple):
    """What all tasks know: probabilities of single words, by number; totals and backoff weights of
    contexts; factors of small counts; logarithms that a seen pair of frequent words adds."""

    unigrams: np.ndarray
    totals: np.ndarray
    backoff: np.ndarray
    factors: np.ndarray
    core: np.ndarray


def _seen(model: Model, before: np.ndarray, n: np.ndarray) -> np.ndarray:
    return model.factors[np.minimum(n, _DISCOUNTED + 1)] * n / (model.totals[before] + 0.5)


def _gain(model: Model, before: np.ndarray, after: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What the logarithm of a seen pair has above that of an unseen one."""
    return np.log10(_seen(model, before, n) / (model.backoff[before] * model.unigrams[after]))


def _discounted(factors: np.ndarray) -> Column:
    return F.element_at(F.array(*map(F.lit, factors.tolist())), F.least("n", F.lit(_DISCOUNTED + 1)).cast("int") + 1) * F.col("n")


def _backoff(seen, single, most=np.maximum):
    """Backoff weight of a context from what its seen successors have after it and alone."""
    return most(1 - seen, 1e-9) / most(1 - single, 1e-9)


def backoff_model(pairs: DataFrame, rare: DataFrame, vocabulary: Vocabulary, texts: int) -> tuple[Model, DataFrame]:
    """Model from stored tables of pair counts of ``texts`` texts, and (word, total, backoff) of the
    contexts outside the vocabulary."""
    size = len(vocabulary.counts)
    ones = pairs.agg(*(F.coalesce(F.sum(F.col("ones")[i]), F.lit(0)) for i in range(_DISCOUNTED + 1))).first()
    others = rare.agg(*(F.count_if(F.col("n") == i + 1) for i in range(_DISCOUNTED + 1))).first()
    unigrams = vocabulary.counts / (vocabulary.counts.sum() + 0.5)
    # What tables know of other words is added there.
    unigrams[0] = 1
    # Every word is a context as often as it occurs, but for the ends, which are none.
    totals = np.append(vocabulary.counts, texts).astype(np.float64)
    model = Model(unigrams, totals, np.ones(size + 1), discounts([a + b for a, b in zip(ones, others)]),
                  np.zeros((_CORE, _CORE), np.float32))
    contexts = stored(rare.groupBy("before").agg(F.sum(_discounted(model.factors)).alias("seen"), F.sum("single").alias("single"),
                                                 F.sum("n").alias("total")), "contexts")
    shared = pairs.sparkSession.sparkContext.broadcast(tuple(model))

    def mass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*shared.value)
        for row in (x for batch in batches for x in batch.to_pylist()):
            before, after = (np.frombuffer(row[x], np.uint32) for x in ("before", "after"))
            contexts, at = np.unique(before, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(contexts.astype(np.int64)),
                pa.array(np.bincount(at, _seen(known, before, np.frombuffer(row["n"], np.int64)))),
                pa.array(np.bincount(at, known.unigrams[after]))], ["before", "seen", "single"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            before, after = (np.frombuffer(row[x], np.uint32).astype(np.int64) for x in ("before", "after"))
            core = (before < _CORE) & (after < _CORE)
            yield pa.RecordBatch.from_arrays([pa.array(before[core]), pa.array(after[core]), pa.array(
                np.frombuffer(row["n"], np.int64)[core])], ["before", "after", "n"])

    columns = pairs.select("before", "after", "n")
    sums = (columns.mapInArrow(mass, "before long, seen double, single double").groupBy("before")
            .agg(F.sum("seen").alias("seen"), F.sum("single").alias("single")).toArrow())
    seen, single = np.zeros(size + 1), np.zeros(size + 1)
    frequent_context = _is_frequent("before", vocabulary)
    more = contexts.where(frequent_context).toArrow()
    for part, total in ((sums, 1), (more, totals[more["before"].to_numpy()] + 0.5)):
        seen[part["before"].to_numpy()] += part["seen"].to_numpy() / total
        single[part["before"].to_numpy()] += part["single"].to_numpy()
    model.backoff[:] = _backoff(seen, single)
    both = columns.mapInArrow(frequent, "before long, after long, n long").toArrow()
    before, after = both["before"].to_numpy(), both["after"].to_numpy()
    model.core[before, after] = _gain(model, before, after, both["n"].to_numpy())
    weight = _backoff(F.col("seen") / (F.col("total") + 0.5), F.col("single"), lambda x, least: F.greatest(x, F.lit(least)))
    return model, contexts.where(~frequent_context).select(F.col("before").alias("word"), "total", weight.alias("backoff"))


def rare_gains(rare: DataFrame, contexts: DataFrame, model: Model, vocabulary: Vocabulary) -> DataFrame:
    """(pair, score): what seeing a pair with a rare word adds to the logarithm of its probability."""
    frequent = _is_frequent("before", vocabulary)
    known = rare.where(frequent).withColumn(
        "weight", _of_frequent(rare.sparkSession, (model.totals + 0.5) * model.backoff, "before"))
    others = rare.where(~frequent).join(
        contexts.select(F.col("word").alias("before"), ((F.col("total") + 0.5) * F.col("backoff")).alias("weight")), "before")
    return known.unionByName(others).select(
        _pair().alias("pair"), F.log10(_discounted(model.factors) / (F.col("weight") * F.col("single"))).alias("score"))


def _pair() -> Column:
    return F.xxhash64("before", "after")


def text_scores(docs: DataFrame, train: Column, most_words: int = VOCABULARY) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    The model learns from the rows where ``train`` holds. Tokens are the words of a text and its
    end. ``most_words`` frequent words are known to all tasks. ``n_known`` tokens occur in training, which has ``train_tokens``. ``score`` is the log10
    probability of the text under the model, ``base_score`` that under single words with half a
    count added to each and to one unknown word. NULL and empty texts consist of their end. Without
    any training row, all words are unknown.
    """
    spark = docs.sparkSession
    training = docs.where(train).select("text")
    words = stored(count_words(training), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = (words.where(F.col("word") == int(END.view(np.int64)[0])).first() or [0, 0])[1]
    vocabulary, least = frequent_words(words, most_words)
    buckets = max(_LEAST_BUCKETS, tokens // _PAIRS_PER_BUCKET)
    others = words.where(F.col("n") < least)
    pairs = stored(count_pairs(training, vocabulary, buckets), "pairs")
    rare_pairs = stored(count_rare_pairs(training, vocabulary, others), "rare-pairs")
    trained, contexts = backoff_model(pairs, rare_pairs, vocabulary, texts)
    shared = spark.sparkContext.broadcast((tuple(vocabulary), tuple(trained)))
    size = len(vocabulary.counts)
    log_all = float(np.log10(tokens + 0.5 * (distinct + 1)))

    def local(keys: pa.Array, texts: pa.Array) -> pa.Array:
        """What a task knows of its texts."""
        known, model = Vocabulary(*shared.value[0]), Model(*shared.value[1])
        single, backoff = np.log10(model.unigrams), np.log10(model.backoff)
        base = np.log10(known.counts + 0.5) - log_all
        base[0] = 0.0
        out = [np.zeros((0, 4))]
        for _, starts, found in _with_ends(texts):
            before, after = _pairs(known, starts, found)
            score = single[after] + backoff[before]
            core = (before < _CORE) & (after < _CORE)
            score[core] += model.core[before[core], after[core]]
            sums = [np.add.reduceat(x, starts[:-1]) for x in ((after > 0).astype(float), base[after], score)]
            out.append(np.stack([np.diff(starts), *sums], axis=1))
        values = np.concatenate(out)
        return pa.StructArray.from_arrays(
            [keys, *(pa.array(values[:, i].astype(np.int64)) for i in (0, 1)), *(pa.array(values[:, i]) for i in (2, 3))],
            ["key", "n_tokens", "n_known", "base", "score"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that others know, with the texts they occur in."""
        known = Vocabulary(*shared.value[0])
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, starts, found in _with_ends(batch["text"]):
                before, after = _pairs(known, starts, found)
                text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                far = np.flatnonzero(((before >= _CORE) | (after >= _CORE)) & (before > 0) & (after > 0))
                far = far[np.lexsort((after[far], before[far]))]
                before, after, text = before[far].astype(np.uint32), after[far].astype(np.uint32), text[far]
                rows = []
                for row in _packed(_bucket(before, after, buckets), {"before": before, "after": after, "text": text}):
                    own, at = np.unique(np.frombuffer(row["text"], np.int64), return_inverse=True)
                    kind = np.uint16 if len(own) <= 1 << 16 else np.uint32
                    rows.append({**row, "text": at.astype(kind).tobytes(), "keys": keys[first + own].tobytes()})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("bucket", pa.int64()), *((x, pa.binary()) for x in ("before", "after", "text", "keys"))]))

    def gains(events: pa.Table, counts: pa.Table) -> pa.Table:
        """What the seen pairs of one bucket add to each text."""
        model = Model(*shared.value[1])
        codes = _joined(counts["before"], np.uint32).astype(np.int64) * (size + 1) + _joined(counts["after"], np.uint32)
        n = _joined(counts["n"], np.int64)
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
        keys, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for i in range(len(events) if len(codes) else 0):
            row = events.slice(i, 1).to_pylist()[0]
            own = np.frombuffer(row["keys"], np.int64)
            text = np.frombuffer(row["text"], np.uint16 if len(own) <= 1 << 16 else np.uint32)
            before, after = (np.frombuffer(row[x], np.uint32).astype(np.int64) for x in ("before", "after"))
            wanted = before * (size + 1) + after
            at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            seen = np.flatnonzero(codes[at] == wanted)
            keys.append(own)
            scores.append(np.bincount(text[seen], _gain(model, before[seen], after[seen], n[at[seen]]), len(own)))
        return pa.table({"key": np.concatenate(keys), "score": np.concatenate(scores)})

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words outside the vocabulary, with the texts they occur in."""
        known = Vocabulary(*shared.value[0])
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, starts, found in _with_ends(batch["text"]):
                far = np.flatnonzero(known.look_up(found) == 0)
                text = first + np.searchsorted(starts, far, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(keys[text]), pa.array(found[far].view(np.int64))], ["key", "word"])

    def rare_sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs with words outside the vocabulary, with the texts they occur in."""
        known = Vocabulary(*shared.value[0])
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, starts, found in _with_ends(batch["text"]):
                at, before, after = _rare_pairs(known, starts, found)
                text = first + np.searchsorted(starts, at, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(keys[text]), pa.array(before), pa.array(after)], ["key", "before", "after"])

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    own = keyed.select("doc_id", arrow_udf(
        local, "struct<key: bigint, n_tokens: bigint, n_known: bigint, base: double, score: double>")("key", "text").alias("s"))
    own = own.select("s.*", F.struct("doc_id").alias("doc"), F.lit(1).alias("rows"))
    plain = keyed.select("key", "text")
    seen = (plain.mapInArrow(sent, "bucket long, before binary, after binary, text binary, keys binary")
            .groupBy("bucket").cogroup(pairs.select("bucket", "before", "after", "n").groupBy("bucket"))
            .applyInArrow(gains, "key long, score double"))
    seen_rare = (plain.mapInArrow(rare_sent, "key long, before long, after long").select("key", _pair().alias("pair"))
                 .join(rare_gains(rare_pairs, contexts, trained, vocabulary), "pair").select("key", "score"))
    log_total = float(np.log10(tokens + 0.5))
    count = F.coalesce("n", F.lit(0))
    single = F.log10(F.coalesce("n", F.lit(0.5))) - log_total
    unusual = (plain.mapInArrow(rare, "key long, word long").groupBy("key", "word").agg(F.count("*").alias("times"))
               .join(others.join(contexts, "word", "left"), "word", "left")
               .select("key", F.when(count > 0, F.col("times")).otherwise(0).alias("n_known"),
                       (F.col("times") * (F.log10(count + 0.5) - log_all)).alias("base"),
                       (F.col("times") * (single + F.log10(F.coalesce("backoff", F.lit(1.0))))).alias("score")))
    # One part is finished before the next begins, so that the disks hold the pairs of one only.
    parts = own
    for name, part in (("pair-scores", seen), ("rare-pair-scores", seen_rare), ("rare-word-scores", unusual)):
        sums = part.groupBy("key").agg(*(F.sum(x).alias(x) for x in part.columns if x != "key"))
        parts = parts.unionByName(stored(sums, name), allowMissingColumns=True)
    # Rows with equal id and text have one key; each adds as much, so their sums are shared out.
    whole = parts.groupBy("key").agg(
        F.sum("rows").alias("rows"), F.max("doc").alias("doc"), *(F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base", "score")))
    return whole.withColumn("each", F.explode(F.array_repeat("doc", F.col("rows").cast("int")))).select(
        "each.doc_id", *((F.col(x) / F.col("rows")).cast("long").alias(x) for x in ("n_tokens", "n_known")),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") / F.col("rows")).alias("base_score"),
        (F.col("score") / F.col("rows")).alias("score"))
