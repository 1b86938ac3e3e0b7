"""Document operators against plain Python versions, on small made-up texts."""

import collections
import itertools
import math
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelflow.llm.decontaminate import benchmark_matches, decontaminate
from reelflow.llm.katz import discounts, text_scores
from reelflow.llm.minhash import drop_near_duplicates, near_duplicates
from reelflow.llm.mixing import mix
from reelflow.llm.spans import drop_repeated_spans, pieces, sentences
from reelflow.llm.storage import stored
from reelflow.llm.token_store import build_index, find, look_up, read_shards, read_tokenizer, write_shards
from reelflow.llm.toxicity import fit, scores
from reelflow.llm.words import SPACED, words_of

DOCS = "doc_id long, text string, source string"
ODD = [(None, "a b"), (None, None), (5, ""), (5, " \n"), (5, "A b. c"), (5, "A b. c"), (7, "\x00 é É x ß.")]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def made_up(seed, n, words=12, most=60):
    rng = random.Random(seed)
    return [" ".join(rng.choice("abcdefghijkl"[:words]) for _ in range(rng.randint(0, most))) for _ in range(n)]


def shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {b.name() for b in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disks.getAllBlocks()) if b.isShuffle()}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    found = stored(rows, "counts")
    until = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert found.count() == rows.count() == 7


def test_words_of_a_large_chunk_are_hashed_in_little_memory():
    texts = pa.array([*made_up(3, 8000), None, "", "Long " * 60_000])
    tracemalloc.start()
    parts = list(words_of(texts, SPACED, 1 << 20))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * 2 ** 20
    for part in parts:
        for i in range(0, len(part.bounds) - 1, 97):
            alone, = words_of(texts.slice(part.first + i, 1), SPACED)
            assert (part.hashes[part.bounds[i]:part.bounds[i + 1]] == alone.hashes).all()
    assert sum(len(p.bounds) - 1 for p in parts) == len(texts)


def shingles(text):
    w = spaced(text)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def near_copies(seed):
    """Texts with exact copies, chains of edited copies and unrelated texts."""
    rng, out = random.Random(seed), []
    for _ in range(12):
        text = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randint(30, 80))]
        for _ in range(rng.randint(1, 12)):
            out.append(" ".join(text))
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(10 ** 6)}"
    return out


def test_near_duplicates_equal_all_pairs(spark):
    rows = [*enumerate(near_copies(1), 10), *ODD]
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    expected = collections.Counter()
    for (doc_id, _), own, g in zip(rows, sets, group):
        ids = [r[0] for r, h in zip(rows, group) if h == g and r[0] is not None]
        expected[doc_id, len(own), min(ids) if ids else None] += 1
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = "one two three four five six seven"
    rows = [(3, text, 1), (2, text.upper(), 2), (2, text.upper(), 2), (9, "other words", 3), (None, None, 4), (4, None, 4), (4, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int").withColumn("row", F.lit("x"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.n_shingles) for r in kept.collect()) == [(0, 4), (2, 2), (4, 4), (4, 4), (9, 3)]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_matches_equal_a_plain_search(spark):
    items = [(i, t) for i, t in enumerate(made_up(2, 12, 3, 25))] + [(50, "Short item!"), (51, None), (52, "...")]
    texts = made_up(3, 40, 3, 80) + ["x short ITEM y", *(t for _, t in ODD), "É a " * 20]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for text in texts:
        words, hit, found = word.findall(lowered(text)), set(), set()
        for item, own in items:
            own = word.findall(lowered(own))
            n = min(10, len(own))
            for a, b in itertools.product(range(len(own) - n + 1 if n else 0), range(len(words) - n + 1)):
                if own[a:a + n] == words[b:b + n]:
                    hit.update(range(b, b + n))
                    found.add(str(item))
        expected.append((len(words), len(hit), sorted(found)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 60):
        match = benchmark_matches(F.col("text"), benchmark, block_bytes=block)
        rows = docs.select("doc_id", match.alias("m")).orderBy("doc_id").collect()
        assert [(r.m.n_words, r.m.n_hit, r.m["items"]) for r in rows] == expected
    assert any(n for _, n, _ in expected)
    assert decontaminate(docs, benchmark).count() == sum(not n for _, n, _ in expected)
    assert decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_longest_match_is_found_with_its_place(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "x y " + " ".join(item.split()[4:25]) + " z")], "doc_id long, text string")
    found = docs.select(benchmark_matches(F.col("text"), spark.createDataFrame([(1, item)], "item_id long, text string")).alias("m"))
    assert found.select("m.longest", "m.longest_at", "m.runs").first() == (21, 2, [2, 23])


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(1, None, "d"), (1, None, "d")], DOCS).withColumn("size", F.lit("own"))
    found = mix(docs).select("doc.*", F.col("copies"), "source_size", "target", F.size(F.split("text", " ")).alias("n")).collect()
    assert len(found) == 3002 and {r["size"] for r in found} == {"own"}
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in found:
        n = (r.text or "").count("w")
        sizes[r.source] += n
        taken[r.source] += n * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    left, total, expected = dict(weights), sum(sizes.values()), {}
    while True:
        level = total / sum(left.values())
        full = [s for s in left if 3 * sizes[s] < left[s] * level]
        if not full:
            break
        for s in full:
            expected[s] = 3 * sizes[s]
            total -= 3 * sizes[s]
            del left[s]
    expected |= {s: w * level for s, w in left.items()}
    for source, target in expected.items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= 15
    again = mix(docs.repartition(7)).select("doc.doc_id", "doc.text", "copies")
    assert sorted(map(str, again.collect())) == sorted(str(r) for r in mix(docs).select("doc.doc_id", "doc.text", "copies").collect())


def test_token_shards_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = ["Hello, world.\nIt's 12.5 % of\r\n it", " two  spaces ", "tab\tand\n\nlines ", "中文 ÀÉ <|endoftext|> x", *made_up(5, 60)]
    rows = [*((i * 3, t) for i, t in enumerate(texts)), *ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    shards = write_shards(docs, scratch, read_tokenizer(spark, path))
    found = sorted(read_shards(shards, scratch).collect(), key=lambda r: r.start)
    ids = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows]
    assert [r.start for r in found] == list(itertools.accumulate([0, *(r.n_tokens for r in found[:-1])]))
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == collections.Counter(
        (i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    by_key = look_up(shards, scratch, [9, 10, 12])
    assert {k: v.tolist() for k, v in by_key.items()} == {k: x for k, x in ids if k in (9, 12)}
    assert read_shards(write_shards(docs.limit(0), scratch + "/none", read_tokenizer(spark, path)), scratch + "/none").count() == 0


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = np.sort(np.random.default_rng(6).integers(-10 ** 9, 10 ** 9, 20_000))
    index = build_index(keys)
    assert (find(index, keys) == np.searchsorted(keys, keys)).all()
    assert len(index["slots"]) == len(np.unique(keys))
    assert (find(index, np.arange(2 * 10 ** 9, 2 * 10 ** 9 + 10_000)) >= 0).mean() < 0.001


def test_toxicity_learns_pairs_of_terms(spark):
    """Neither word alone makes a made-up text toxic, both together do."""
    rng = random.Random(7)

    def text(i):
        return " ".join([*(f"n{rng.randrange(40)}" for _ in range(8)), *["grubby"] * (i % 2), *["folk"] * (i // 2 % 2)])

    rows = [(text(i), int(i % 4 == 3)) for i in range(1200)]
    model = fit(spark.createDataFrame(rows + [(None, 0), ("", None)], "text string, label int"))
    texts = [text(i) for i in range(200)]
    right = (scores(model, texts) >= 0.5) == [i % 4 == 3 for i in range(200)]
    assert right.mean() > 0.95
    assert scores(model, [None, ""])[0] == scores(model, [None, ""])[1] < 0.5
    assert scores(fit(spark.createDataFrame([], "text string, label int")), ["a"])[0] < 0.5


def test_repeated_passages_leave_all_but_the_first_document(spark):
    passage = "The first sentence of it has words. The second one has some, too. A third one ends it."
    texts = [(1, f"Own start here. {passage} Own end."), (2, f"Another start. {passage}\nAnother end here."),
             (3, "Nothing of it. Nothing at all."), (4, None), (None, ""), (2, f"x y. {passage.upper()}")]
    found = {(r.doc_id, r.n_removed, r.text) for r in drop_repeated_spans(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (1, 0, texts[0][1]) in found and (3, 0, texts[2][1]) in found and (4, 0, None) in found and (None, 0, "") in found
    assert (2, 3, "Another start. Another end here.") in found or (2, 3, "x y. ") in found
    assert sum(r[1] for r in found) == 6
    for text in ("a. b! c?\n\nd 2.0 e...", "", "\n\n x", "no end", ". . ."):
        assert "".join(sentences(text)) == text
    for text in (" a b " * 30 + "\n\n c. d", "\n " + "x\x1cy " * 20):
        assert "".join(pieces(text)[0]) == text


def test_repeated_passages_within_sentences_are_found(spark):
    rng = random.Random(11)

    def words(n):
        return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))

    passages = [words(51) for _ in range(40)]
    whole = f"{words(60)}. {words(9)}. One more. The end."
    first = [(i, f"{words(i)} {p} {words(20)}.") for i, p in enumerate(passages)] + [(90, whole)]
    again = [(100 + i, f"{words(30)} {p} {words(i)}.") for i, p in enumerate(passages)] + [(190, whole)]
    found = {r.doc_id: r.text for r in drop_repeated_spans(spark.createDataFrame(first + again, "doc_id long, text string")).collect()}
    assert all(found[i] == text for i, text in first)
    assert found[190] == ""
    for i, passage in enumerate(passages):
        left, own = found[100 + i].rstrip(".").split(), again[i][1].rstrip(".").split()
        assert sum(w in left for w in passage.split()) <= 30
        assert [w for w in own if w not in passage.split()] == [w for w in left if w not in passage.split()]


def katz(train):
    """P(word | context) as a dictionary version of the model; contexts and words are strings."""
    tokens = [[*spaced(t), "</s>"] for t in train]
    single = collections.Counter(w for t in tokens for w in t)
    n = sum(single.values())

    def unigram(w):
        return (single[w] or 0.5) / (n + 0.5)

    pairs = collections.Counter((a, b) for t in tokens for a, b in zip(["<s>", *t], t))
    contexts = collections.Counter()
    for (a, _), m in pairs.items():
        contexts[a] += m
    factors = discounts([sum(m == r for m in pairs.values()) for r in range(1, 7)])

    def seen(a, b):
        return factors[min(pairs[a, b], 6)] * pairs[a, b] / (contexts[a] + 0.5)

    def probability(a, w):
        after = [y for x, y in pairs if x == a]
        return seen(a, w) if (a, w) in pairs else unigram(w) * (1 - sum(seen(a, y) for y in after)) / (1 - sum(map(unigram, after)))

    return single, probability


@pytest.mark.parametrize("size", [1000, 6, 0])
def test_katz_scores_equal_a_dictionary_version(spark, size):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.expovariate(0.15))}" for _ in range(rng.randint(0, 25))) for _ in range(60)]
    rows = [*enumerate(texts), *ODD]
    single, probability = katz([t for i, t in rows if i is None or i % 3])
    n = sum(single.values())
    for context in ("<s>", "w20", "never"):
        assert sum(probability(context, w) for w in [*single, "unknown word"]) == pytest.approx(1)
    expected = []
    for doc_id, text in rows:
        tokens = [*spaced(text), "</s>"]
        expected.append((doc_id or -1, len(tokens), sum(w in single for w in tokens), n,
                         round(sum(math.log10((single[w] + 0.5) / (n + 0.5 * (len(single) + 1))) for w in tokens), 6),
                         round(sum(math.log10(probability(a, b)) for a, b in zip(["<s>", *tokens], tokens)), 6)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = text_scores(docs, F.col("doc_id").isNull() | (F.col("doc_id") % 3 != 0), size).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
                  for r in found) == [pytest.approx(x) for x in sorted(expected)]
    assert text_scores(docs, F.lit(False)).select(F.sum("n_known")).first()[0] == 0
