"""Joins of texts, words and tokens against plain Python versions, on small made-up texts."""

import collections
import hashlib
import itertools
import os
import random
import re

import pytest

from reelflow.llm.components import components
from reelflow.llm.ngram_join import ngram_groups
from reelflow.llm.queries import tokenizer_alignment
from reelflow.llm.spelling import _near_pairs, near_words, spelling_variants, word_counts
from reelflow.llm.storage import stored
from reelflow.llm.token_spans import Aligner, link_strength

DOCS = "doc_id long, text string"
ODD = [(None, "a b"), (None, None), (5, ""), (5, " \n"), (5, "A b. c"), (5, "A b. c"), (7, "\x00 é É x ß.")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles(text, size=4):
    w = words(text)
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def edited_copies(seed, texts=6, copies=25):
    """Texts with copies that differ in some words, most of them too much to be linked with all."""
    rng, out = random.Random(seed), []
    for _ in range(texts):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randint(20, 90))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(8)}"
            out.append(" ".join(text))
    return out


def brute_force_groups(rows, threshold=85):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = collections.defaultdict(list)
    for (doc_id, _), g in zip(rows, group):
        smallest[g] += [] if doc_id is None else [doc_id]
    return collections.Counter((doc_id, len(s), min(smallest[g], default=None)) for (doc_id, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("seed", [1, 2])
def test_ngram_groups_equal_all_pairs(spark, seed):
    rows = [*enumerate(edited_copies(seed), 10), *ODD]
    found = ngram_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force_groups(rows)


@pytest.mark.parametrize("at_once", [25, 1000])
def test_components_equal_a_search(spark, at_once):
    rng = random.Random(12)
    chain = list(range(1000, 1040))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((rng.randrange(90), rng.randrange(90)) for _ in range(50)), (5000, 5000), (-3, 7), (-3, 7)]
    least = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    table = spark.createDataFrame(edges, "a long, b long").repartition(3)
    assert sorted(tuple(r) for r in components(table, at_once).collect()) == sorted(least.items())
    assert components(table.limit(0), at_once).count() == 0


def test_ngram_groups_of_no_documents(spark):
    assert ngram_groups(spark.createDataFrame([], DOCS)).collect() == []


def edits(word, letters="abcdefgé"):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)}
    return found - {word}


def test_spelling_variants_equal_all_edits(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(400):
        word = "".join(rng.choice("abcdefgé") for _ in range(rng.randint(5, 7)))
        for w in [word, *rng.sample(sorted(edits(word)), 2)]:
            if len(w) >= 5:
                counts[w] = rng.choice([3, 3, 4, 7, 15, 40])
    near = {w: sorted((x for x in edits(w) if x in counts), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: x[0] if x and counts[x[0]] >= 2 * counts[w] else None for w, x in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert max(len(near[w]) for w in counts) > 3


def test_word_counts_and_empty_tables(spark):
    texts = spark.createDataFrame([("Ab ab, aB1É é",), (None,), ("",), ("x×y",)], "text string")
    assert {tuple(r) for r in word_counts(texts).collect()} == {("ab", 3), ("É", 1), ("é", 1), ("x×y", 1)}
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
    assert near_words(spark.createDataFrame([("Élève", 3)], "word string, n bigint")).collect() == []


def test_signed_words_are_not_sent_to_the_driver(spark):
    words = stored(spark.createDataFrame([("haus", 3), ("maus", 4)], "word string, n bigint"), "words")
    pairs = _near_pairs(words)
    assert [tuple(r) for r in pairs.collect()] == [("haus", 3, "maus", 4)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return Aligner(a.read(), b.read())


def plain_alignment(aligner, text):
    """Groups and links from the tokens of the whole text and their bytes alone."""
    a = aligner._a.encode(" " + text, add_special_tokens=False).ids
    b = aligner._b.encode(text)
    ends_a = list(itertools.accumulate(len(aligner._bytes_a[i]) for i in a))
    ends_b = list(itertools.accumulate(len(aligner._bytes_b[i]) for i in b))
    if not text or any(b"".join(known[i] for i in ids) != (" " + text).encode() for known, ids in ((aligner._bytes_a, a), (aligner._bytes_b, b))):
        return "", collections.Counter()
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
        start = end
    links = collections.Counter((i, j) for i, s, e in zip(a, [0, *ends_a], ends_a) for j, t, f in zip(b, [0, *ends_b], ends_b) if s < f and t < e)
    return ";".join(groups), links


def made_up_texts(seed, n):
    rng = random.Random(seed)
    parts = ["a", "b", " ", " ", " ", "\n", "\t", "\x1c", "\xa0", "é", "世", "\U0001f9ff", "　", "!", "'s", "1", "▁", "<s>",
             "<|endoftext|>", "\r", ".", "\x00", "foo", "́", "\x85", "​", "﻿"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_alignment_equals_whole_texts(aligner):
    texts = [*made_up_texts(5, 3000), None, " ", "long " * 3000]
    for text, (n_a, n_b, n_groups, groups, pairs, times) in zip(texts, aligner.align(texts)):
        expected, links = plain_alignment(aligner, text or "")
        assert groups == expected, repr(text)
        assert {(int(p) >> 32, int(p) & 0xFFFFFFFF): t for p, t in zip(pairs, times)} == links
        assert (n_groups, n_a + n_b) == (groups.count("|"), len(re.findall("[0-9]+", groups)))


def test_new_words_are_encoded_together(aligner, monkeypatch):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    texts = [" ".join(words[i:i + 50]) + ".\nEnd" for i in range(0, len(words), 50)]
    alone = []
    monkeypatch.setattr(aligner, "_learn_alone", alone.extend)
    assert [found[3] for found in aligner.align(texts)] == [plain_alignment(aligner, t)[0] for t in texts]
    assert not alone


def test_token_links_are_counted_over_all_documents(spark, aligner, scratch):
    rows = [*enumerate(made_up_texts(6, 200)), (900, None), (None, "foo é"), (None, "foo é")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    plain = [(doc_id, *plain_alignment(aligner, text or "")) for doc_id, text in rows]
    counts = collections.Counter(pair for _, _, links in plain for pair in links)
    highest = collections.defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = collections.Counter(
        (doc_id, sum(links.values()), sum(t for p, t in links.items() if counts[p] == highest[p[0]]),
         sum(counts[p] * t for p, t in links.items()), groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, groups, links in plain)
    found = tokenizer_alignment(spark, scratch).collect()
    assert collections.Counter((r.doc_id, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found) == expected


def test_rare_and_frequent_pairs_add_up(spark):
    links = stored(spark.createDataFrame([(1, [5, 7], [2, 1]), (2, [5], [1]), (3, [7, 1 << 32], [1, 4])],
                                         "key long, pairs array<bigint>, times array<int>"), "test-links")
    all_known, one_known = (sorted(map(tuple, link_strength(links, k).collect())) for k in (100, 1))
    assert all_known == one_known == [(1, 3, 3, 6), (2, 1, 1, 2), (3, 5, 5, 6)]
