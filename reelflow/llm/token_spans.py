"""Alignment of two tokenizers on the same texts, and how steadily their tokens go together.

A byte-level BPE tokenizer (A) and a sentencepiece model with byte fallback (B) encode each text
after a space, which B adds itself. Places where tokens of both end cut a text into groups; a
link is a token of A and a token of B that share bytes. The character spans that both libraries
report are the coarse cuts. Tokens that are part of a character, or single bytes that stand for an
unknown one, have no span of their own, and are cut by their decoded bytes.

Neither tokenizer joins white space to what is before it. So a text is a row of pieces that each
begin with white space, and each distinct piece is encoded once. New pieces are encoded many at a
time, as one text, and cut apart where both tokenizers end.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelflow.llm.encoding import _byte_letters
from reelflow.llm.storage import stored

_CACHED, _TEXTS = 60_000, 250
# Pieces that are encoded as one text.
_JOINED = 200
# White space as both tokenizers see it; Python alone adds U+001C to U+001F.
_PIECE = re.compile(r"[^\S\x1c-\x1f]+[\S\x1c-\x1f]*")
_NONE = np.zeros(0, np.int64)
_BYTE = re.compile(r"<0x([0-9A-F]{2})>$")
_NAMES = ["n_a", "n_b", "n_groups", "groups", "pairs", "times"]
_TYPE = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, groups: string, pairs: array<bigint>, times: array<int>>"


class Aligner:
    """Tokens of whole texts by both tokenizers, with their groups and links."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=piece_model)
        self._a.encode_special_tokens = True
        letters = {chr(b): b for b in range(256)} | {letter: byte for byte, letter in _byte_letters().items()}
        self._bytes_a = {i: bytes(letters.get(c, 0) for c in t) for t, i in self._a.get_vocab().items()}
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(m[1], 16)]) if (m := _BYTE.match(p)) else p.replace("▁", " ").encode()
                         for p in pieces]
        self._joined = {c for p in pieces if len(p) > 1 for c in p if c.isspace()}
        split = json.loads(tokenizer_json).get("pre_tokenizer") or {}
        self._by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not any(re.search("[^▁]▁", p) for p in pieces))
        # Ids as text with what follows them: inside and at the end of a group.
        self._text_a = np.array([[f"{i}{c}" for i in range(max(self._bytes_a) + 1)] for c in ",|"], "S12")
        self._text_b = np.array([[f"{i}{c}" for i in range(len(pieces))] for c in ",;"], "S12")
        # Pieces met lately, and those met before them.
        self._known: dict[str, tuple[bytes, ...]] = {}
        self._older: dict[str, tuple[bytes, ...]] = {}

    def _pieces(self, text: str) -> list[str]:
        """``text`` in parts that both tokenizers treat alike alone and in their place."""
        if self._by_piece and self._joined.isdisjoint(text):
            pieces = _PIECE.findall(text)
            # B adds no space to an empty text, so a last space needs what is before it.
            if pieces[-1] != " ":
                return pieces
        return [text]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Those that could act on their neighbours are encoded alone."""
        ascii_only, others, alone = [], [], []
        for p in pieces:
            plain = self._by_piece and p[0] in " \n" and not p[1:2].isspace() and not p[-1].isspace() and _PIECE.fullmatch(p)
            (alone if not plain else ascii_only if p.isascii() else others).append(p)
        for joined in (ascii_only, others):
            for i in range(0, len(joined), _JOINED):
                if not self._learn_joined(joined[i:i + _JOINED]):
                    alone += joined[i:i + _JOINED]
        if alone:
            self._learn_alone(alone)

    def _learn_joined(self, pieces: list[str]) -> bool:
        """Encode pieces as one text; False if the tokens don't give it back piece by piece."""
        # A word of its own at the front takes the space that B adds.
        pieces = [" a", *pieces]
        text = "".join(pieces)
        whole = text.encode()
        ends = np.cumsum([len(p) if len(whole) == len(text) else len(p.encode()) for p in pieces])
        a, b = self._a.encode(text, add_special_tokens=False), self._b.encode(text[1:], return_type="offset_mapping")
        parts = []
        for ids, spans, known, shift in ((a.ids, a.offsets, self._bytes_a, 0), (b["ids"], b["offsets"], self._bytes_b, 1)):
            tokens = [known[i] for i in ids]
            if b"".join(tokens) != whole:
                return False
            if len(whole) == len(text):
                token_ends = np.array([end for _, end in spans], np.int32) + np.int32(shift)
            else:
                token_ends = np.cumsum([len(t) for t in tokens], dtype=np.int32)
            cuts = np.searchsorted(token_ends, ends)
            if (token_ends[cuts] != ends).any():
                return False
            lengths = np.diff(token_ends, prepend=np.int32(0)).tobytes()
            ids, cuts = np.array(ids, np.int32).tobytes(), [0, *((cuts + 1) * 4).tolist()]
            parts += [[x[i:j] for i, j in zip(cuts, cuts[1:])] for x in (ids, lengths)]
        self._known.update(zip(pieces, zip(*parts)))
        return True

    def _learn_alone(self, pieces: list[str]) -> None:
        found = self._b.encode([p[p[0] == " ":] for p in pieces], return_type="offset_mapping", num_threads=1)
        for piece, a, b in zip(pieces, self._a.encode_batch(pieces, add_special_tokens=False), found):
            # The space that B adds is the piece's own, or comes before other white space and goes.
            shift, ids_b, spans_b = piece[0] == " ", b["ids"], b["offsets"]
            if not shift and self._bytes_b[ids_b[0]] == b" ":
                ids_b, spans_b = ids_b[1:], spans_b[1:]
            parts = (*self._tokens(piece, a.ids, a.offsets, self._bytes_a),
                     *self._tokens(piece, ids_b, spans_b, self._bytes_b, shift))
            self._known[piece] = parts if len(parts) == 4 else ()

    @staticmethod
    def _tokens(piece: str, ids: list[int], spans: list[tuple[int, int]], known, shift: int = 0) -> tuple[bytes, ...]:
        """Ids and byte lengths of the tokens; nothing if their bytes differ from the text.

        The library's spans tell the lengths where all characters are single bytes, but for a space
        that it has added. Elsewhere tokens can be parts of a character, and their bytes tell.
        """
        tokens = [known[i] for i in ids]
        text = piece.encode()
        if b"".join(tokens) != text:
            return ()
        if len(text) == len(piece):
            lengths = [end - start for start, end in spans]
            lengths[0] += shift
        else:
            lengths = [len(t) for t in tokens]
        return array("i", ids).tobytes(), array("i", lengths).tobytes()

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """(n_a, n_b, n_groups, groups, distinct pairs, their times) of each text."""
        pieces = [self._pieces(" " + text) if text else [] for text in texts]
        if len(self._known) > _CACHED:
            self._older, self._known = self._known, {}
        new = []
        for p in set(chain.from_iterable(pieces)).difference(self._known):
            if (known := self._older.get(p)) is None:
                new.append(p)
            else:
                self._known[p] = known
        if new:
            self._learn(new)
        for own in pieces:
            found = [self._known[p] for p in own]
            yield self._align(found) if found and () not in found else (0, 0, 0, "", _NONE, _NONE)

    def _align(self, found: list[tuple[bytes, ...]]) -> tuple:
        ids_a, ends_a, ids_b, ends_b = (np.frombuffer(b"".join(x), np.int32) for x in zip(*found))
        ends_a, ends_b = np.cumsum(ends_a), np.cumsum(ends_b)
        # The token of the other tokenizer that has a token's last byte; the two may end together.
        with_a, with_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
        last_a, last_b = ends_b[with_a] == ends_a, ends_a[with_b] == ends_b
        ahead = ~last_b
        links = np.sort(np.concatenate((ids_a.astype(np.int64) << 32 | ids_b[with_a],
                                        ids_a[with_b[ahead]].astype(np.int64) << 32 | ids_b[ahead])))
        first = np.flatnonzero(np.concatenate(([True], links[1:] != links[:-1])))
        # A token's place among all: after the other tokenizer's tokens of earlier groups, and for B
        # also after A's of its own group.
        of_a, of_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.empty(len(ids_a) + len(ids_b), self._text_a.dtype)
        written[np.arange(len(ids_a)) + np.concatenate(([0], of_b))[group_a]] = self._text_a[last_a.astype(int), ids_a]
        written[np.arange(len(ids_b)) + of_a[group_b]] = self._text_b[last_b.astype(int), ids_b]
        return (len(ids_a), len(ids_b), len(of_a), written.tobytes().translate(None, b"\0")[:-1].decode(),
                links[first], np.diff(np.append(first, len(links))))


def _warm_aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner of this process, which knows the pieces of earlier tasks.

    It is kept with the ``tokenizers`` module, as each task has its own copy of this one.
    """
    import tokenizers

    last = getattr(tokenizers, "warm_aligner", None)
    if last is None or last[0] != (tokenizer_json, piece_model):
        last = tokenizers.warm_aligner = (tokenizer_json, piece_model), Aligner(tokenizer_json, piece_model)
    return last[1]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts), kind))


def aligned(text: Column, tokenizer_file: str, piece_file: str) -> Column:
    """Token counts, groups and links of a text under two tokenizers.

    ``groups`` is ``a1,a2|b1;a3|b2,b3``, with the ids of A and B in order. ``pairs`` has each linked
    pair of ids once, as A's id times 2**32 plus B's, and ``times`` how often it occurs. A text that
    is NULL or empty, or that the tokens' bytes don't give back, has no tokens and empty groups.
    """
    tokenizer_json, piece_model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _warm_aligner(tokenizer_json, piece_model)
        for texts in batches:
            # Groups are longer than the texts, so they leave a few texts at a time.
            for start in range(0, len(texts), _TEXTS):
                n_a, n_b, n_groups, groups, pairs, times = zip(*aligner.align(texts.slice(start, _TEXTS).to_pylist()))
                yield pa.StructArray.from_arrays(
                    [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(n_groups, pa.int64()),
                     pa.array(groups, pa.string()), _lists(pairs, pa.int64()), _lists(times, pa.int32())], names=_NAMES)
    return arrow_udf(of, _TYPE)(text)


def link_strength(links: DataFrame, frequent: int = 1 << 18) -> DataFrame:
    """(key, n_links, n_best, count_sum) for every row of ``links`` (key, pairs, times) with links.

    ``links`` is a stored table with unique keys. A pair's count is the number of rows that have
    it. ``n_best`` counts the links whose pair has the highest count of all pairs with its id of A,
    and ``count_sum`` adds up the counts of all links. The ``frequent`` most used pairs, which most
    links have, are sent to all tasks; all others are joined by pair.
    """
    single = links.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "key", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    counts = stored(single.groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("n").alias("highest"))
    counts = stored(counts.withColumn("token", token).join(highest, "token").select(
        "pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-ranks")
    top = stored(counts.orderBy(F.desc("n"), "pair").limit(frequent), "frequent-pairs")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("key").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    common = summed(single.join(F.broadcast(top), "pair"))
    rare = counts.join(F.broadcast(top.select("pair")), "pair", "left_anti")
    others = summed(single.join(F.broadcast(top.select("pair")), "pair", "left_anti").join(rare, "pair"))
    return common.union(others).groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
