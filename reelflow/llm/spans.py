"""Remove passages that repeat across a corpus, by sliding spans of sentences.

Long sentences are cut into short pieces at places that depend on the words around them only. So a
passage within a sentence, or one that begins or ends inside of sentences, has the same pieces
wherever it stands, but for some words at its ends.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelflow.llm.storage import stored
from reelflow.llm.words import in_slices

SENTENCES, WORDS = 2, 8
# Sentences of more words are cut, once at least in so many words. A run with such pieces needs more words.
_LONG, _WINDOW, _PIECE_WORDS = 12, 6, 16
_WORD = re.compile(r"\s*\S+\s*")
# A sentence ends with its marks and the white space behind them, or with a line break.
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|\Z)\s*|\n\s*|[.!?]+|\Z)")
_SPANS = pa.struct([("n_sentences", pa.int32()), ("spans", pa.list_(pa.struct([
    ("span", pa.int64()), ("start", pa.int32()), ("sentences", pa.int32())])))])


def sentences(text: str) -> list[str]:
    """Pieces that make up the whole text; marks within a word, as in 2.0, end none."""
    found: list[str] = []
    for piece in _SENTENCE.findall(text):
        if found and not found[-1][-1].isspace():
            found[-1] += piece
        elif piece:
            found.append(piece)
    return found


def pieces(text: str) -> tuple[list[str], list[bool]]:
    """Sentences, long ones in pieces, and which of them are such pieces."""
    found: list[str] = []
    cut: list[bool] = []
    for sentence in sentences(text):
        words = _WORD.findall(sentence)
        if len(words) <= _LONG:
            found.append(sentence)
            cut.append(False)
            continue
        # A piece ends behind the word with the least checksum, the last of equal ones, of each window.
        codes = [(zlib.crc32(x.strip().lower().encode("utf-8", "replace")) << 32) - i for i, x in enumerate(words)]
        ends = {-min(codes[i:i + _WINDOW]) % (1 << 32) + 1 for i in range(len(codes) - _WINDOW + 1)} | {len(words)}
        start = 0
        for end in sorted(ends):
            found.append("".join(words[start:end]))
            cut.append(True)
            start = end
    return found, cut


def spans(parts: list[str], cut: list[bool], least: int, words: int) -> list[dict]:
    """From each part on, the shortest run of at least ``least`` parts and ``words`` words, or more
    words if pieces of long sentences are among them. The last run reaches back from the end of the
    text. Case and white space don't count."""
    split = [x.lower().split() for x in parts]
    hashes = [hashlib.blake2b(" ".join(x).encode("utf-8", "replace"), digest_size=8).digest() for x in split]
    found: list[dict] = []
    end = size = n_cut = 0

    def short(n: int) -> bool:
        return n < least or size < (max(words, _PIECE_WORDS) if n_cut else words)

    def add(start: int, end: int) -> None:
        run = hashlib.blake2b(b"".join(hashes[start:end]), digest_size=8).digest()
        found.append({"span": int.from_bytes(run, "little", signed=True), "start": start, "sentences": end - start})

    for start in range(len(parts)):
        while end < len(parts) and short(end - start):
            size += len(split[end])
            n_cut += cut[end]
            end += 1
        if short(end - start):
            break
        add(start, end)
        size -= len(split[start])
        n_cut -= cut[start]
    if found and found[-1]["start"] + found[-1]["sentences"] < len(parts):
        start, size, n_cut = len(parts), 0, 0
        while start and short(len(parts) - start):
            start -= 1
            size += len(split[start])
            n_cut += cut[start]
        add(start, len(parts))
    return found


def drop_repeated_spans(docs: DataFrame, least: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """(doc_id, n_removed, text) for every row of ``docs`` (doc_id, text).

    Every run of consecutive sentences, or pieces of long ones, is hashed and looked for in the whole
    corpus. The first document with a run, by doc_id, keeps it; elsewhere, and where a document
    repeats itself, all sentences and pieces of the run are removed, ``n_removed`` in number. NULL ids come first. Rows with equal id and text count as one
    document and are treated alike. NULL and empty texts stay as they are.
    """
    def hashed(texts: pa.Array) -> pa.Array:
        parts = [pieces(x or "") for x in texts.to_pylist()]
        return pa.array([{"n_sentences": len(p), "spans": spans(p, cut, least, words)} for p, cut in parts], _SPANS)

    def rest(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array([x if not gone else "".join(s for i, s in enumerate(pieces(x)[0]) if i not in gone)
                         for x, gone in zip(texts.to_pylist(), (x and set(x) for x in removed.to_pylist()))], pa.string())

    key = F.xxhash64("text").alias("text_key")
    found = stored(docs.select("doc_id", key, arrow_udf(
        in_slices(hashed), "struct<n_sentences: int, spans: array<struct<span: bigint, start: int, sentences: int>>>")("text").alias("s"))
        .select("doc_id", "text_key", "s.*"), "spans")
    runs = found.select("doc_id", "text_key", F.inline("spans"))
    place = F.struct("doc_id", "text_key", "start")
    first = stored(runs.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where(~F.col("first").eqNullSafe(F.col("last"))).select("span", "first"), "repeated-spans")
    removed = (runs.join(first, "span").where(~place.eqNullSafe(F.col("first")))
               .select("doc_id", "text_key", F.explode(F.sequence("start", F.col("start") + F.col("sentences") - 1)).alias("i"))
               .groupBy("doc_id", "text_key").agg(F.collect_set("i").alias("removed")).alias("r"))
    texts = docs.select("doc_id", "text", key).alias("d")
    sizes = F.size(F.coalesce("removed", F.array().cast("array<int>"))).cast("long")
    return (texts.join(removed, F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (
                F.col("d.text_key") == F.col("r.text_key")), "left")
            .select("d.doc_id", sizes.alias("n_removed"), arrow_udf(in_slices(rest), "string")("text", "removed").alias("text")))
