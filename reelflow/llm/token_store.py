"""Token ids of documents in binary shards with a minimal perfect hash index.

A shard holds documents of one range of keys, in ascending order of the key:

    ids of all documents, end id included, as little-endian unsigned integers
    first     int64   n + 1 positions: document i has the ids first[i] to first[i + 1]
    keys      int64   n keys
    levels    uint64  bits of the hash levels
    ranks     int64   number of bits set before each word of ``levels``
    slots     uint32  number of the first document of the key with this hash
    prints    uint32  fingerprint of that key
    footer    JSON with the place and type of each part, its length in the last 8 bytes

The hash function gives the m distinct keys of a shard the numbers 0 to m - 1. Each level is a bit
array of twice as many bits as there are keys left; a key that no other key meets there sets its
bit and gets its rank, the others go on to the next level. A look-up thus reads a few bits, one
slot and the ids, whatever the size of the shard; the fingerprint tells keys that are not there.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.encoding import warm_encoder
from reelflow.llm.storage import open_store
from reelflow.llm.words import mix

END_ID = 0
_LEVELS = 40
_SEEDS = mix(np.arange(1, _LEVELS + 2, dtype=np.uint64))
_SHARDS = "path string, shard long, documents long, tokens long, low long, high long"


def build_index(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Minimal perfect hash of the distinct values of sorted ``keys`` (module docstring)."""
    distinct, first = np.unique(keys, return_index=True)
    hashes = mix(distinct.astype(np.uint64) ^ _SEEDS[-1])
    left, levels, sizes = np.arange(len(distinct)), [], []
    found = np.zeros(len(distinct), np.int64)
    before = 0
    while len(left):
        bits = -(-2 * len(left) // 64) * 64
        at = _position(hashes[left], len(levels), bits)
        alone = np.bincount(at, minlength=bits) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(bits)
        placed = alone[at]
        found[left[placed]] = before + at[placed]
        left, before = left[~placed], before + bits
    words = np.concatenate([np.zeros(0, "<u8"), *levels])
    ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
    numbers = _rank(words, ranks, found)
    slots, prints = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    slots[numbers], prints[numbers] = first, hashes >> np.uint64(32)
    return {"levels": words, "ranks": ranks, "slots": slots, "prints": prints, "sizes": np.array(sizes, np.int64)}


def _position(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(hashes ^ _SEEDS[min(level, _LEVELS)] ^ np.uint64(level)) % np.uint64(bits)).astype(np.int64)


def _rank(words: np.ndarray, ranks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    below = words[bits >> 6] & ((np.uint64(1) << (bits & 63).astype(np.uint64)) - np.uint64(1))
    return ranks[bits >> 6] + np.bitwise_count(below)


def find(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Number of the first document of each key, -1 for keys that the shard doesn't hold."""
    hashes = mix(np.asarray(keys, np.int64).astype(np.uint64) ^ _SEEDS[-1])
    out, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(index["sizes"].tolist()):
        at = before + _position(hashes[left], level, bits)
        here = (index["levels"][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
        number = _rank(index["levels"], index["ranks"], at[here])
        same = index["prints"][number] == hashes[left[here]] >> np.uint64(32)
        out[left[here][same]] = index["slots"][number[same]]
        left, before = left[~here], before + bits
    return out


def write_shards(docs: DataFrame, folder: str, tokenizer_json: str) -> DataFrame:
    """Encode the ``text`` of all ``docs``, write the shards and return their list.

    Rows are laid out by ascending ``doc_id``; those of NULL come first and can be read in order but
    not looked up by key. Rows of equal ids stay together in a shard unless they are too many for
    one. The list is a Parquet table, written last: it names the files of finished tasks only, so
    files of lost or repeated tasks are never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/shard-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        encoder, keys, lengths = warm_encoder(tokenizer_json), [], []
        end, width = np.array([END_ID], encoder.dtype).tobytes(), encoder.dtype.itemsize
        with store.open_output_stream(path) as out:
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.slice(start, 500)
                    keys.append(part["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False))
                    for ids in encoder.encode(part["text"].to_pylist()):
                        lengths.append(len(ids) // width + 1)
                        out.write(ids + end)
            if not keys:
                return
            keys = np.concatenate(keys).astype("<i8")
            parts = {"first": np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), "keys": keys, **build_index(keys)}
            footer, at = {"ids": [0, sum(lengths), encoder.dtype.str]}, out.tell()
            for name, values in parts.items():
                out.write(values.tobytes())
                footer[name] = [at, len(values), values.dtype.str]
                at = out.tell()
            text = json.dumps(footer).encode()
            out.write(text + len(text).to_bytes(8, "little"))
        yield pa.RecordBatch.from_pylist([{
            "path": path, "shard": task.partitionId(), "documents": len(keys), "tokens": int(sum(lengths)),
            "low": int(keys[0]), "high": int(keys[-1])}])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    shards = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    shards.mapInArrow(write, _SHARDS).write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(_SHARDS).parquet(f"{folder}/shards")


class Shard:
    """Read access to one file."""

    def __init__(self, folder: str, path: str):
        self._file = open_store(folder)[0].open_input_file(path)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "little")
        self._parts = json.loads(self._file.read_at(length, size - 8 - length))
        self.index = {name: self.part(name) for name in ("levels", "ranks", "slots", "prints", "sizes")}
        self.first = self.part("first")

    def part(self, name: str, start: int = 0, end: int | None = None) -> np.ndarray:
        at, length, kind = self._parts[name]
        kind, end = np.dtype(kind), length if end is None else end
        return np.frombuffer(self._file.read_at((end - start) * kind.itemsize, at + start * kind.itemsize), kind)

    def ids(self, document: int) -> np.ndarray:
        return self.part("ids", int(self.first[document]), int(self.first[document + 1]))

    def look_up(self, key: int) -> np.ndarray | None:
        """Ids of the first document with this key, or None."""
        document = int(find(self.index, np.array([key]))[0])
        return None if document < 0 else self.ids(document)


def read_shards(shards: DataFrame, folder: str, block: int = 4 << 20) -> DataFrame:
    """Documents from the files, found through the index: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    lowest = np.iinfo(np.int64).min

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            shard = Shard(folder, row["path"])
            keys = shard.part("keys")
            place = np.arange(len(keys))
            # Rows of equal keys follow the first of them, which the index names.
            number = find(shard.index, keys) + place - np.maximum.accumulate(
                np.where(np.concatenate(([True], keys[1:] != keys[:-1])), place, 0))
            first, last = shard.first[number], shard.first[number + 1]
            crcs, done = np.zeros(len(keys), np.int64), 0
            while done < len(keys):
                until = max(done + 1, int(np.searchsorted(last, first[done] + block, "right")))
                ids = shard.part("ids", int(first[done]), int(last[until - 1])).astype("<u4")
                for i in range(done, until):
                    crcs[i] = zlib.crc32(ids[first[i] - first[done]:last[i] - first[done]])
                done = until
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64(), mask=keys == lowest), pa.array(row["offset"] + first, pa.int64()),
                 pa.array(last - first, pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One short row per file: the sums over all files before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    return (placed.repartition(F.col("shard")).drop("shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def look_up(shards: DataFrame, folder: str, keys: list[int]) -> dict[int, np.ndarray]:
    """Ids of the documents with the given keys; keys that no document has are left out. Each key
    opens only the files whose range holds it."""
    found: dict[int, np.ndarray] = {}
    for key in keys:
        for row in shards.where((F.col("low") <= key) & (F.col("high") >= key)).orderBy("shard").collect():
            ids = Shard(folder, row.path).look_up(key)
            if ids is not None:
                found[key] = ids
                break
    return found


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON file as text; tasks get it with their code."""
    store, inside = open_store(path)
    with store.open_input_stream(inside) as file:
        return file.read().decode()
