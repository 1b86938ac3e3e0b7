"""Words of whole Arrow text columns as 64-bit hashes, computed over the raw UTF-8 bytes.

Two word definitions are in use. ``SPACED`` words are runs of bytes other than ASCII white
space; ``ALNUM`` words are runs of ASCII letters, digits and any non-ASCII character. Both
treat A-Z as a-z. A NULL or empty text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
SPACED = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_HASHED_BYTES = 1 << 17
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + len(bounds) - 2``; those of the i-th of them
    are ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after the other, and where each begins; NULLs are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, word_bytes: np.ndarray, chunk_bytes: int = 1 << 20) -> Iterator[Words]:
    """Hash the words of all texts, in chunks of whole texts of about ``chunk_bytes``.

    Hashing takes some 60 bytes for each byte of text, so it goes through a chunk in smaller parts.
    """
    parts: list[Words] = []
    size = 0
    for part, n_bytes in _hashed(texts, word_bytes, min(chunk_bytes, _HASHED_BYTES)):
        if parts and size + n_bytes > chunk_bytes:
            yield _together(parts)
            parts, size = [], 0
        parts.append(part)
        size += n_bytes
    if parts:
        yield _together(parts)


def _together(parts: list[Words]) -> Words:
    if len(parts) == 1:
        return parts[0]
    before = np.cumsum([0, *(len(p.hashes) for p in parts)])
    bounds = [p.bounds[:-1] + n for p, n in zip(parts, before)]
    return Words(parts[0].first, np.concatenate((*bounds, before[-1:])), np.concatenate([p.hashes for p in parts]))


def _hashed(texts: pa.Array, word_bytes: np.ndarray, chunk_bytes: int) -> Iterator[tuple[Words, int]]:
    data, offsets = utf8_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        bounds = offsets[first:last + 1] - offsets[first]
        yield Words(first, *_hash_words(data[offsets[first]:offsets[last]], bounds, word_bytes)), int(bounds[-1])
        first = last


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 0 on."""
    powers = np.full(n, base)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def _hash_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A word's hash is the sum of its bytes' codes times powers of an odd number, taken from
    one running sum over the chunk and shifted back to the word's start."""
    n = len(data)
    if not n:
        return np.zeros(len(bounds), np.int64), np.zeros(0, np.uint64)
    inside = word_bytes[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    powers = _powers(_MULTIPLIER, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers, out=sums[1:])
    return np.searchsorted(starts, bounds), mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts])


def in_slices(of: Callable[..., pa.Array], rows: int = 500) -> Callable[..., pa.Array]:
    """``of`` applied to some rows of a batch at a time, so that what it needs in between is small.
    What Arrow keeps of it goes back to the system, as the process lives on after its task."""
    @wraps(of)
    def whole(*columns: pa.Array) -> pa.Array:
        parts = [of(*(c.slice(i, rows) for c in columns)) for i in range(0, len(columns[0]), rows)]
        found = pa.concat_arrays(parts) if parts else of(*columns)
        parts.clear()
        pa.default_memory_pool().release_unused()
        return found
    return whole
