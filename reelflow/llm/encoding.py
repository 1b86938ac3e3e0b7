"""Fast encoding of many texts with a byte-level BPE tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np

_CACHED_WORDS = 600_000
# Marks that end a word; together they are one token of the split. An apostrophe may not be.
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")


def _byte_letters() -> dict[int, str]:
    """The byte-level alphabet: printable Latin-1 characters stand for their bytes, and the
    other bytes in turn get the characters from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(rest)}


_LETTERS = _byte_letters()


class _Irregular(Exception):
    """Two white space characters meet."""


class _Pieces(dict):
    """Ids of pieces of text, each encoded when first met."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(piece)
        return ids


class TextEncoder:
    """Ids of whole texts without special tokens; their names in a text are ordinary text.

    A byte-level tokenizer splits a text before each space that stands alone, so its ids are
    those of its words one after the other, and each distinct word is encoded once. With any
    other kind of tokenizer, texts are encoded as they are.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        parts = json.loads(tokenizer_json)
        split = parts.get("pre_tokenizer") or {}
        self._by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not parts.get("normalizer")
                         and parts["model"].get("type") == "BPE" and not parts["model"].get("dropout"))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenize = self._tokenizer.model.tokenize
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._marks = _Pieces(self._whole)
        self._starts = _Pieces(self._word)
        self._words = _Pieces(lambda word: self._word(word, " "))

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, word: str, space: str = "") -> bytes:
        """Ids of a word, with a space before it where ``space`` has one."""
        if word.isalpha():
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_LETTERS)
            tokens = self._tokenize(_LETTERS[32] + word if space else word)
            return array(self.dtype.char, [t.id for t in tokens]).tobytes()
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Irregular
        known = self._words if space else self._starts
        letters = word.rstrip(_MARKS)
        if letters.isalpha():
            return known[letters] + self._marks[word[len(letters):]]
        line, cut, rest = word.partition("\n")
        if cut and not line[-1:].isspace():
            return known[line] + self._marks["\n"] + self._starts[rest]
        return self._whole(space + word)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes of ``dtype``; a NULL is an empty text."""
        for text in texts:
            if not text or not self._by_word:
                yield self._whole(text or "")
                continue
            for known in (self._words, self._starts, self._marks):
                if len(known) > _CACHED_WORDS:
                    known.clear()
            first, *rest = text.split(" ")
            try:
                yield self._starts[first] + b"".join(map(self._words.__getitem__, rest))
            except _Irregular:
                yield self._whole(text)


def warm_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process, which knows the words of earlier tasks.

    Tasks get this package's code by value, so each has its own copy of this module. The encoder is
    kept with the ``tokenizers`` module, of which a process has only one.
    """
    import tokenizers

    last = getattr(tokenizers, "warm_encoder", None)
    if last is None or last[0] != tokenizer_json:
        last = tokenizers.warm_encoder = tokenizer_json, TextEncoder(tokenizer_json)
    return last[1]
