"""Token ids of whole texts, quickly, for tokenizers that drop white space.

Such a tokenizer never joins characters across white space, so the ids of a
text are those of its chunks in a row.  Chunks repeat; each is tokenized once
per Python worker and remembered as packed ids.
"""

from __future__ import annotations

import re
import sys
from array import array

from tokenizers import Tokenizer, pre_tokenizers

CACHE_CHUNKS = 800_000

#: A chunk that is one word of Latin letters, with ASCII punctuation after it or not.
PLAIN = re.compile("([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)([!-/:-@\\[-`{-~]*)")
PROBES = ["word", "Eauouè", "ÜBER", "ñandú", "thanononor", "unwahrscheinlichkeit", "ǆ", "a"]
_loaded: dict[str, "ChunkTokenizer"] = {}


def _packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class _ByteLetters(dict):
    """Each character as the letters that stand for its UTF-8 bytes in a byte-level vocabulary."""

    def __init__(self):
        self.level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class ChunkTokenizer:
    """Packed little-endian unsigned 32-bit ids of texts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters, self.known, self.words = _ByteLetters(), {}, {}
        # plain words may skip normalizing and splitting if that gives the same ids
        self.direct = all(self._plain(w) == self._full(w) and self._full(w + ".") == self._full(w) + self._full(".") for w in PROBES)

    def _full(self, chunk: str) -> bytes:
        return _packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)

    def _plain(self, word: str) -> bytes:
        return _packed([t.id for t in self.model.tokenize(word.lower().translate(self.letters))])

    def _ids(self, chunk: bytes) -> bytes:
        """Ids of a chunk without white space."""
        text = chunk.decode("utf-8")
        if not self.direct or not (parts := PLAIN.fullmatch(text)) or not (word := parts[1].lower()).isalpha():
            return self._full(text)
        if (ids := self.words.get(word)) is None:
            ids = self.words[word] = self._plain(word)
        if end := parts[2]:
            if end not in self.words:
                self.words[end] = self._full(end)
            ids += self.words[end]
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; none for null and empty texts."""
        out = []
        for first in range(0, len(texts), 256):
            split = [(t or "").encode("utf-8", "replace").split() for t in texts[first:first + 256]]
            if len(self.known) > CACHE_CHUNKS:
                self.known.clear()
                self.words.clear()
            for chunk in set().union(*split).difference(self.known):
                self.known[chunk] = self._ids(chunk)
            out += [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]
        return out


def tokenizer(path: str) -> ChunkTokenizer:
    """The tokenizer of a file, kept for all tasks of a Python worker."""
    if path not in _loaded:
        _loaded[path] = ChunkTokenizer(path)
    return _loaded[path]
