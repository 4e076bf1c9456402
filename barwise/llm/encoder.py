"""Token ids of whole texts from a word-level BPE file, with words encoded once per worker."""

from __future__ import annotations

import json
import os
import unicodedata

import regex
from pyspark import SparkFiles

#: Words remembered per worker before the memory is emptied.
MAX_WORDS = 400_000

#: Control characters, and letters whose lower case depends on their neighbours or has two characters:
#: such texts, and those that may hold special tokens, go through the tokenizer as they are.
_UNUSUAL = regex.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f\u0130\u03a3]")

_OPEN: dict[str, WordEncoder] = {}


class WordEncoder(dict):
    """Maps a lower-case word between white space to its ids, as little-endian 32-bit numbers.

    Valid for tokenizers that put text into NFC and lower case, split it by a
    pattern that keeps runs of letters whole and drops white space, and merge
    bytes inside each part.  The pattern is read from the vocabulary file.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts_of = regex.compile(split).findall
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.tokenize = self.tokenizer.model.tokenize
        self.ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        if word.isalpha():
            symbols = word if word.isascii() else self.to_bytes(word)[0][0]
            found = b"".join([self.ids[t.id] for t in self.tokenize(symbols)])
        else:
            parts = self.parts_of(word)
            found = b"".join([self[p] for p in parts]) if len(parts) > 1 else self._plainly(word)
        self[word] = found
        return found

    def _plainly(self, part: str) -> bytes:
        return b"".join([self.ids[i] for i in self.tokenizer.encode(part, add_special_tokens=False).ids])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null, empty and blank texts."""
        if not text:
            return b""
        if "<|" in text or _UNUSUAL.search(text):
            return self._plainly(text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return b"".join(map(self.__getitem__, text.lower().split()))


def encoder(name: str) -> WordEncoder:
    """The encoder of a file that the session distributed with ``addFile``, opened once per worker."""
    path = SparkFiles.get(os.path.basename(name))
    if path not in _OPEN:
        _OPEN[path] = WordEncoder(path)
    return _OPEN[path]
