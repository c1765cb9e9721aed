"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from peerlens.llm.texts import collapse_blanks, lower_ascii

#: Words that a worker process remembers; further ones are encoded each time.
REMEMBERED_WORDS = 250_000
_LONGEST_REMEMBERED = 64
_CLOSING = b".,;:!?"


def _letters() -> dict[int, str]:
    """Lower-case Latin letters as a byte-level vocabulary writes them."""
    level = ByteLevel(add_prefix_space=False, use_regex=False)
    latin = [chr(code) for code in range(ord("a"), 0x180)]
    return {ord(c): level.pre_tokenize_str(c)[0][0] for c in latin if c.isalpha() and c.islower()}


class WordIds(dict):
    """Word to its ids as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that lower-case their input, never let a token
    span white space and never join letters with other characters: there a
    text's ids are those of its words in order.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _letters()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_CLOSING)
        if stem and len(stem) < len(word) and stem.decode()[-1].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = np.array(self._encode(word.decode()), "<u4").tobytes()
        if len(self) < REMEMBERED_WORDS and len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _encode(self, word: str) -> list[int]:
        if len(word) <= _LONGEST_REMEMBERED and self._letters.keys() >= set(map(ord, word)):
            # plain letters pass normalising and splitting as they are
            return [token.id for token in self._model.tokenize(word.translate(self._letters))]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        if b"\xcc" not in text and b"\xcd" not in text:
            # without combining marks the order of composing and lower-casing doesn't matter
            text = lower_ascii(text)
        words = collapse_blanks(text).strip(b" ")
        return b"".join(map(self.__getitem__, words.split(b" "))) if words else b""


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One table for all tasks of a worker process."""
    return WordIds(path)
