"""Reading words behind leetspeak, spacing and repeated letters.

A disguised word is a noisy copy of a plain one.  Each character stands for
one of a few letters, or for none; a character model of ordinary text decides
which reading is the likeliest.  Where letters are spaced out, the commonness
of words decides which gaps end a word.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache, cached_property
from math import log

import numpy as np

from peerlens.llm.texts import lower_ascii

#: Letters that a character can stand for, besides itself.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "*": "aeiou"}
_SYMBOLS = 28  # space, a to z, any other letter
_DROPPED = 4.0  # cost of a sign that could be a letter but stands for nothing
_LONGEST_KEPT = 64  # readings of longer words aren't remembered
_SPACED = re.compile(rb"(?<![a-z0-9\x80-\xff])(?:[a-z0-9@$!]|[\xc2-\xf4][\x80-\xbf]+)"
                     rb"(?:[ ._-](?:[a-z0-9@$!*]|[\xc2-\xf4][\x80-\xbf]+)){3,}(?![a-z0-9\x80-\xff])")
_LETTERS = re.compile(rb"[a-z\x80-\xff]*")
_REPEATED = re.compile(r"(.)\1\1")
_NEW_LETTER = log(10)  # cost of each letter of a word that isn't known
_SPLIT = bytes.maketrans(b".,;:?\"()\t\n\r\x0b\x0c", b" " * 13)
_EDGES = b"*#%&$!|+'-_=~<>[]{}/\\^`@"


def _symbol_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    table[128:] = 27
    return table


_SYMBOL = _symbol_table()


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each three characters follow one another, as counts by code."""
    codes = _SYMBOL[np.frombuffer(b" " + text + b" ", np.uint8)]
    if len(codes) < 3:
        return np.zeros(_SYMBOLS**3, np.int64)
    return np.bincount((codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:], minlength=_SYMBOLS**3)


class Reader:
    """Finds the likeliest plain words of a text under a character model."""

    def __init__(self, counts: np.ndarray, common: dict[bytes, int] | None = None) -> None:
        self.counts = counts
        self.common = common or {}
        self._known: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return {"counts": self.counts, "common": self.common, "_known": {}}

    @cached_property
    def _cost(self) -> list[float]:
        table = self.counts.reshape(-1, _SYMBOLS) + 0.5
        return (-np.log(table / table.sum(axis=1, keepdims=True))).ravel().tolist()

    def words(self, text: bytes) -> set[bytes]:
        """The distinct words of a text in lower case, disguised ones as they read."""
        text = lower_ascii(text)
        found = set()
        for word in set(text.translate(_SPLIT).split(b" ")):
            core = word if word.isalpha() else word.strip(_EDGES)
            found.add(self.read(core))
        for spaced in _SPACED.findall(text):
            found.update(self.divided(self.read(re.sub(rb"[ ._-]", b"", spaced))))
        found.discard(b"")
        return found

    def read(self, word: bytes) -> bytes:
        """The plain form of one word; words of letters without long repeats stay as they are."""
        if word.isdigit() or _LETTERS.fullmatch(word) and not _REPEATED.search(word.decode()):
            return word
        if len(word) > _LONGEST_KEPT:
            return self._decode(word.decode()).encode()
        if word not in self._known:
            if len(self._known) > 100_000:
                self._known.clear()
            self._known[word] = self._decode(word.decode()).encode()
        return self._known[word]

    @cached_property
    def _word_costs(self) -> tuple[dict[str, float], int, float]:
        """What each common word costs, the length of the longest, and what starting an unknown one costs."""
        total = sum(self.common.values()) + 1
        costs = {word.decode(): log(total / n) for word, n in self.common.items()}
        return costs, max(map(len, costs), default=0), log(total)

    def divided(self, letters: bytes) -> list[bytes]:
        """The likeliest words that follow one another in ``letters`` without gaps; letters between known words are one word."""
        text = letters.decode()
        costs, longest, new = self._word_costs
        best, opened = [(0.0, 0)], (0.0, 0)  # cost and start of the last word; cheapest unknown word so far
        for end in range(1, len(text) + 1):
            start = (best[end - 1][0] + new, end - 1)
            opened = min(opened, start) if end > 1 else start
            opened = (opened[0] + _NEW_LETTER, opened[1])
            known = [(best[at][0] + costs[text[at:end]], at) for at in range(max(0, end - longest), end) if text[at:end] in costs]
            best.append(min([opened, *known]))
        words, end = [], len(text)
        while end:
            start = best[end][1]
            words.append(text[start:end].encode())
            end = start
        return words[::-1]

    def _decode(self, word: str) -> str:
        """Viterbi search through the readings; a state is the last two letters."""
        runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", word, re.DOTALL)]
        if sum(n for c, n in runs if c.isalpha()) * 3 < len(word):
            return word  # mostly digits or signs: a number or a code
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for character, times in runs:
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            readings = _readings(character, times)
            for (a, b), (cost, so_far) in best.items():
                for reading, symbols, own in readings:
                    x, y, total = a, b, cost + own
                    for z in symbols:
                        total += self._cost[(x * _SYMBOLS + y) * _SYMBOLS + z]
                        x, y = y, z
                    if (x, y) not in reached or total < reached[x, y][0]:
                        reached[x, y] = (total, (so_far, reading))
            best = reached
        path = min((cost + self._cost[(a * _SYMBOLS + b) * _SYMBOLS], (a, b)) for (a, b), (cost, _) in best.items())[1]
        parts, rest = [], best[path][1]
        while rest:
            rest, reading = rest
            parts.append(reading)
        return "".join(reversed(parts))


@cache
def _readings(character: str, times: int) -> list[tuple[str, list[int], float]]:
    """What a character that comes so many times can stand for, as text and symbols, and what that costs."""
    letters = character if character.isalpha() or not character.isascii() else LOOKALIKES.get(character, "")
    texts = [(letter * n, 0.0) for letter in letters for n in sorted({min(times, 2), 1 if times > 2 else min(times, 2)})]
    if character.isascii() and not character.isalnum():
        texts.append(("", _DROPPED * times if letters else 0.0))
    return [(text, _SYMBOL[np.frombuffer(text.encode(), np.uint8)].tolist(), cost) for text, cost in texts]


def plain_words(text: bytes) -> Counter:
    """How often each word of letters occurs in a text, in lower case."""
    seen = Counter(lower_ascii(text).translate(_SPLIT).split(b" "))
    return Counter({word: n for word, n in seen.items() if word and len(word) <= _LONGEST_KEPT and _LETTERS.fullmatch(word)})
