"""How many guesses a password costs, by its cheapest division into guessable parts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from math import log10

#: Words that people build passwords from, whatever language a text is in.
COMMON_WORDS = (
    "password pass word secret admin root user login welcome letmein qwerty monkey dragon master hello shadow "
    "sunshine princess football baseball summer winter spring autumn love test demo example changeme default guest "
    "token key access database server server mysql postgres oracle company office home work money coffee flower "
    "purple orange silver golden freedom whatever trustno michael jordan daniel thomas robert charlie super star "
    "blue green black white red cat dog fish the and you one two new old big my your our good bad day night").split()
#: Rows of a keyboard; a walk moves to a neighbour in its row.
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

_RANK = {word: rank for rank, word in enumerate(dict.fromkeys(COMMON_WORDS), start=1)}
#: Shortest and longest word that a value is divided into.
WORD_LENGTHS = 3, 32
_PLAIN = str.maketrans("013457@$!", "oleastasi")
_BESIDE = {pair for row in KEYBOARD_ROWS for a, b in pairwise(row) for pair in (a + b, b + a)}
_PART = log10(10)  # each further part multiplies the ways to combine them


def _alphabet(value: str) -> int:
    if all(c in "0123456789abcdef" for c in value.lower()):
        return 16 if any(c.isalpha() for c in value) else 10
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10))
    return sum(size for kind, size in kinds if any(map(kind, value))) + 33 * any(not c.isalnum() for c in value)


def _date(text: str) -> bool:
    """A year from 1900 to 2099, or a day and month with or without one, as digits."""
    if not text.isdigit():
        return False
    if len(text) == 4 and text[:2] in ("19", "20"):
        return True
    days = {8: ((text[:2], text[2:4], text[4:]), (text[6:], text[4:6], text[:4])), 6: ((text[:2], text[2:4], "20"), (text[4:], text[2:4], "20"))}
    return any(year[:2] in ("19", "20") and (1 <= int(a) <= 31 and 1 <= int(b) <= 12 or 1 <= int(b) <= 31 and 1 <= int(a) <= 12)
               for a, b, year in days.get(len(text), ()))


def common_rank(word: str) -> int:
    """Place of a word among the common ones, 0 if it isn't one."""
    return _RANK.get(word, 0)


def word_parts(value: str) -> set[str]:
    """Every part of a value that a dictionary could hold, as written and with look-alike digits read as letters."""
    shortest, longest = WORD_LENGTHS
    texts = {value.lower(), value.lower().translate(_PLAIN)}
    return {part for text in texts for start in range(len(text)) for end in range(start + shortest, min(len(text), start + longest) + 1)
            if (part := text[start:end]).isalpha()}


def guesses(value: str, rank_of: Callable[[str], int] = common_rank) -> float:
    """Power of ten of the guesses that find ``value``; 0 for an empty one.

    ``rank_of`` tells how many words of the dictionary are tried up to a given
    one, 0 if it doesn't hold that word.

    ``best[i]`` is the cheapest way to guess the first ``i`` characters.  The
    last part is a common word (in any case, with look-alike digits), a date,
    one character repeated, a keyboard walk, or characters tried one by one.
    """
    each = log10(max(2, _alphabet(value)))
    plain, lower = value.lower().translate(_PLAIN), value.lower()
    best = [0.0] * (len(value) + 1)
    open_brute = [0.0] * (len(value) + 1)  # cheapest way that ends in a span of single tries
    before = [0.0] * (len(value) + 1)  # cheapest way to come to a further part
    repeat = walk = 0
    for end in range(1, len(value) + 1):
        open_brute[end] = each + min(open_brute[end - 1], before[end - 1])
        options = [open_brute[end]]
        repeat = repeat + 1 if end > 1 and value[end - 1] == value[end - 2] else 1
        walk = walk + 1 if end > 1 and lower[end - 2:end] in _BESIDE else 1
        if repeat > 2:
            options.append(before[end - repeat] + each + log10(repeat))
        if walk > 2:
            options.append(before[end - walk] + log10(40 * walk))
        for start in range(max(0, end - WORD_LENGTHS[1]), end - WORD_LENGTHS[0] + 1):
            rank = rank_of(lower[start:end]) or 4 * rank_of(plain[start:end])
            if rank:
                cased = 1 if value[start:end].islower() else 2
                options.append(before[start] + log10(rank * cased + 1))
        options += [before[end - size] + log10(40_000 if size > 4 else 200)
                    for size in (4, 6, 8) if size <= end and _date(value[end - size:end])]
        best[end] = min(options)
        before[end] = best[end] + _PART
    return best[-1]
