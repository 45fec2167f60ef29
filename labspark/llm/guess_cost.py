"""How many guesses a password takes, by the cheapest way to put it together.

A value is cut into common words, dates, repeats, keyboard walks and brute-force
spans.  Costs are decimal logarithms of guesses, so the cheapest segmentation is
a shortest path from the first character to the last.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

#: Words that people put into passwords, the commonest first.
COMMON_WORDS = (
    "password pass admin welcome login user test guest root master secret love dragon monkey sunshine princess "
    "football baseball shadow super summer winter spring autumn hello freedom whatever trust letmein changeme default "
    "example sample demo temp temporary token key api server database oracle mysql public private secure company "
    "office home family money computer internet service system manager access please thanks your the and"
).split()
#: Rows of a keyboard; runs along a row, in either direction, are cheap to guess.
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)\d{1,2}\1\d{1,2})?|\d{1,2}([-/.])\d{1,2}\2(?:19|20)?\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
_BRUTE = 1.0  # ten guesses a character
_NEW_PART = math.log10(2)
_STEPS = {a + b for row in KEYBOARD_ROWS for r in (row, row[::-1]) for a, b in zip(r, r[1:])}


#: Longest word that a part is looked up as.
_LONGEST = 20


def word_costs(words: Iterable[str]) -> dict[str, float]:
    """Decimal logarithm of the guesses that each word takes, the commonest word first."""
    costs: dict[str, float] = {}
    for word in words:
        costs.setdefault(word, math.log10(len(costs) + 2))
    return costs


COMMON_COSTS = word_costs(COMMON_WORDS)


def _parts(value: str, words: dict[str, float]):
    """(start, end, cost) of every cheap part."""
    lower = value.lower()
    for text, extra in ((lower, 0.0), (lower.translate(_LOOKALIKES), 0.5)):
        for i in range(len(text)):
            for j in range(i + 3, min(len(text), i + _LONGEST) + 1):
                if (rank := words.get(text[i:j])) is not None:
                    yield i, j, rank + extra + (0.3 if value[i:j] != lower[i:j] else 0)
    for i in range(len(value)):
        if m := _DATE.match(value, i):
            yield i, m.end(), 4.5 if m.end() - i > 4 else 2.1
    for m in _REPEAT.finditer(value):
        yield m.start(), m.end(), len(m[1]) * _BRUTE + math.log10((m.end() - m.start()) / len(m[1]))
    start = 0
    for i in range(1, len(lower) + 1):
        if i == len(lower) or lower[i - 1 : i + 1] not in _STEPS:
            if i - start >= 3:
                yield start, i, 1.7 + math.log10(i - start)
            start = i


def guess_cost(value: str, words: dict[str, float] = COMMON_COSTS) -> float:
    """Decimal logarithm of the guesses that ``value`` takes, given the cost of each word; 0 for an empty value."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _parts(value, words):
        ending.setdefault(end, []).append((start, cost))
    best, brute = [0.0], [math.inf]  # cheapest cost up to here; the same, ending inside a brute-force span
    for j in range(1, len(value) + 1):
        brute.append(min(brute[j - 1], best[j - 1] + _NEW_PART) + _BRUTE)
        best.append(min([brute[j], *(best[i] + _NEW_PART + cost for i, cost in ending.get(j, ()))]))
    return best[-1]
