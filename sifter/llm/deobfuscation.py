"""Restoring disguised words: a noisy channel over a character language model.

A writer hides a word by putting digits or marks for letters, spacing letters
out or repeating them. Each observed character opens the letters it may stand
for, each at a cost; the cheapest path through that lattice, under a model of
which letters follow which, is the restored word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from sifter.llm.textbytes import LOWER_CASE, WHITE_SPACE, word_spans

#: Letters that a digit or mark may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h",
}
SUBSTITUTE_COST, DROP_COST, REPEAT_COST, SPACER_COST = 1.0, 9.0, 3.0, 0.2
SPACERS = " .-_*~"
#: The letters a to z are 1 to 26; 0 is the edge of a word and 27 any other letter.
LETTERS = 28
CODE = np.array([b - 96 if 97 <= b <= 122 else 27 if b >= 128 else 0 for b in LOWER_CASE], np.int64)
_LETTER = CODE > 0
_SIGN = np.array([chr(b) in STANDS_FOR for b in range(256)])
_SPACER = np.array([chr(b) in SPACERS for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
#: Signs that more often stand around a word than in it.
AROUND = "!("
#: So many single letters in a row are one spaced-out word.
SPACED_LETTERS = 3


def letter_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each letter follows each two before it, over the words of a slab."""
    codes = CODE[data]
    codes = np.insert(codes, np.repeat(offsets[1:-1], 2), 0)
    codes = np.concatenate([[0, 0], codes, [0]])
    before, last, now = codes[:-2], codes[1:-1], codes[2:]
    use = (last > 0) | (now > 0)
    before = np.where(last == 0, 0, before)
    return np.bincount((before[use] * LETTERS + last[use]) * LETTERS + now[use], minlength=LETTERS**3)


class Deobfuscator:
    """Restores disguised words under letter counts."""

    def __init__(self, counts: np.ndarray) -> None:
        counts = counts.reshape(LETTERS, LETTERS, LETTERS).astype(float)
        pair = (counts.sum(axis=0) + 0.1) / (counts.sum(axis=(0, 2)) + 0.1 * LETTERS)[:, None]
        costs = -np.log((counts + 5 * pair) / (counts.sum(axis=2, keepdims=True) + 5))
        self.costs = costs.tolist()
        self.restore = lru_cache(maxsize=100_000)(self._restore)
        self.readings = lru_cache(maxsize=100_000)(self._readings)

    def _readings(self, observed: str) -> tuple[str, ...]:
        """What a lower-cased string may say: with repeated letters as one or as written, with signs around it or without."""
        found = {self._restore(s, joined) for s in {observed, observed.strip(AROUND)} for joined in {True, s.isalpha()}}
        return tuple(sorted(found - {"", observed}))

    def _restore(self, observed: str, joined: bool = True) -> str:
        """The likeliest word behind a lower-cased string; unless ``joined``, all signs and repeated letters count."""
        paths = {(0, 0): (0.0, None)}  # by the last two letters: cost, and the letters linked backwards
        for char in observed:
            code = ord(char) - 96 if "a" <= char <= "z" else 27 if ord(char) >= 128 else 0
            choices = [(code, 0.0, char)] if code else [
                (ord(c) - 96, SUBSTITUTE_COST, c) for c in STANDS_FOR.get(char, "")]
            following: dict = {}
            for (before, last), (cost, letters) in paths.items():
                steps = [((last, to), cost + extra + self.costs[before][last][to], (letters, c)) for to, extra, c in choices]
                if not code and (joined or char in SPACERS or not choices):  # a mark may be no letter at all
                    steps.append(((before, last), cost + (SPACER_COST if char in SPACERS else DROP_COST), letters))
                if joined and last and any(to == last for to, _, _ in choices):  # or the last letter, said again
                    steps.append(((before, last), cost + REPEAT_COST, letters))
                for state, total, path in steps:
                    if state not in following or total < following[state][0]:
                        following[state] = (total, path)
            paths = following
        end = min(paths, key=lambda state: paths[state][0] + self.costs[state[0]][state[1]][0])
        letters = paths[end][1]
        word = []
        while letters:
            letters, char = letters
            word.append(char)
        return "".join(reversed(word))

    def restored(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The words of a lower-cased slab that look disguised, restored, and the text each is in."""
        starts, ends, texts = disguised_spans(data, offsets)
        words = [self.readings(data[s:e].tobytes().decode(errors="replace")) for s, e in zip(starts, ends)]
        return [w for found in words for w in found], np.repeat(texts, [len(found) for found in words])


def disguised_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text) of words with a sign for a letter, a letter said again, a mark between letters, or letters spaced out."""
    starts, ends, texts = word_spans(~WHITE_SPACE[data], offsets)
    if not len(starts):
        return starts, ends, texts
    letter, sign = _LETTER[data], _SIGN[data]
    again, parted = np.zeros((2, len(data)), bool)
    again[1:] = letter[1:] & (data[1:] == data[:-1])
    parted[2:] = (letter | sign)[2:] & _SPACER[data[1:-1]] & (letter | sign)[:-2]

    def has(what: np.ndarray, width: int = 1) -> np.ndarray:
        """How often each word has what ends at a byte and is so many bytes wide."""
        seen = np.concatenate([[0], np.cumsum(what)])
        return seen[ends] - seen[np.minimum(starts + width - 1, ends)]

    letters = has(letter)
    signs = has(sign)
    flagged = (letters > 0) & (ends - starts > 1) & (signs + has(again, 2) + has(parted, 3) > 0)

    # One letter, digit or other sign, perhaps with a mark beside it.
    single = (ends - starts <= 2) & ((letters + signs == 1) | (letters + has(_DIGIT[data]) == 1))
    first = np.flatnonzero(single & np.r_[True, ~single[:-1] | (texts[1:] != texts[:-1])])
    last = np.flatnonzero(single & np.r_[~single[1:] | (texts[1:] != texts[:-1]), True])
    seen = np.concatenate([[0], np.cumsum(letters)])
    long = (last - first + 1 >= SPACED_LETTERS) & (seen[last + 1] > seen[first])
    return (np.concatenate([starts[flagged], starts[first[long]]]), np.concatenate([ends[flagged], ends[last[long]]]),
            np.concatenate([texts[flagged], texts[first[long]]]))
