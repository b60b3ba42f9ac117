"""Encoding by text units: each distinct unit is encoded once and looked up afterwards.

A text is cut at single spaces between two characters that are not white space. No token of the tokenizers used here
spans such a place, so the units' tokens in order are the text's tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

CUT = re.compile(r"(?<!\s) (?!\s)")
#: White space other than blanks and newlines; without it, and without blanks beside each other or a newline, every
#: blank is a cut.
RARE_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

#: Units that a cache holds at most, and characters for each of them; it starts anew beyond that.
MOST_UNITS, UNIT_CHARS = 1 << 20, 32

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the slices' items, one slice after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def cut_units(text: str) -> list[str]:
    if text[:1] == " " or text[-1:] == " " or "  " in text or " \n" in text or "\n " in text or RARE_SPACE.search(text):
        return CUT.split(text)
    return text.split(" ")


class UnitEncoder:
    """Encodes texts with ``encode``, which takes units and returns all their token ids and how many each has."""

    vocabulary = 1 << 32  # ids are below this

    def __init__(self, encode: Encode, most_units: int = MOST_UNITS):
        self.encode_units = encode
        self.most_units = most_units
        self.forget()

    def forget(self) -> None:
        self.first: dict[str, int] = {}  # units that start a text
        self.later: dict[str, int] = {}  # units after a space, which belongs to them
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 14, dtype=np.int64)
        self.lengths = np.zeros(1 << 14, dtype=np.int64)
        self.used = self.units = self.chars = 0

    def learn(self, known: dict[str, int], units: list[str], lead: str) -> None:
        ids, lengths = self.encode_units([lead + unit for unit in units])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while self.units + len(units) > len(self.starts):
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
            self.lengths = np.concatenate((self.lengths, np.zeros_like(self.lengths)))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[self.units : self.units + len(units)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[self.units : self.units + len(units)] = lengths
        known.update(zip(units, range(self.units, self.units + len(units))))
        self.used, self.units, self.chars = (
            self.used + len(ids), self.units + len(units), self.chars + sum(map(len, units))
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and how many each text has."""
        if self.units > self.most_units or self.chars > self.most_units * UNIT_CHARS:
            self.forget()
        units: list[str] = []
        heads = np.zeros(len(texts), dtype=np.int64)
        for k, text in enumerate(texts):
            heads[k] = len(units)
            units += cut_units(text)
        openers = [units[k] for k in heads.tolist()]
        if new := [unit for unit in dict.fromkeys(openers) if unit not in self.first]:
            self.learn(self.first, new, "")
        found = list(map(self.later.get, units))
        if missing := [k for k, i in enumerate(found) if i is None]:
            self.learn(self.later, list(dict.fromkeys([units[k] for k in missing])), " ")
            for k in missing:
                found[k] = self.later[units[k]]
        which = np.fromiter(found, dtype=np.int64, count=len(units))
        which[heads] = [self.first[unit] for unit in openers]
        lengths = self.lengths[which]
        counts = np.add.reduceat(lengths, heads) if len(texts) else heads
        return self.ids[gather(self.starts[which], lengths)], counts
