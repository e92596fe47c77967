"""Words of many texts as one code-point array, and their hashed character n-grams.

Texts are lower-cased and every run of word characters becomes a word between
single zeros, so an n-gram that holds a zero at one end is a prefix or suffix
of its word.  All work is on whole arrays; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
CHUNK_CHARS = 1_000_000


@cache
def _word_characters(digits: bool) -> np.ndarray:
    """For each code point: is it a letter (or, with ``digits``, a letter or digit)?"""
    test = str.isalnum if digits else str.isalpha
    return np.fromiter((test(chr(c)) for c in range(0x110000)), dtype=bool, count=0x110000)


class Words:
    """The words of ``texts``: ``doc`` has each word's text, ``grams`` (one row
    per n-gram size) the bucket at each position, or ``BUCKETS`` where the
    position starts no n-gram of a word; word w owns positions
    ``start[w]:start[w + 1]``."""

    def __init__(self, texts: list[str | None], digits: bool = False):
        lowered = [(t or "").lower() for t in texts]
        joined = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = _word_characters(digits)[joined]
        before = np.concatenate(([False], inside[:-1]))
        begins = np.flatnonzero(inside & ~before)
        text_ends = np.cumsum([len(t) + 1 for t in lowered])
        self.n_texts = len(texts)
        self.doc = np.searchsorted(text_ends, begins, side="right")
        letters = np.where(inside, joined, 0)[inside | before]
        padded = np.concatenate(([0], letters, np.zeros(max(SIZES), letters.dtype))).astype(np.uint32)
        blank = padded == 0
        self.start = np.append(np.flatnonzero(blank[: len(letters)]), len(letters)) if len(begins) else np.zeros(1, int)
        self.letters, self._padded = padded[: len(letters)], padded

    @cached_property
    def grams(self) -> np.ndarray:
        """Computed on first use: whole words are told apart without them."""
        count, padded = len(self.letters), self._padded
        blank = padded == 0
        grams = np.full((len(SIZES), count), BUCKETS, np.int32)
        for row, n in enumerate(SIZES):
            value = np.full(count, n, np.uint32)
            broken = np.zeros(count, bool)
            for k in range(n):
                value = (value ^ padded[k : k + count]) * np.uint32(0x01000193)
                value ^= value >> np.uint32(15)
                if 0 < k < n - 1:
                    broken |= blank[k : k + count]
            grams[row] = np.where(broken, BUCKETS, value % np.uint32(BUCKETS))
        return grams

    def __len__(self) -> int:
        return len(self.doc)

    def keys(self) -> np.ndarray:
        """One 64-bit hash per whole word."""
        if not len(self):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.letters)) - np.repeat(self.start[:-1], np.diff(self.start))
        with np.errstate(over="ignore"):
            power = np.cumprod(np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
            return np.add.reduceat((self.letters + np.uint64(7)) * power[place], self.start[:-1])

    def gram_counts(self) -> np.ndarray:
        """How many n-grams each word has."""
        if not len(self):
            return np.zeros(0)
        return np.add.reduceat((self.grams < BUCKETS).sum(axis=0), self.start[:-1]).astype(np.float32)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Per word, the sum of ``table`` over its n-grams.  The last row of
        ``table`` (index ``BUCKETS``) must be zero."""
        if not len(self):
            return np.zeros((0, *table.shape[1:]), table.dtype)
        total = table[self.grams[0]]
        for row in self.grams[1:]:
            total = total + table[row]
        return np.add.reduceat(total, self.start[:-1], axis=0)


def positions(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges ``start[i]:end[i]`` in order, and each one's i."""
    size = end - start
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + start[owner], owner


def by_size(rows: pd.DataFrame, column: str = "text", chars: int = CHUNK_CHARS) -> Iterator[pd.DataFrame]:
    """Consecutive slices of ``rows`` with about ``chars`` characters each, so
    that memory follows neither the batch nor the number of long texts."""
    filled = rows[column].str.len().fillna(0).to_numpy().cumsum()
    slices = (filled // chars).astype(int)
    cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(rows)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield rows.iloc[a:b]
