"""Hashed n-gram indicators of a text: which n-grams it holds, not how often."""

from __future__ import annotations

import numpy as np

from carestar.llm.text import SPACED, lowered, prefix_sums, sequence_hashes, span_hashes, word_bounds


class Indicators:
    """Maps a text to the sorted numbers (below 2 ** bits) of its distinct n-grams:
    runs of 1 to ``words`` words, runs of ``letters`` bytes, the first ``stems`` bytes
    of longer words, and one number each for any word that stands twice or three times
    in a row.  An empty text has none."""

    def __init__(self, words: int, letters: tuple[int, ...] = (), stems: tuple[int, ...] = (), bits: int = 18):
        self.words, self.letters, self.stems, self.bits = words, letters, stems, bits
        self._seen = np.zeros(1 << bits, bool)

    def __call__(self, text: str | None) -> np.ndarray:
        data = lowered(text)
        sums = prefix_sums(data)
        starts, ends = word_bounds(data, SPACED)
        words = span_hashes(sums, starts, ends)
        for size in range(1, self.words + 1):
            self._mark(sequence_hashes(words, size))
        for size in self.letters:
            at = np.arange(max(0, len(data) - size + 1))
            self._mark(span_hashes(sums, at, at + size))
        for size in self.stems:
            at = starts[ends - starts > size]
            self._mark(span_hashes(sums, at, at + size))
        again = words[1:] == words[:-1]
        self._seen[0] |= again.any()
        self._seen[1] |= (again[1:] & again[:-1]).any()
        found = np.flatnonzero(self._seen).astype(np.int32)
        self._seen[found] = False
        return found

    def _mark(self, hashes: np.ndarray) -> None:
        self._seen[hashes >> np.uint64(64 - self.bits)] = True
