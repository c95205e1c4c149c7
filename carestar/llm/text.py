"""Hashing of words and word sequences, vectorised over the bytes of a text.

Texts are handled as UTF-8 with A-Z lower-cased.  Every separator used here is
an ASCII character, so splitting bytes gives the same words as splitting text.
Hashes have 64 bits and depend on the bytes alone, never on the process.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte or code point of the first plane; others add their plane's number.
CODES = mix(np.arange(1, (1 << 16) + 1, dtype=np.uint64))


def _all_but(separators: list[int]) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[separators] = False
    return inside


#: Bytes of words that end only at ASCII white space.
SPACED = _all_but([0x20, *range(0x09, 0x0E)])
#: Bytes of words that hold letters and digits only (and anything outside ASCII).
ALNUM = _all_but([b for b in range(128) if not chr(b).isalnum()])


def lowered(text: str | None) -> np.ndarray:
    """The text's bytes with A-Z lower-cased; none for a null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)


def word_bounds(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends (exclusive)."""
    flags = np.zeros(len(data) + 2, bool)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[0::2], edges[1::2]


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        full = np.full(1 << (size - 1).bit_length(), _STEP, np.uint64)
        full[0] = 1
        _powers = np.multiply.accumulate(full)
        full[1:] = pow(_STEP, -1, 1 << 64)
        _inverses = np.multiply.accumulate(full)
    return _powers, _inverses


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes (or code points), from which ``span_hashes``
    hashes any stretch without reading it again."""
    powers, _ = _tables(len(data) + 1)
    if data.dtype == np.uint8:
        codes = CODES[data]
    else:
        codes = CODES[data & 0xFFFF]
        if data.max(initial=0) > 0xFFFF:
            codes = mix(codes + (data >> 16))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * powers[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each stretch of bytes, the same wherever the stretch stands."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: str | None, inside: np.ndarray = SPACED) -> np.ndarray:
    """One hash per word of the text, in order."""
    data = lowered(text)
    starts, ends = word_bounds(data, inside)
    return span_hashes(prefix_sums(data), starts, ends)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text counts as
    one run, and no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + words[k:len(words) - size + 1 + k]
    return mix(total + np.uint64(size))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct word runs of a text, sorted."""
    runs = np.sort(sequence_hashes(word_hashes(text), size))  # for so few numbers much faster than np.unique
    return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs
