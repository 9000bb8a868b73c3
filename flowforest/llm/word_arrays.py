"""Words of many texts as NumPy arrays: where they stand, and a 64-bit hash of each.

Words are runs of bytes other than the space and the ASCII control white space.
A hash is a polynomial of the word's bytes modulo 2**64, read off one running
sum over all texts, so no step loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowforest.llm.corpus import text_slices

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, upto: int) -> np.ndarray:
    if len(_powers[base]) < upto:
        table = np.full(upto, base)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:upto]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """``ends[i]`` is the number of words in the first i texts."""

    hashes: np.ndarray
    ends: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    stops: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words within a text, and their ends by text."""
        counts = np.maximum(np.diff(self.ends) - length + 1, 0)
        if len(self.hashes) < length:
            return np.empty(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
        size = len(self.hashes) - length + 1
        total = np.zeros(size, np.uint64)
        for i in range(length):
            total = total * BASE + self.hashes[i : i + size]
        inside = np.arange(size) + length <= np.repeat(self.ends[1:], np.diff(self.ends))[:size]
        return mix(total[inside]), np.concatenate([[0], counts.cumsum()])


def split_words(texts: pa.Array, lower: bool = False, blank: np.ndarray = BLANK) -> Words:
    """All words of a string array; null texts have none.

    ``lower`` folds A to Z. ``blank`` marks the bytes, all of them ASCII, that part words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = int(bounds[0])
    raw = np.frombuffer(data, np.uint8)[first : int(bounds[-1])] if data is not None else np.empty(0, np.uint8)
    bounds = bounds - first
    shown = ~blank[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True  # a word never runs on into the next text
    before = np.concatenate([[False], shown[:-1]])[: len(raw)]
    starts = np.flatnonzero(shown & (~before | edge[:-1]))
    after = np.concatenate([shown[1:], [False]])[: len(raw)]
    stops = np.flatnonzero(shown & (~after | edge[1:])) + 1
    if lower:
        raw = _LOWER[raw]
    letters = raw.astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * _power(BASE, len(raw)), dtype=np.uint64)])
    hashes = mix((sums[stops] - sums[starts]) * _power(INVERSE, len(raw) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, stops, raw, bounds)


def word_pieces(
    batch: pa.RecordBatch, text_column: int, most: int, overlap: int, **how
) -> Iterator[tuple[pa.RecordBatch, int, Words]]:
    """Rows of a batch with the words of their texts, at most about ``most`` bytes of text at once.

    A longer text comes alone and in pieces that share ``overlap`` words. The number says
    how many words of it lie before the piece; it is 0 for texts that come whole.
    """
    for part in text_slices(batch, text_column, most):
        text = part.column(text_column)[0].as_buffer() if part.num_rows == 1 else None
        if text is None or text.size <= most:
            yield part, 0, split_words(part.column(text_column), **how)
            continue
        data, start, before, size = np.frombuffer(text, np.uint8), 0, 0, most
        while start < len(data):
            stop = _next_blank(data, start + size, how.get("blank", BLANK))
            words = split_words(pa.array([data[start:stop].tobytes()], pa.binary()), **how)
            if stop < len(data) and len(words.hashes) <= overlap:
                size *= 2  # so few and long words that the piece would not move on
                continue
            yield part, before, words
            if stop == len(data):
                break
            before += len(words.hashes) - overlap
            start += int(words.starts[-overlap]) if overlap else stop - start
            size = most


def _next_blank(data: np.ndarray, at: int, blank: np.ndarray) -> int:
    for here in range(at, len(data), 1 << 16):
        found = np.flatnonzero(blank[data[here : here + (1 << 16)]])
        if len(found):
            return here + int(found[0])
    return len(data)
