"""Window hashes of byte strings, vectorised over whole batches of documents.

A polynomial hash over a prefix sum gives the hash of any substring in constant
time.  Among the grams inside a window the one with the smallest hash is the
window's anchor; equal windows have equal anchors at equal places.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

GRAM = 32
PLACE_BITS = 24
LONGEST = 1 << 22  # bytes hashed at once; longer texts are cut into overlapping pieces
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


class HashedBytes:
    """Bytes whose substrings hash in constant time."""

    def __init__(self, data: bytes):
        size = 1 << max(len(data) + 1, 1 << 16).bit_length()
        self.up = _powers(_FACTOR, size)
        terms = _BYTE_CODES[np.frombuffer(data, np.uint8)] * _powers(_INVERSE, size)[: len(data)]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def at(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` to before ``stop``."""
        return mixed((self.sums[stop] - self.sums[start]) * self.up[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by start."""
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self.up[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours, by start."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchored_runs(hashed: HashedBytes, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with a common anchor: ``first, last, anchor, gram hash``.

    ``bounds`` are the offsets at which documents start, and the end of the last.  Windows that cross a
    document's end do not exist.
    """
    size = len(hashed.sums) - 1
    none = np.zeros(0, np.int64)
    if size < window:
        return none, none, none, np.zeros(0, np.uint64)
    grams = hashed.every(GRAM)
    place = np.arange(len(grams), dtype=np.uint64)
    ranked = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place
    anchor = (sliding_min(ranked, window - GRAM + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    # Windows that would cross a document's end get an anchor of their own kind.
    crossing = np.zeros(size + 2, np.int64)
    stops = bounds[1:]
    np.add.at(crossing, np.maximum(stops - window + 1, bounds[:-1]), 1)
    np.add.at(crossing, stops, -1)
    anchor[np.cumsum(crossing)[: len(anchor)] > 0] = -1
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    return first, last, anchor[first], grams[anchor[first]]
