"""Hashes of stretches of long sequences, and a sample of these that equal windows share."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: A random number for each byte.
BYTE_VALUES = np.random.default_rng(0).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number as a well-spread hash."""
    for shift in (32, 29):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class RollingHash:
    """64-bit hashes of any stretches of a run of random numbers, from one cumulative sum."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, BASE, np.uint64)
        powers[0] = 1
        self.inverse = np.full(len(values) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        self.inverse[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.inverse, out=self.inverse)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def sampled_runs(values: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share their sampled seed.

    ``values`` holds the sequences of all documents in a row, ``lengths`` their
    lengths. Each window within a document samples the seed (a stretch half as long)
    with the smallest hash, the first of equals, so equal windows sample equal seeds.
    Returns for each run its first window, the number of windows, the hash of the seed
    and the hash of all that the windows cover.
    """
    size = window // 2
    reach = window - size + 1
    if len(values) < window:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    hashes = RollingHash(values)
    seeds = hashes.of(slice(0, len(values) - size + 1), slice(size, None))
    least = seeds & np.uint64(0xFFFFFFFF00000000) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    sampled = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(lengths)
    outside = np.zeros(len(values) + 1, np.int32)  # windows that would reach over the end of their document
    np.add.at(outside, np.maximum(ends - window + 1, ends - lengths), 1)
    np.add.at(outside, ends, -1)
    sampled[np.cumsum(outside[:len(sampled)], dtype=np.int32) > 0] = -1
    first = np.flatnonzero(np.diff(sampled, prepend=-1))
    count = np.diff(np.append(first, len(sampled)))
    first, count = first[sampled[first] >= 0], count[sampled[first] >= 0]
    return first, count, seeds[sampled[first]], hashes.of(first, first + count + window - 1)
