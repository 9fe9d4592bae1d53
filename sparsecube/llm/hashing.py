"""Hashes of words and of runs of words, for whole texts at once in numpy."""

from __future__ import annotations

import functools

import numpy as np

# Bytes hashed in one go; longer texts are cut at white space.
BLOCK = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(11)
BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x5851F42D4C957F2D)
STEP = np.uint64(0xD1342543DE82EF95)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all 64."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    inverse = np.full(BLOCK, pow(int(BASE), -1, 1 << 64), np.uint64)
    up = np.full(BLOCK, BASE)
    up[0] = inverse[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(inverse)


def _block_words(data: np.ndarray) -> np.ndarray:
    edge = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    if len(data) > BLOCK:  # one word longer than a block
        parts = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        return np.array([functools.reduce(lambda h, p: int(mixed(np.array([h], np.uint64) + _block_words_sum(p))[0]), parts, 0)], np.uint64)
    up, down = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[np.minimum(starts, BLOCK - 1)] + (ends - starts).astype(np.uint64))


def _block_words_sum(part: np.ndarray) -> np.uint64:
    return (BYTE[part] * _powers()[0][:len(part)]).sum(dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text`` in order; words end at ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= BLOCK:
        return _block_words(data)
    out, start = [], 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        if end < len(data) and not IS_SPACE[data[end]]:
            spaces = np.flatnonzero(IS_SPACE[data[start:end]])
            if len(spaces):
                end = start + int(spaces[-1]) + 1
            else:
                after = np.flatnonzero(IS_SPACE[data[end:]])
                end = end + int(after[0]) if len(after) else len(data)
        out.append(_block_words(data[start:end]))
        start = end
    return np.concatenate(out)


def run_hashes(words: np.ndarray, length: int, step: np.uint64 = STEP) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; none if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, length):
        out *= step
        out += words[i:i + n]
    return mixed(out)
