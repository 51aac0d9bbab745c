"""Hashes of the words and character n-grams of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15 | 1, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, a line break after each, and where each
    text starts."""
    codes = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return codes, np.concatenate([[0], ends[:-1]]).astype(np.int64)


def is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and where each word starts."""
    space = is_space(codes)
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    first = np.zeros(len(codes), np.int64)
    first[starts] = starts
    place = np.arange(len(codes)) - np.maximum.accumulate(first)
    # Beyond the table of powers, the place itself is mixed in.
    weight = _POWERS[place & 63] + (place >> 6).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    value = np.where(space, np.uint64(0), mix(codes + np.uint64(1)) * weight)
    return mix(np.add.reduceat(value, starts)), starts


def batches_of_texts(texts: list[str], most: int = 1_000_000):
    """Slices of ``texts`` with about ``most`` characters; a longer text is alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, texts[start:]
