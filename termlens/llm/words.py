"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than ASCII white space. Texts are handled in
slices of about ``SLICE_BYTES``, so memory follows the slice or the longest
single text, never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


class Slice(NamedTuple):
    """Consecutive texts: the first one's row, their bytes, and where each starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Start, end and hash of every word, and each text's first word (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts in slices of at most ``limit`` bytes, or one longer text. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values in order; faster than numpy's hashing for long arrays."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i below ``n``."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]), dtype=np.uint64)
                        for b in (BASE, pow(BASE, -1, 1 << 64)))
    return _powers


def runs_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, none of them across two texts."""
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(inside))]
    before[inner] = False
    after[inner - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, equal for equal bytes wherever they stand."""
    power, inverse = _base_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def words_of(part: Slice) -> Words:
    starts, ends = runs_of(~IS_SPACE[part.data], part.offsets)
    return Words(starts, ends, hash_runs(part.data, starts, ends), np.searchsorted(starts, part.offsets))


def shingles_of(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` consecutive words per text, sorted, and each text's first one.

    A text of fewer words, but at least one, has all its words as its only shingle.
    """
    words = words_of(part)
    count = np.diff(words.first)
    total = np.zeros(len(words.hashes) + width, dtype=np.uint64)
    for k in range(width):
        total[:len(words.hashes)] += np.concatenate(
            [words.hashes[k:], np.zeros(min(k, len(words.hashes)), np.uint64)]) * np.uint64(pow(BASE, k + 1, 1 << 64))
    doc = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(doc)) - words.first[doc]
    whole = place + width <= count[doc]
    values, owner = total[:len(doc)][whole], doc[whole]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        power = np.array([pow(BASE, k + 1, 1 << 64) for k in range(width)], dtype=np.uint64)
        own = np.array([(words.hashes[words.first[d]:words.first[d + 1]] * power[:count[d]]).sum(dtype=np.uint64)
                        for d in short], dtype=np.uint64)
        values, owner = np.concatenate([values, own]), np.concatenate([owner, short])
    values = mix(values)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.searchsorted(owner[fresh], np.arange(len(count) + 1))
