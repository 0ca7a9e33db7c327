"""Splitting columns of text into hashed words, a batch at a time, inside Spark tasks.

The words of a whole Arrow batch are found and hashed with array operations, so no Python object is
made for a word. Long batches are handled in slices of bounded size; a single text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """Which byte values belong to words, after lower-casing A-Z; ``separators`` are inclusive ranges."""
    inside = np.ones(256, dtype=bool)
    for low, high in separators:
        inside[low : high + 1] = False
    return inside[_LOWER]


# Anything but ASCII white space; and letters, digits and every byte of a non-ASCII character.
BETWEEN_SPACES = byte_class([(0x09, 0x0D), (0x20, 0x20)])
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_ROOT = 0x9E3779B97F4A7C15
_INVERSE = pow(_ROOT, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class HashedWords:
    """The words of texts ``first .. first + len(bounds) - 1`` of a batch, in order.

    Text ``i`` has the words ``bounds[i]`` up to ``bounds[i + 1]`` of ``hashes``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and UTF-8 bytes of a string column; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return offsets, data


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of at most ``limit`` bytes; a longer text is a range of its own."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(n, max(end, start + 1))
        yield start, end
        start = end


def hashed_words(texts: pa.Array, inside: np.ndarray) -> Iterator[HashedWords]:
    """Hash every maximal run of ``inside`` bytes of every text; equal words have equal hashes."""
    all_offsets, all_data = text_bytes(texts)
    for first, last in slices(all_offsets):
        offsets = all_offsets[first : last + 1] - all_offsets[first]
        data = all_data[all_offsets[first] : all_offsets[last]]
        n = len(data)
        if not n:
            yield HashedWords(first, np.zeros(last - first + 1, np.int64), np.zeros(0, np.uint64))
            continue
        word = inside[data]
        opens = word.copy()
        opens[1:] &= ~word[:-1]
        heads = offsets[:-1][offsets[:-1] < n]
        opens[heads] = word[heads]  # a word ends with its text
        closes = word.copy()
        closes[:-1] &= ~word[1:] | opens[1:]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _powers(_ROOT, n), out=total[1:])
        hashes = mix((total[ends] - total[starts]) * _powers(_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))
        yield HashedWords(first, np.searchsorted(starts, offsets), hashes)
