"""Words of many texts at once, as hashes in flat arrays."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

ASCII_BLANKS = bytes([9, 10, 11, 12, 13, 32])


def text_slices(batch: pa.RecordBatch, most: int = SLICE_BYTES):
    """Ids and texts of a batch in slices of about ``most`` bytes, one row at least.

    The first column holds the ids, the second the texts; a null text is read
    as an empty one.
    """
    texts = pc.fill_null(batch.column(1), "")
    reach = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(texts):
        done = reach[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(reach, done + most, side="right")))
        yield batch.column(0).slice(first, last - first), texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and the last ends."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    found = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, dtype=np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


@dataclass
class Words:
    """Words of a run of texts.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``longest`` bytes."""
        bits = max(20, int(len(self.data)).bit_length())
        powers, inverse = _powers(bits)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers[:len(self.data)], out=sums[1:])
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((sums[ends] - sums[self.starts]) * inverse[self.starts])


def find_words(texts: pa.Array, in_word: np.ndarray, lower: bool = False) -> Words:
    """Longest runs of the bytes that ``in_word``, a table of 256 flags, marks."""
    data, offsets = text_bytes(texts)
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = in_word[data]
    fresh = np.ones(len(data) + 1, dtype=bool)  # nothing of the same text's word before
    fresh[1:] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh)
    # A word ends where the next byte is outside or belongs to another text.
    ends = np.flatnonzero(inside[:-1] & (fresh[1:] & inside[1:] | ~inside[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def all_but(separators: bytes) -> np.ndarray:
    """Flags of the bytes that are no separators."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` neighbouring words from each word on, as far as they reach."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + hashes[i:i + count]
    return mix(total)
