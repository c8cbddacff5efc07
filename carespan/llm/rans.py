"""Static range asymmetric numeral coding of token ids.

Ids are dealt over segments and, within a segment, over lanes.  All lanes of
all segments advance together, so both directions run over whole arrays.  A
segment's checkpoint is the state its lanes start decoding in and the place of
its first code word; any segment can be decoded without the others.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 18
LANES = 16
SEGMENT_STEPS = 256  # ids per lane and segment
SEGMENT_IDS = LANES * SEGMENT_STEPS
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)


@dataclass
class FrequencyTable:
    """Shares of all ids that occur, adding up to ``2**SCALE_BITS``."""

    ids: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        """Every id with a count gets a share of one at least."""
        order = np.argsort(ids)
        ids, counts = ids[order].astype(np.int64), counts[order].astype(np.float64)
        room = (1 << SCALE_BITS) - len(ids)
        if room < 0:
            raise ValueError("too many different ids for this scale")
        exact = counts / max(counts.sum(), 1) * room
        shares = np.floor(exact).astype(np.int64)
        largest = np.argsort(shares - exact, kind="stable")
        shares[largest[:room - int(shares.sum())]] += 1
        return cls(ids, shares + 1)

    def prepare(self) -> None:
        """Lookup tables of the coder."""
        if hasattr(self, "below"):
            return
        self.below = (np.cumsum(self.shares) - self.shares).astype(np.uint64)
        self.width = self.shares.astype(np.uint64)
        small = np.uint16 if len(self.ids) <= 1 << 16 else np.uint32  # stays in the cache
        self.slots = np.repeat(np.arange(len(self.ids), dtype=small), self.shares)
        self.inside = np.arange(1 << SCALE_BITS, dtype=np.uint32) - self.below.astype(np.uint32)[self.slots]
        self.index = np.zeros(int(self.ids.max()) + 1, dtype=np.uint32)
        self.index[self.ids] = np.arange(len(self.ids))


@dataclass
class Block:
    n_ids: int
    states: bytes
    segment_words: bytes
    words: bytes
    checksum: int


def count_segments(n_ids: int) -> int:
    return -(-n_ids // SEGMENT_IDS)


def encode_blocks(parts: list[np.ndarray], table: FrequencyTable) -> list[Block]:
    """One block for each array of ids; all of them are coded side by side."""
    table.prepare()
    counts = [count_segments(len(ids)) for ids in parts]
    edges = np.cumsum([0, *counts])
    # What is missing in a last segment is filled with the id that costs least.
    symbols = np.full(edges[-1] * SEGMENT_IDS, table.shares.argmax(), dtype=table.slots.dtype)
    for ids, edge in zip(parts, edges.tolist()):
        symbols[edge * SEGMENT_IDS:][:len(ids)] = table.index.take(ids)
    symbols = symbols.reshape(-1, SEGMENT_STEPS, LANES)
    state = np.full((len(symbols), LANES), LOWEST, dtype=np.uint64)
    words = np.empty(symbols.shape, dtype="<u4")
    written = np.empty(symbols.shape, dtype=bool)
    for step in range(SEGMENT_STEPS - 1, -1, -1):
        symbol = symbols[:, step]
        width = table.width.take(symbol)
        full = (state >> np.uint64(63 - SCALE_BITS)) >= width
        words[:, step] = state & np.uint64(0xFFFFFFFF)
        written[:, step] = full
        state >>= full * WORD
        quotient = state // width
        state = (quotient << SCALE) + (state - quotient * width) + table.below.take(symbol)
    sizes = written.sum(axis=(1, 2)).astype("<u4")
    return [Block(len(ids), state[a:b].astype("<u8").tobytes(), sizes[a:b].tobytes(),
                  words[a:b][written[a:b]].tobytes(), zlib.crc32(ids.astype("<u4").tobytes()))
            for ids, a, b in zip(parts, edges, edges[1:])]


def _decode(state: np.ndarray, place: np.ndarray, words: np.ndarray, table: FrequencyTable) -> np.ndarray:
    """Ids of segments, a row each, from their lanes' states and first code words."""
    table.prepare()
    rows = len(state)
    state, place = state.astype(np.uint64).ravel(), np.repeat(place, LANES)
    symbols = np.empty((SEGMENT_STEPS, rows * LANES), dtype=table.slots.dtype)
    for step in range(SEGMENT_STEPS):
        slot = (state & np.uint64((1 << SCALE_BITS) - 1)).view(np.int64)
        symbol = symbols[step] = table.slots.take(slot)
        state = table.width.take(symbol) * (state >> SCALE) + table.inside.take(slot)
        empty = np.flatnonzero(state < LOWEST)
        # Lanes of a segment take its next words in their order.
        segment = empty // LANES
        taken = np.bincount(segment, minlength=rows)
        rank = np.arange(len(empty)) - (np.cumsum(taken) - taken)[segment]
        state[empty] = state[empty] << WORD | words.take(place.take(empty) + rank)
        place += np.repeat(taken, LANES)
    symbols = symbols.reshape(SEGMENT_STEPS, rows, LANES).transpose(1, 0, 2)
    return table.ids.take(symbols.reshape(rows, SEGMENT_IDS))


def _checkpoints(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """States and first code words of a block's segments."""
    sizes = np.frombuffer(block.segment_words, dtype="<u4").astype(np.int64)
    return np.frombuffer(block.states, dtype="<u8").reshape(-1, LANES), np.cumsum(sizes) - sizes


def decode_blocks(blocks: list[Block], table: FrequencyTable) -> list[np.ndarray]:
    """The ids of every block, checked against its checksum."""
    states, places, before = [], [], 0
    for block in blocks:
        state, place = _checkpoints(block)
        states.append(state)
        places.append(place + before)
        before += len(block.words) // 4
    words = np.frombuffer(b"".join(b.words for b in blocks), dtype="<u4")
    rows = _decode(np.concatenate(states), np.concatenate(places), words, table)
    found, edge = [], 0
    for block, state in zip(blocks, states):
        ids = rows[edge:edge + len(state)].ravel()[:block.n_ids].astype("<u4")
        edge += len(state)
        if zlib.crc32(ids.tobytes()) != block.checksum:
            raise ValueError("a block of token ids is damaged: its checksum differs")
        found.append(ids)
    return found


def decode_segment(block: Block, table: FrequencyTable, number: int) -> np.ndarray:
    """The ids of one segment, without reading the others."""
    state, place = _checkpoints(block)
    words = np.frombuffer(block.words, dtype="<u4")
    ids = _decode(state[number:number + 1], place[number:number + 1], words, table).ravel()
    return ids[:block.n_ids - number * SEGMENT_IDS]
