"""Hashing of unit vectors to cells of the E8 lattice.

A vector is projected to eight random directions, shifted at random and decoded to
the nearest lattice point.  E8 packs its points densely in eight dimensions, so its
cells are rounder than cubes and part fewer close vectors.  Several such points side
by side make smaller cells for more vectors.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np

from carespan.llm.texts import BASE, mix

DIMENSIONS = 8
CELL_WIDTH = 2.0
PROBES = 2
CELLS_PER_POINT = 331  # cells over which random unit vectors spread at this width
CELL_VECTORS = 1000


@functools.cache
def shortest_steps() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    pairs = [np.bincount([i, j], [a, b], DIMENSIONS) for i, j in itertools.combinations(range(DIMENSIONS), 2)
             for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) for s in itertools.product((0.5, -0.5), repeat=DIMENSIONS) if sum(s) % 2 == 0]
    return np.array(pairs + halves)


def _even_points(places: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    points = np.rint(places)
    odd = np.flatnonzero(points.sum(axis=1) % 2)
    missed = places[odd] - points[odd]
    worst = np.abs(missed).argmax(axis=1)
    points[odd, worst] += np.where(missed[np.arange(len(odd)), worst] >= 0, 1, -1)
    return points


def nearest_points(places: np.ndarray) -> np.ndarray:
    """The nearest E8 point of every row: whole or half numbers with an even sum."""
    whole, half = _even_points(places), _even_points(places - 0.5) + 0.5
    nearer = ((places - whole) ** 2).sum(axis=1) <= ((places - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(places: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """Home cell and the nearest ``probes`` other cells of every row, as 32-bit hashes.

    A row holds eight numbers for each lattice point that makes up its cell.
    """
    count, points = len(places), places.shape[1] // DIMENSIONS
    home = np.hstack([nearest_points(p) for p in np.split(places, points, axis=1)])
    # A step towards the vector brings the point nearer the more they agree.
    missed = (places - home).reshape(count, points, DIMENSIONS)
    gains = (missed @ shortest_steps().T).reshape(count, points * len(shortest_steps()))
    best = np.argpartition(-gains, probes, axis=1)[:, :probes]
    reached = np.repeat(home[:, None], probes + 1, axis=1).reshape(count, probes + 1, points, DIMENSIONS)
    rows = np.arange(count)[:, None]
    reached[rows, np.arange(1, probes + 1), best // 240] += shortest_steps()[best % 240]
    doubled = np.rint(2 * reached).astype(np.int64).view(np.uint64).reshape(count, probes + 1, points * DIMENSIONS)
    total = np.zeros(doubled.shape[:2], dtype=np.uint64)
    for i in range(doubled.shape[2]):
        total = total * np.uint64(BASE) + doubled[:, :, i]
    return (mix(total) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def meeting(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether vectors share a cell that is home to one of them."""
    return (one[..., :1] == other).any(axis=-1) | (one == other[..., :1]).any(axis=-1)


def points_for(vectors: int) -> int:
    """Lattice points per cell, so that random vectors share a home with few others."""
    return max(1, math.ceil(math.log(max(1, vectors / CELL_VECTORS), CELLS_PER_POINT)))


@functools.cache
def tables_for(points: int, similarity: float, miss_chance: float) -> int:
    """Tables after which a pair of this cosine has met but for ``miss_chance``.

    How often a pair meets in one table depends on its distance alone, as
    directions and shifts are random, so it is measured on random pairs.
    """
    rng = np.random.default_rng(8)
    apart = math.sqrt(2 - 2 * similarity) / CELL_WIDTH
    one = rng.normal(size=(20_000, points * DIMENSIONS)) + rng.uniform(0, 2, points * DIMENSIONS)
    other = one + rng.normal(size=one.shape) * apart
    share = min(meeting(cells(one), cells(other)).mean(), 1 - 1e-9)
    return math.ceil(math.log(miss_chance) / math.log(1 - share))


class LatticeTables:
    """The cells of unit vectors of one width in a number of tables."""

    def __init__(self, width: int, tables: int, points: int):
        rng = np.random.default_rng([width, tables, points])
        self.directions = rng.normal(size=(tables, width, points * DIMENSIONS)) / CELL_WIDTH
        self.shifts = rng.uniform(0, 2, size=(tables, points * DIMENSIONS))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Home and probed cells, by vector and table."""
        return np.stack([cells(vectors @ d + s) for d, s in zip(self.directions, self.shifts)], axis=1)
