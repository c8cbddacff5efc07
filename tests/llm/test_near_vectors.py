"""Near copies of vectors against all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from carespan.llm import near_vectors
from carespan.llm.lattice import LatticeTables, cells, meeting, nearest_points, points_for, shortest_steps, tables_for
from carespan.llm.near_vectors import near_vector_groups
from carespan.llm.runs import whole_runs

from .test_near_copies import least_linked

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, links int"


def turned(rng: random.Random, vector: list[float], cosine: float) -> list[float]:
    """A vector at a given angle to another one."""
    one = np.array(vector) / np.linalg.norm(vector)
    other = np.array([rng.gauss(0, 1) for _ in vector])
    other -= one * (other @ one)
    return (cosine * one + math.sqrt(1 - cosine * cosine) * other / np.linalg.norm(other)).tolist()


def clustered(rng: random.Random, width: int) -> list[tuple]:
    rows = []
    for size in (1, 1, 2, 5, 40, 120):
        base = [rng.gauss(0, 1) for _ in range(width)]
        for _ in range(size):
            rows.append([3 * x for x in turned(rng, base, rng.choice([1.0, 0.99, 0.97, 0.95]))])
    rows += [rows[-1]] * 5
    return [(i, v, i % 2 if len(v) > 3 else 1) for i, v in enumerate(rows)]


def linked(a: tuple, b: tuple) -> bool:
    if a[1] is None or a[1] != b[1]:
        return False
    one, other = np.float32(a[0]).astype(float), np.float32(b[0]).astype(float)
    return one @ other >= 0.93 * np.linalg.norm(one) * np.linalg.norm(other)


@pytest.mark.parametrize("width, block", [(64, 4096), (64, 16), (8, 4096), (3, 4096)])
def test_links_equal_all_pairs(spark, width, block, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_NODES", block)
    rows = clustered(random.Random(width), width)
    found = near_vector_groups(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    items = {i: (v, label) for i, v, label in rows}
    least = least_linked(items, linked)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (sum(linked(items[i], items[j]) for j in items if j != i), least[i], least[i] == i) for i in items}


def test_odd_vectors(spark):
    good = [1.0, 2.0, 0.5]
    rows = [(5, good, 1), (5, good, 1), (4, [2 * x for x in good], 1), (3, good, None), (2, good, 2), (None, good, 1),
            (6, None, 1), (7, [], 1), (8, [0.0] * 3, 1), (9, [1.0, None, 0.5], 1), (10, [math.nan] * 3, 1),
            (11, [math.inf, 2.0, 0.5], 1), (12, [*good, 0.0], 1)]
    vectors = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = sorted(map(tuple, near_vector_groups(vectors).collect()), key=repr)
    alone = [(i, 0, i, True) for i in (2, 3, 6, 7, 8, 9, 10, 11, 12)]
    assert found == sorted([*alone, (4, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False), (None, 0, None, True)], key=repr)
    assert near_vector_groups(vectors.limit(0)).count() == 0


def test_nearest_points():
    """No lattice point lies closer than the decoded one."""
    places = np.random.default_rng(1).normal(size=(500, 8)) * 3
    points = nearest_points(places)
    assert (points.sum(axis=1) % 2 == 0).all() and len(shortest_steps()) == 240
    distance = ((places - points) ** 2).sum(axis=1)
    assert (distance <= 1 + 1e-9).all()  # the covering radius
    for step in shortest_steps():
        assert (((places - points - step) ** 2).sum(axis=1) >= distance - 1e-9).all()


@pytest.mark.parametrize("points", [1, 2])
def test_pairs_at_the_limit_meet(points):
    rng = random.Random(3)
    tables = tables_for(points, 0.93, 1e-3)
    one = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(3000)]
    one = [(np.array(v) / np.linalg.norm(v)).tolist() for v in one]
    hashed = LatticeTables(32, tables, points)
    a, b = hashed.cells(np.array(one)), hashed.cells(np.array([turned(rng, v, 0.93) for v in one]))
    assert meeting(a, b).any(axis=1).mean() > 0.995
    assert meeting(a, np.roll(a, 1, axis=0)).mean() < 0.05
    assert points_for(10) == 1 < points_for(10**8) < points_for(10**12)
    assert cells(np.zeros((0, 8))).shape == (0, 3)


def test_runs_stay_whole():
    keys = np.sort(np.random.default_rng(2).integers(0, 9, 200))
    batches = [pa.record_batch([pa.array(keys[a:a + 7])], names=["k"]) for a in range(0, 200, 7)]
    seen = []
    for table, edges in whole_runs(iter(batches), ["k"]):
        seen += [table.column("k")[int(a)].as_py() for a in edges[:-1]]
    assert seen == sorted(set(keys.tolist()))
