"""Near copies against all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from carespan.llm import jaccard
from carespan.llm.components import connected_components
from carespan.llm.jaccard import similar_documents

from .conftest import SCHEMA, sentence


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_linked(items: dict, linked) -> dict:
    """The least key that each key is connected with."""
    found = {}
    for start in sorted(items):
        if start in found:
            continue
        found[start], left = start, [start]
        while left:
            key = left.pop()
            for other in items:
                if other not in found and linked(items[key], items[other]):
                    found[other] = start
                    left.append(other)
    return found


def similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def with_copies(rng: random.Random) -> list[str]:
    """Texts with copies that differ in some words, around the limit, and shared passages."""
    texts, passage = [], sentence(rng, 40)
    for size in (3, 5, 8, 20, 60, 60, 150, 400):
        base = sentence(rng, size).split()
        for _ in range(9):
            copy = base[:]
            for _ in range(rng.randint(0, max(1, size // 25))):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
        texts += [" ".join(base), " ".join(base).upper(), passage + " " + sentence(rng, size)]
    return texts


@pytest.mark.parametrize("block", [1_000_000, 500])
def test_components_equal_all_pairs(spark, odd_texts, block, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    texts = [t for _, t in odd_texts[:54]] + with_copies(random.Random(11))
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    expected = least_linked({i: shingles(t) for i, t in enumerate(texts)}, similar)
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert rows == {i: (len(shingles(t)), expected[i]) for i, t in enumerate(texts)}


def test_rows_without_id_and_no_rows(odd_docs, odd_texts, no_docs):
    rows = similar_documents(odd_docs).collect()
    assert len(rows) == len(odd_texts)
    assert all((r["doc_id"] is None) == (r["component_id"] is None) for r in rows)
    assert similar_documents(no_docs).count() == 0


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    edges += [(5, 5), (None, 3), (7, None)]
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = least_linked({k: (k, v) for k, v in near.items()}, lambda a, b: b[0] in a[1])
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r["node"]: r["component"] for r in found.collect()} == expected
