"""Collocations against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from carespan.llm import collocations
from carespan.llm.collocations import count_tiles, find_collocations

from .conftest import sentence


def counted(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        covered = {p[i:j] for p, n in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * n >= 80 * found[p[i:j]]}
        scored = []
        for phrase, n in candidates.items():
            if phrase in covered:
                continue
            score, cut = min((2_000_000 * n // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -n, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -n, left, right, totals[lang], -score))
    return sorted(result)


def corpus(rng: random.Random) -> list[tuple]:
    words = [sentence(rng, 1) for _ in range(25)] + ["É", "ÀB", "x\x00y", "😀"]
    fixed = [" ".join(rng.choices(words, k=k)) for k in (2, 3, 4, 4, 6)]
    rows = []
    for i in range(300):
        parts = rng.choices([*words, *fixed, "Same same same same"], k=rng.randint(0, 40))
        rows.append((rng.choice(["en", "de", None, "und", ""]), "".join(p + rng.choice([" ", " ", "\t ", ", ", ".", "\n"]) for p in parts)))
    return [*rows, ("en", None), ("en", ""), (None, " . "), ("fr", None)]


@pytest.mark.parametrize("settings", [{}, {"TILE": 4, "TILES": 2, "WORDS_AT_ONCE": 50, "MAP_BITS": 8}])
def test_phrases_equal_a_plain_count(spark, settings, monkeypatch):
    for name, value in settings.items():
        monkeypatch.setattr(collocations, name, value)
    rows = corpus(random.Random(12))
    docs = spark.createDataFrame([(i, *row, 1, "k") for i, row in enumerate(rows)],
                                 "doc_id bigint, lang string, text string, n int, key string").repartition(3)
    for least, top in ((5, 2000), (3, 7)):
        found = sorted(map(tuple, find_collocations(docs, least, top).collect()))
        assert found == counted(rows, least, top) and found
    assert find_collocations(docs.limit(0)).count() == 0


def test_tiles_count_every_pair():
    rng = np.random.default_rng(5)
    size = collocations.TILE * collocations.TILES
    first, second = (np.append(rng.integers(0, size, 500), rng.integers(0, 900, 90_000)) for _ in range(2))
    marks = rng.integers(0, 99, len(first))
    a, b, counts, found = count_tiles(first, second, marks)
    assert Counter(dict(zip(zip(a.tolist(), b.tolist()), counts.tolist()))) == Counter(zip(first.tolist(), second.tolist()))
    assert set(zip(a.tolist(), b.tolist(), found.tolist())) <= set(zip(first.tolist(), second.tolist(), marks.tolist()))


def test_large_counts_are_exact(spark):
    """The product of a count and the scale passes 64 bits."""
    row = spark.range(1).selectExpr(
        "cast(9000000000000001 as decimal(28,0)) * 2000000 div (cast(9000000000000001 as decimal(20,0)) + 9000000000000003L) as score")
    assert row.first()["score"] == 2_000_000 * 9_000_000_000_000_001 // 18_000_000_000_000_004
