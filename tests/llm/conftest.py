"""Small document tables with the rows that operators trip over."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, node string"


def sentence(rng: random.Random, words: int) -> str:
    """Invented words; they mean nothing."""
    parts = ["lo", "ra", "ti", "ben", "sor", "é", "ver", "und", "ing", "qu"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Ids and texts: null, empty, blank, repeated, very long and special ones."""
    rng = random.Random(7)
    plain = [sentence(rng, rng.randint(1, 200)) + "." for _ in range(40)]
    texts = [None, "", " \n\t", "a", "don't we'll 'twas ''s", "<|endoftext|> x<|endoftext|>",
             "x" * 5000, " " * 3000 + "end", "名前は 日本語 ١٢٣ 😀👍🏽", "   a\r\n\r\nb", "nul\x00byte",
             sentence(rng, 30_000), *plain, plain[0], plain[1]]
    rows = list(enumerate(texts))
    return [*rows, rows[12], (None, "no id " + plain[2]), (None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", None, 0.5, "n") for i, t in odd_texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
