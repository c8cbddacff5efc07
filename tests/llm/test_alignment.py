"""Token alignment against a comparison of all token pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from carespan.llm.alignment import align_tokens, passages, piece_model_path, rank_links
from carespan.llm.encoder import byte_letters, tokenizer_path

from .conftest import SCHEMA, sentence

ODD = ["two  blanks", " first", "last ", "   ", "a\n b\n\n  c", "tab\t x \t y", "under▁score", "ﬁ ligature", "<s> </s> <|endoftext|>",
       "a\x1c b\x1f\x1f c", "no break   wide", "x" * 300 + " " * 50, "\n", "it's 'll don' t", "!\x1c ?", "<0x41> <unk>"]


@pytest.fixture(scope="module")
def split_texts():
    """Ids and the byte range of every token, by the libraries alone."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    model, letters = sentencepiece.SentencePieceProcessor(model_file=piece_model_path()), byte_letters()

    def ranged(ids, names):
        found, at = [], 0
        for i, name in zip(ids, names):
            found.append((i, at, at + len(name)))
            at += len(name)
        return found, b"".join(names)

    def split(text: str | None):
        if not text:
            return [], []
        a = tokenizer.encode(" " + text, add_special_tokens=False)
        b = model.encode(text)
        one = ranged(a.ids, [bytes(letters[c] for c in token) for token in a.tokens])
        other = ranged(b, [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                           else model.id_to_piece(i).replace("▁", " ").encode() for i in b])
        return (one[0], other[0]) if one[1] == other[1] == b" " + text.encode() else ([], [])

    return split


def compared(texts: list[str | None], split) -> list[tuple]:
    """What a comparison of all tokens of every text gives."""
    sides = [split(t) for t in texts]
    links = []
    for one, other in sides:
        found, after = [], 0
        for a, start, end in one:
            while after < len(other) and other[after][2] <= start:
                after += 1
            place = after
            while place < len(other) and other[place][1] < end:
                found.append((a, other[place][0]))
                place += 1
        links.append(found)
    counts = Counter(p for found in links for p in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for (one, other), found in zip(sides, links):
        cuts = sorted({t[2] for t in one} & {t[2] for t in other})
        groups, before = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, _, end in side if before < end <= cut) for side in (one, other)))
            before = cut
        rows.append((len(one), len(other), len(cuts), ";".join(groups), sum(counts[p] == best[p[0]] for p in found),
                     sum(counts[p] for p in found)))
    return rows


@pytest.mark.parametrize("known", [2_000_000, 60, 0])
def test_alignment_equals_a_comparison_of_all_tokens(spark, odd_texts, split_texts, known):
    rng = random.Random(13)
    texts = [t if t is None or len(t) < 20_000 else t[:5000] for _, t in odd_texts] + ODD
    texts += [sentence(rng, 30) + rng.choice(ODD) + sentence(rng, 5) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = sorted(rank_links(align_tokens(docs), known).collect())
    assert [tuple(r)[1:] for r in found] == compared(texts, split_texts)


def test_rows_without_id_and_no_rows(odd_docs, odd_texts, no_docs):
    assert rank_links(align_tokens(odd_docs)).count() == len(odd_texts)
    assert rank_links(align_tokens(no_docs)).count() == 0


def test_passages_give_the_text_back():
    for text in ["", "a b", *ODD]:
        assert " ".join(passages(text)) == text
    assert passages("a b  c\n d") == ["a", "b  c\n d"]
    assert len(passages(" " * 100_000 + "a b")) == 2
