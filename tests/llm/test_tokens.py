"""Token ids, counts, files and packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from carespan.llm.chunk_reuse import encode_and_decode
from carespan.llm.encoder import encoder, library_tokenizer, tokenizer_path
from carespan.llm.packing import SumOfSquares, pack_documents
from carespan.llm.rans import SEGMENT_IDS, FrequencyTable, decode_blocks, decode_segment, encode_blocks
from carespan.llm.splitter import split_texts
from carespan.llm.token_counts import count_tokens, token_counter
from carespan.llm.token_files import read_token_files, write_token_files
from carespan.session import scratch_dir


def library_ids(text: str | None) -> tuple[int, ...]:
    return tuple(library_tokenizer(tokenizer_path()).encode(text or "", add_special_tokens=False).ids)


def ids_of(data: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(data, dtype="<u4").tolist())


def random_texts(letters: str, count: int, longest: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(letters, k=rng.randint(0, longest))) for _ in range(count)]


TRICKY = random_texts("''  \n\tsrevlldmtaE1!é<|", 3000, 14)


def test_pieces_rejoin_and_split_where_the_library_splits():
    split = library_tokenizer(tokenizer_path()).pre_tokenizer
    pieces, counts, doubtful = split_texts(TRICKY)
    assert not len(doubtful) and "".join(pieces) == "".join(TRICKY)
    assert counts.tolist() == [len(split.pre_tokenize_str(t)) for t in TRICKY]


def test_encoder_equals_library(odd_texts):
    coder = encoder(tokenizer_path())
    for text in [*TRICKY[:500], *(t or "" for _, t in odd_texts)]:
        assert tuple(coder.encode(text).tolist()) == library_ids(text)


def test_counts_equal_library(odd_texts):
    texts = [*TRICKY, *(t or "" for _, t in odd_texts), "new letters \U000105C0 Ᲊ x"]
    assert token_counter(tokenizer_path()).count(texts).tolist() == [len(library_ids(t)) for t in texts]


def test_count_tokens_keeps_every_row(odd_docs, odd_texts, no_docs):
    rows = Counter(map(tuple, count_tokens(odd_docs, tokenizer_path()).collect()))
    assert rows == Counter((i, len((t or "").encode()), len(library_ids(t))) for i, t in odd_texts)
    assert count_tokens(no_docs, tokenizer_path()).count() == 0


def test_blocks_round_trip_whole_and_by_segment():
    rng = np.random.default_rng(1)
    parts = [(rng.zipf(1.3, size) % 50_000).astype(np.uint32)
             for size in (1, 17, SEGMENT_IDS, SEGMENT_IDS + 1, 5 * SEGMENT_IDS - 3)]
    table = FrequencyTable.from_counts(*np.unique(np.concatenate(parts), return_counts=True))
    blocks = encode_blocks(parts, table)
    for ids, block, found in zip(parts, blocks, decode_blocks(blocks, table)):
        assert (found == ids).all()
        segments = [decode_segment(block, table, i) for i in range(len(block.segment_words) // 4)]
        assert (np.concatenate(segments) == ids).all()


def test_damaged_block_is_noticed():
    table = FrequencyTable.from_counts(np.arange(700), np.ones(700))
    block, = encode_blocks([np.arange(5000, dtype=np.uint32) % 700], table)
    block.words = bytes([block.words[0] ^ 1]) + block.words[1:]
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([block], table)


def test_token_files_hold_documents_in_id_order(spark, odd_docs, odd_texts):
    path = scratch_dir(spark, "test-token-files")
    write_token_files(odd_docs, path, tokenizer_path(), end_id=2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert Counter((r["doc_id"], ids_of(r["ids"])) for r in rows) == Counter(
        (i, (*library_ids(t), 2)) for i, t in odd_texts)
    keys = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert keys == sorted(keys)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()


def test_empty_token_files(spark, no_docs):
    path = scratch_dir(spark, "test-token-files")
    write_token_files(no_docs, path, tokenizer_path())
    assert read_token_files(spark, path).count() == 0


def check_sequences(rows, window):
    """Sequences are gapless and full, or as long as a power of two."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        reach = 0
        for offset, length in sorted(places):
            assert offset == reach and length > 0
            reach += length
        assert reach == window or reach < window and reach & (reach - 1) == 0


def test_packing_keeps_every_id_once(odd_docs, odd_texts, no_docs):
    rows = pack_documents(odd_docs, tokenizer_path()).collect()
    check_sequences(rows, 1024)
    assert sum(r["length"] for r in rows) == sum(len(library_ids(t)) + 1 for _, t in odd_texts)
    for number, text in odd_texts[:52]:
        if number == 12:  # this row is repeated
            continue
        own = sorted((r["start"], ids_of(r["ids"])) for r in rows if r["doc_id"] == number)
        assert sum((ids for _, ids in own), ()) == (*library_ids(text), 0)
        assert all(r["doc_tokens"] == len(library_ids(text)) + 1 for r in rows if r["doc_id"] == number)
    assert pack_documents(no_docs, tokenizer_path()).count() == 0


def test_placement_minimises_the_sum_of_squares():
    rng, bins = random.Random(5), SumOfSquares(16, 0)
    for key in range(400):
        length, before = rng.randint(1, 15), bins.levels.copy()
        options = []
        for level in range(17 - length):
            if level and not before[level]:
                continue
            after = before.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            options.append((after ** 2).sum())
        bins.add(key, np.zeros(length, dtype=np.uint32))
        assert (bins.levels ** 2).sum() == min(options)


def test_chunked_encoding_equals_whole(odd_docs, odd_texts, no_docs):
    rows = encode_and_decode(odd_docs, tokenizer_path()).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in rows) == Counter(
        (i, library_ids(t), t or "") for i, t in odd_texts)
    assert encode_and_decode(no_docs, tokenizer_path()).count() == 0
