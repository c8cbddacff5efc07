"""BPE encoding and decoding that works out shared passages once.

A rolling hash cuts texts where their content says so, hence a passage that
several documents share is cut alike in all of them.  Documents are brought
together by their smallest chunk hash, and each task encodes and decodes a
chunk when it first meets it.  Ids next to a cut can be wrong, as merges cross
it.  So at every join the text from the last point of the left chunk that no
merge can cross to the first such point of the right one is encoded anew; from
there on the chunk's own ids agree with those of the whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carespan.llm.encoder import Encoder, encoder
from carespan.llm.texts import BYTE_VALUES, mix, text_bytes, text_slices

CHUNK_BITS = 10  # chunks have about 2**10 bytes
WINDOW_DOUBLINGS = 5  # the rolling hash sees 2**5 bytes
REMEMBERED_CHARS = 8_000_000

# No piece of the split rule reaches from other characters into a plain space.
FIRM_POINT = re.compile(r"(?<=\S) ")


def cut_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Content-defined cuts as byte positions, the hashes there, and where texts start."""
    data, offsets = text_bytes(texts)
    rolling, factor = BYTE_VALUES[data], 0x9E3779B97F4A7C15
    for doubling in range(WINDOW_DOUBLINGS):
        reach = 1 << doubling
        rolling[reach:] = rolling[reach:] + rolling[:-reach] * np.uint64(factor)
        factor = factor * factor % (1 << 64)
    rolling = mix(rolling)
    cuts = np.flatnonzero(rolling[:-1] >> np.uint64(64 - CHUNK_BITS) == 0) + 1
    cuts = cuts[data[cuts] & 0xC0 != 0x80]  # between characters only
    return cuts, rolling[cuts - 1], offsets


def chunks_of(texts: pa.Array) -> list[list[str]]:
    """The chunks of every text."""
    cuts, _, offsets = cut_points(texts)
    data = text_bytes(texts)[0].tobytes()
    edges = np.union1d(cuts, offsets)
    pieces = [data[a:b].decode("utf-8", "replace") for a, b in zip(edges.tolist(), edges[1:].tolist())]
    first = np.searchsorted(edges, offsets).tolist()
    return [pieces[a:b] for a, b in zip(first, first[1:])]


class ChunkCoder:
    """Encodes and decodes texts chunk by chunk, remembering the chunks."""

    def __init__(self, coder: Encoder):
        self.coder = coder
        self.known: dict[str, tuple] = {}
        self.held = 0

    def chunk(self, text: str) -> tuple[str, np.ndarray, str, str] | None:
        """Its loose head, ids and decoded text between firm points, and loose tail."""
        if text not in self.known:
            if self.held > REMEMBERED_CHARS:
                self.known.clear()
                self.held = 0
            firm = [m.start() for m in FIRM_POINT.finditer(text)]
            found = None
            if firm:
                ids = self.coder.encode(text[firm[0]:firm[-1]])
                found = text[:firm[0]], ids, self.coder.decode(ids), text[firm[-1]:]
            self.known[text] = found
            self.held += len(text)
        return self.known[text]

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, str]:
        """Ids of a whole text and the text they decode to."""
        ids, decoded, loose = [], [], ""

        def join(text):
            again = self.coder.encode(text)
            ids.append(again)
            decoded.append(self.coder.decode(again))

        for text in chunks:
            found = self.chunk(text)
            if found is None:
                loose += text
                continue
            head, own, own_text, tail = found
            join(loose + head)
            ids.append(own)
            decoded.append(own_text)
            loose = tail
        join(loose)
        return np.concatenate(ids), "".join(decoded)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text and the text that these ids decode to.

    Returns ``doc_id, ids, decoded`` for each row, repeated rows included.  A
    null text is read as an empty one; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def meet(batches):
        for batch in batches:
            for keys, texts in text_slices(batch):
                cuts, hashes, offsets = cut_points(texts)
                least = np.full(len(texts), np.iinfo(np.uint64).max, dtype=np.uint64)
                np.minimum.at(least, np.searchsorted(offsets, cuts, side="right") - 1, hashes)
                yield pa.record_batch([keys, texts, pa.array(least.view(np.int64))],
                                      names=["doc_id", "text", "meeting"])

    def encode(batches):
        coder = ChunkCoder(encoder(tokenizer))
        for batch in batches:
            for keys, texts in text_slices(batch):
                coded = [coder.encode(chunks) for chunks in chunks_of(texts)]
                lengths = np.cumsum([0, *(len(ids) for ids, _ in coded)])
                ids = np.concatenate([ids for ids, _ in coded]).astype(np.int32)
                yield pa.record_batch(
                    [keys, pa.ListArray.from_arrays(pa.array(lengths, type=pa.int32()), pa.array(ids)),
                     pa.array([text for _, text in coded], type=pa.string())],
                    names=["doc_id", "ids", "decoded"])

    # Rebalancing splits the partition of a large group of copies.
    return (docs.select("doc_id", "text")
            .mapInArrow(meet, f"doc_id {kind}, text string, meeting bigint")
            .hint("rebalance", "meeting").select("doc_id", "text")
            .mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string"))
