"""Pack documents into fixed windows by the sum-of-squares rule.

A document goes to the window fill level that leaves the smallest sum of the
squared numbers of partly filled windows per level; only an array of these
numbers is needed to choose.  Each task packs its own documents, so nothing is
shuffled.  Windows still open at the end are emptied and refilled gap by gap,
and what is then left over is cut at powers of two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from carespan.llm.encoder import encoder
from carespan.llm.texts import text_slices

WINDOW = 1024
END_ID = 0
OPEN_TOKENS = 4_000_000  # held in open windows before they are emptied
SEQUENCE_BITS = 33  # sequences of one task


class SumOfSquares:
    """Places pieces into windows of ``size`` tokens and lists where they went."""

    def __init__(self, size: int, first_sequence: int):
        self.size = size
        self.next_sequence = first_sequence
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]
        self.open_tokens = 0
        self.placed: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> None:
        """Place a document; whole windows are cut off its front."""
        total, start = len(ids), 0
        while total - start >= self.size:
            self._emit([(key, start, ids[start:start + self.size], total)])
            start += self.size
        if start < total:
            self._place((key, start, ids[start:], total))

    def _place(self, piece: tuple) -> None:
        length = len(piece[2])
        # Moving a window from level h to h + length changes the sum of squares
        # by 2 * (N[h + length] - N[h] + 1); a full window leaves the sum.
        levels = self.levels
        change = 2 * (levels[length:] - levels[:self.size - length + 1]) + 2
        change[0] = 2 * levels[length] + 1  # a new window
        change[-1] = 1 - 2 * levels[self.size - length]
        change[1:][levels[1:self.size - length + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = self.windows[level].pop() if level else []
        window.append(piece)
        self.levels[level] -= level > 0
        if level + length == self.size:
            self._emit(window)
            self.open_tokens -= level
            return
        self.windows[level + length].append(window)
        self.levels[level + length] += 1
        self.open_tokens += length
        if self.open_tokens > OPEN_TOKENS:
            self.refill()

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.placed.append((key, start, len(ids), ids.astype("<u4").tobytes(), total,
                                self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def refill(self) -> None:
        """Join all open windows, fullest first, and cut them without gaps."""
        pieces = [p for level in reversed(self.windows) for window in level for p in window]
        left = self.open_tokens
        self.levels[:] = 0
        self.windows = [[] for _ in range(self.size + 1)]
        self.open_tokens = 0
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                key, start, ids, total = pieces.pop()
                if len(ids) > room:
                    pieces.append((key, start + room, ids[room:], total))
                    ids = ids[:room]
                window.append((key, start, ids, total))
                room -= len(ids)
            self._emit(window)

    def take(self) -> list[tuple]:
        placed, self.placed = self.placed, []
        return placed


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """Pack the token ids of all documents, each closed by ``end_id``.

    Returns one row per piece: ``doc_id, start`` (ids of its document before
    it), ``length, ids`` (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (in the sequence, without gaps).  Every id
    lies in exactly one piece.  A null text is an empty document; repeated rows
    and null ids are packed like others; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        coder = encoder(tokenizer)
        bins = SumOfSquares(window, TaskContext.get().partitionId() << SEQUENCE_BITS)
        key_type = None

        def rows():
            columns = list(zip(*bins.take())) or [()] * len(names)
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for keys, texts in text_slices(batch):
                for key, text in zip(keys.to_pylist(), texts.to_pylist()):
                    bins.add(key, np.append(coder.encode(text), np.uint32(end_id)))
                yield rows()
        if key_type is not None:
            bins.refill()
            yield rows()

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
