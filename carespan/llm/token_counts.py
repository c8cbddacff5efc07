"""Exact token counts by a tokenizer compiled into deterministic transducers.

Two transducers run one after the other.  The first cuts texts into pieces (see
``splitter``).  The second reads the bytes of a piece; each of its transitions
carries how many more tokens the piece has once that byte is read.

The last token of every prefix is unique, and a token may follow another one
exactly when encoding the two together gives the two back.  So all that matters
of a prefix is which vocabulary entries are under way, each with the token
before it.  These sets are the states.  They are made on demand, as most are
never met, and made anew when their number passes a bound.
"""

from __future__ import annotations

import functools
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carespan.llm.encoder import byte_letters, library_tokenizer, read_definition, token_bytes
from carespan.llm.splitter import split_texts
from carespan.llm.texts import text_slices

MOST_TRANSITIONS = 300_000
MOST_PIECES = 200_000
LONGEST_REMEMBERED = 32  # characters


class CountingTransducer:
    """Counts the tokens of a piece byte by byte."""

    def __init__(self, path: str):
        definition = read_definition(path)
        self.model = library_tokenizer(path).model
        letters = {b: c for c, b in byte_letters().items()}
        self.texts = {i: "".join(letters[b] for b in token)
                      for i, token in token_bytes(definition).items()}
        # A vocabulary entry and its beginnings, each as one number.
        self.nodes: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, int] = {}
        for i, token in token_bytes(definition).items():
            node = 0
            for byte in token:
                node = self.nodes.setdefault((node, byte), len(self.nodes) + 1)
            self.token_at[node] = i
        self.inner = {node for node, _ in self.nodes}
        self.follows: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, int] = {((0, -1, 0),): 0}
        self.members: list[tuple] = [((0, -1, 0),)]
        # Next state times 256, plus the change in tokens plus 128.
        self.moves: dict[int, int] = {}

    def may_follow(self, last: int, token: int) -> bool:
        if last < 0:
            return True
        pair = last, token
        if pair not in self.follows:
            if len(self.follows) > MOST_TRANSITIONS:
                self.follows.clear()
            found = self.model.tokenize(self.texts[last] + self.texts[token])
            self.follows[pair] = [t.id for t in found] == [last, token]
        return self.follows[pair]

    def move(self, state: int, byte: int) -> int:
        """The next state and by how much the number of tokens changes, in one number."""
        under_way, last, count = [], -1, 0
        for node, before, tokens in self.members[state]:
            node = self.nodes.get((node, byte))
            if node is None:
                continue
            if node in self.inner:
                under_way.append((node, before, tokens))
            token = self.token_at.get(node)
            if last < 0 and token is not None and self.may_follow(before, token):
                last, count = token, tokens + 1
        # Counts are kept relative to that of the whole prefix.
        key = (*((n, b, t - count) for n, b, t in under_way), (0, last, 0))
        number = self.states.get(key)
        if number is None:
            number = self.states[key] = len(self.members)
            self.members.append(key)
        return number << 8 | count + 128

    def count(self, piece: bytes) -> int:
        if len(self.moves) > MOST_TRANSITIONS:
            self.clear()
        state, total, moves = 0, 0, self.moves
        for byte in piece:
            key = state | byte
            step = moves.get(key)
            if step is None:
                step = moves[key] = self.move(state >> 8, byte)
            total += step & 255
            state = step & -256
        return total - 128 * len(piece)


class TokenCounter:
    """Counts the tokens of whole texts."""

    def __init__(self, path: str):
        self.specials = [t["content"] for t in read_definition(path)["added_tokens"]]
        self.library = library_tokenizer(path)
        self.pieces = CountingTransducer(path)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        pieces, sizes, doubtful = split_texts(texts)
        known = self.known
        if len(known) > MOST_PIECES:
            known.clear()
        long = {}
        for piece in {p for p in pieces if p not in known}:
            kept = known if len(piece) <= LONGEST_REMEMBERED else long
            kept[piece] = self.pieces.count(piece.encode())
        found = iter([known[p] if p in known else long[p] for p in pieces] if long
                     else map(known.__getitem__, pieces))
        counts = np.array([sum(islice(found, size)) for size in sizes.tolist()], dtype=np.int64)
        for i in {*doubtful.tolist(), *self._with_specials(texts)}:
            counts[i] = self._count_alone(texts[i], i in doubtful)
        return counts

    def _with_specials(self, texts: list[str]) -> list[int]:
        return [i for i, text in enumerate(texts) if any(s in text for s in self.specials)]

    def _count_alone(self, text: str, doubtful: bool) -> int:
        """A special string is one token and parts the text around it."""
        if doubtful:
            return len(self.library.encode(text, add_special_tokens=False))
        for special in self.specials:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + int(self.count(parts).sum())
        return int(self.count([text])[0])


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """The counter of a file, built once in each Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens of every text, by the tokenizer file at ``tokenizer``.

    Returns ``doc_id, n_bytes, n_tokens`` for each row of ``docs``, repeated
    rows included; a null text counts as empty, other columns are ignored.
    """
    def count(batches):
        counter = token_counter(tokenizer)
        for batch in batches:
            for ids, texts in text_slices(batch):
                n_bytes = pc.cast(pc.binary_length(texts), pa.int64())
                n_tokens = pa.array(counter.count(texts.to_pylist()))
                yield pa.record_batch([ids, n_bytes, n_tokens],
                                      names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
