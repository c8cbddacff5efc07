"""Which tokens of two tokenizers cover the same text.

A token stands at a range of bytes.  For each token start of one side an as-of join
finds the token of the other side that covers it; both directions together give
every overlapping pair.  Bytes where tokens of both sides end part the text into
groups that translate into each other.

No token of either side reaches over a blank, so texts are cut there first, and a
passage that a process meets many times is aligned once.

How many documents link two ids is counted over the whole corpus.  Tasks look the
most frequent pairs up in a table of bounded size; rarer ones are joined.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from carespan.llm.encoder import encoder, tokenizer_path
from carespan.llm.scratch import written
from carespan.llm.texts import text_slices

SLICE_BYTES = 3_000_000
PASSAGE_BYTES = 100_000_000
KNOWN_PAIRS = 2_000_000
ID_BITS = 20


def piece_model_path(path: str | None = None) -> str:
    """The given SentencePiece model, or the one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class ByteSide:
    """Byte-level BPE; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.coding = encoder(path).coding
        names = encoder(path).bytes
        self.names = [names.get(i, b"") for i in range(max(names) + 1)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coding.encode_ordinary(" " + text) for text in texts]


class PieceSide:
    """SentencePiece, which puts a blank before the text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.names = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        if "▁" in piece.lstrip("▁"):
            raise ValueError(f"the piece {piece} reaches over a blank")
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Tokens:
    """Tokens of one side for a run of texts; ``start`` and ``end`` are bytes of all texts together."""

    ids: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def place(cls, ids: list[list[int]], names: list[bytes]) -> Tokens:
        flat = np.array([i for one in ids for i in one], dtype=np.int64)
        ends = np.cumsum(np.array([len(n) for n in names])[flat]) if len(flat) else flat
        return cls(flat, np.repeat(np.arange(len(ids)), [len(one) for one in ids]), np.append(0, ends)[:-1], ends)

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"start": self.start, "doc": self.doc, name: np.arange(len(self.ids))})


def overlaps(one: Tokens, other: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte."""
    a, b = one.frame("a"), other.frame("b")
    covered = [pd.merge_asof(a, b, on="start", by="doc"), pd.merge_asof(b, a, on="start", by="doc")]
    pairs = np.sort(np.concatenate([c["a"].to_numpy() * (len(b) + 1) + c["b"].to_numpy() for c in covered]))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]]
    return pairs // (len(b) + 1), pairs % (len(b) + 1)


def joined_names(tokens: list[int], names: list[bytes]) -> bytes:
    return b"".join([names[i] for i in tokens])


def decimals(numbers: np.ndarray) -> np.ndarray:
    """Numbers as texts; equal ones share an object."""
    different, places = np.unique(numbers, return_inverse=True)
    return np.array([str(i) for i in different.tolist()], dtype=object)[places]


def group_texts(one: Tokens, other: Tokens, texts: int) -> tuple[np.ndarray, list[str]]:
    """Number of groups of every text, and the groups as ``a1,a2|b1;a3|b2``."""
    cuts = np.intersect1d(one.end, other.end, assume_unique=True)
    doc = one.doc[np.searchsorted(one.end, cuts)]
    ids, signs, group = [], [], []
    for tokens, sign in ((one, "|"), (other, ";")):
        ids.append(decimals(tokens.ids))
        place = np.searchsorted(cuts, tokens.end)
        signs.append(np.array([",", sign], dtype=object)[(cuts[place] == tokens.end).astype(int)])
        group.append(2 * place + (sign == ";"))
    order = np.argsort(np.concatenate(group), kind="stable")
    parts = (np.concatenate(ids) + np.concatenate(signs))[order].tolist()
    edges = np.searchsorted(np.concatenate([one.doc, other.doc])[order], np.arange(texts + 1))
    return np.bincount(doc, minlength=texts), ["".join(parts[a:b])[:-1] for a, b in zip(edges[:-1], edges[1:])]


# White space before a blank: tokens can hold both.
UNCUT_BLANKS = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]


def passages(text: str) -> list[str]:
    """The text cut at blanks that follow a word; each passage stands for itself after a blank."""
    parts = text.split(" ")
    if parts[0] and parts[-1] and not any(blanks in text for blanks in UNCUT_BLANKS):
        return parts
    if not text:
        return []
    first = [i for i, part in enumerate(parts)
             if part and (not i or parts[i - 1] and not parts[i - 1][-1].isspace())]
    if not first or first[0]:
        first.insert(0, 0)
    return [" ".join(parts[a:b]) for a, b in zip(first, [*first[1:], len(parts)])]


class AlignedPassages:
    """Both sides' tokens of different passages, their overlapping pairs and groups.

    ``pairs[first[i]:first[i + 1]]`` are the linked ids of passage ``i``.
    """

    def __init__(self, texts: list[str], byte_side: ByteSide, piece_side: PieceSide):
        ids = byte_side.encode(texts), piece_side.encode(texts)
        self.whole = np.ones(len(texts), dtype=bool)
        for i, (text, a, b) in enumerate(zip(texts, *ids)):
            expected = b" " + text.encode()
            if joined_names(a, byte_side.names) != expected or joined_names(b, piece_side.names) != expected:
                self.whole[i] = False
                ids[0][i], ids[1][i] = [], []
        one, other = Tokens.place(ids[0], byte_side.names), Tokens.place(ids[1], piece_side.names)
        a, b = overlaps(one, other)
        self.pairs = one.ids[a] << ID_BITS | other.ids[b]
        self.first = np.searchsorted(one.doc[a], np.arange(len(texts) + 1))
        self.n_groups, groups = group_texts(one, other, len(texts))
        self.groups = np.array(groups, dtype=object)
        self.n_a, self.n_b = (np.array([len(i) for i in side], dtype=np.int64) for side in ids)

    def extend(self, other: AlignedPassages) -> None:
        """Add further passages behind these."""
        self.first = np.append(self.first, self.first[-1] + other.first[1:])
        for name in ("whole", "pairs", "n_groups", "groups", "n_a", "n_b"):
            setattr(self, name, np.append(getattr(self, name), getattr(other, name)))


class PassageTable:
    """Passages that a process has aligned; it starts anew when they take much memory."""

    def __init__(self, byte_path: str, piece_path: str):
        self.sides = ByteSide(byte_path), PieceSide(piece_path)
        self._clear()

    def _clear(self) -> None:
        self.numbers, self.size, self.found = {}, 0, AlignedPassages([], *self.sides)

    def look_up(self, texts: list[str]) -> np.ndarray:
        """The number of every text in ``found``."""
        if self.size > PASSAGE_BYTES:
            self._clear()
        fresh = [text for text in texts if text not in self.numbers]
        if fresh:
            self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh))))
            self.size += sum(map(len, fresh)) + 350 * len(fresh)
            self.found.extend(AlignedPassages(fresh, *self.sides))
        return np.array([self.numbers[text] for text in texts], dtype=np.int64)


@functools.cache
def passage_table(byte_path: str, piece_path: str) -> PassageTable:
    """The table of these two tokenizers, one in each Python process."""
    return PassageTable(byte_path, piece_path)


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Neighbouring numbers from each of ``first`` on, one range after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def align_texts(texts: list[str], table: PassageTable) -> dict[str, pa.Array]:
    """Token counts, groups and linked pairs of every text."""
    cut = [passages(text) for text in texts]
    numbers, different = pd.factorize(np.array([p for parts in cut for p in parts], dtype=object))
    numbers, found = table.look_up(different.tolist())[numbers], table.found
    first = np.cumsum([0, *map(len, cut)])
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = np.bincount(owner, ~found.whole[numbers], len(texts)) == 0 if len(numbers) else np.ones(len(texts), bool)

    def total(values: np.ndarray) -> pa.Array:
        sums = np.append(0, np.cumsum(values[numbers]))
        return pa.array(np.where(whole, sums[first[1:]] - sums[first[:-1]], 0).astype(np.int64))

    used = whole[owner]
    sizes = np.diff(found.first)[numbers[used]]
    linked = np.repeat(owner[used], sizes) << 2 * ID_BITS | found.pairs[ranges(found.first[numbers[used]], sizes)]
    linked, times = np.unique(linked, return_counts=True)
    reach = pa.array(np.searchsorted(linked, np.arange(len(texts) + 1) << 2 * ID_BITS), type=pa.int32())
    names = found.groups[numbers]
    return {
        "n_a": total(found.n_a), "n_b": total(found.n_b), "n_groups": total(found.n_groups),
        "groups": pa.array([";".join(names[a:b]) if w else "" for a, b, w in zip(first[:-1], first[1:], whole)],
                           type=pa.string()),
        "pairs": pa.ListArray.from_arrays(reach, pa.array(linked & (1 << 2 * ID_BITS) - 1)),
        "times": pa.ListArray.from_arrays(reach, pa.array(times.astype(np.int32)))}


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary (a) and a SentencePiece model (b) match in every text.

    Returns ``doc_id, n_a, n_b, n_groups, groups, pairs, times`` for each row.
    ``groups`` holds the ids of tokens that cover the same bytes, as
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the different linked ids, as
    ``a * 2**20 + b``, and ``times`` how often each is linked.  Both sides take
    the text after one blank; strings of special tokens are plain text.  A null
    or empty text has no tokens, nor has one that a side doesn't give back
    byte by byte.  Repeated rows are treated alike; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    byte_path, piece_path = tokenizer_path(byte_path), piece_model_path(piece_path)

    def align(batches):
        for batch in batches:
            for keys, texts in text_slices(batch, SLICE_BYTES):
                found = align_texts(texts.to_pylist(), passage_table(byte_path, piece_path))
                yield pa.record_batch([keys, *found.values()], names=["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, "
               "pairs array<bigint>, times array<int>")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: documents that link two ids, and whether none links the first one more often."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")),
                     "alignment-pairs")
    own = F.shiftright("pair", ID_BITS).alias("a")
    highest = counts.groupBy(own).agg(F.max("n").alias("highest"))  # a row per id of the vocabulary
    return (counts.withColumn("a", own).join(F.broadcast(highest), "a")
            .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))


def _least_known(counts: DataFrame, most: int) -> int:
    """A count that at most ``most`` pairs reach."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("pairs")).collect()
    power, left = 62, most
    for row in sorted(sizes, reverse=True):
        left -= row["pairs"]
        if left < 0:
            return 2 ** power
        power = row["power"]
    return 1


def rank_links(aligned: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Add how common the links of every text are in the corpus.

    Takes rows with ``pairs`` and ``times`` as ``align_tokens`` gives them and
    replaces the two columns by ``n_best``, the links to an id's most frequent
    partner (ties included), and ``count_sum``, the summed frequency of all links.
    A pair is as frequent as there are rows that link it.  Other columns stay.
    """
    stored = written(aligned.select(F.struct(*[c for c in aligned.columns if c not in ("pairs", "times")]).alias("row"),
                                    "pairs", "times", F.monotonically_increasing_id().alias("number")), "aligned-tokens")
    counts = written(_pair_counts(stored), "alignment-counts")
    least = _least_known(counts, known_pairs)
    known = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    known_keys, known_counts, known_best = (known.column(c).to_numpy() for c in ("pair", "n", "best"))

    def look_up(batch):
        """Text, pair, times and place in the table (or -1) of every link of a batch."""
        pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
        owner = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
        place = np.minimum(np.searchsorted(known_keys, pairs), len(known_keys) - 1)
        return owner, pairs, times, np.where(known_keys[place] == pairs, place, -1) if len(known_keys) else place * 0 - 1

    def add_known(batches):
        for batch in batches:
            owner, _, times, place = look_up(batch)
            sums = []
            for values in (known_best, known_counts):
                total = np.zeros(batch.num_rows, dtype=np.int64)
                np.add.at(total, owner[place >= 0], times[place >= 0] * values[place[place >= 0]].astype(np.int64))
                sums.append(pa.array(total))
            yield pa.record_batch([batch.column("row"), batch.column("number"), *sums],
                                  names=["row", "number", "n_best", "count_sum"])

    def rare_only(batches):
        for batch in batches:
            owner, pairs, times, place = look_up(batch)
            rare = place < 0
            yield pa.record_batch([batch.column("number").take(pa.array(owner[rare])), pa.array(pairs[rare]),
                                   pa.array(times[rare])], names=["number", "pair", "times"])

    schema = StructType([stored.schema["row"], stored.schema["number"]])
    schema = schema.add("n_best", LongType()).add("count_sum", LongType())
    found = stored.mapInArrow(add_known, schema)
    if least > 1:
        rare = (stored.select("pairs", "times", "number").mapInArrow(rare_only, "number bigint, pair bigint, times int")
                .join(counts.where(F.col("n") < least), "pair").groupBy("number")
                .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
                     F.sum(F.col("n") * F.col("times")).alias("rare_sum")))
        found = found.join(rare, "number", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))})
    return found.select("row.*", "n_best", "count_sum")
