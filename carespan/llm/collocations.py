"""Phrases whose words occur together more often than apart.

Phrases grow by one word a pass.  Every place of a text where a frequent phrase
begins holds a unit; two units at neighbouring places that are both frequent make
one that is a word longer.  So each pass counts pairs of units:

* the most frequent units are numbered by rank, and the table of their pairs is cut
  into square tiles; a tile with many pairs is counted directly with ``bincount``,
  one with few is sorted and counted by coordinates;
* pairs with a rarer unit are sorted and counted by their keys.

The frequent pairs are the units of the next pass and are ranked anew.  Tasks learn
which units are frequent from a bitmap of fixed size.  Units that share their bits with
frequent ones cost some more pairs, which are dropped when all counts are known, so
the results are exact.

A last pass finds the words of the frequent phrases.  Every count comes with the mark
of one text that holds the phrase, a short hash of its words.  Only texts with that
mark name the phrase, so that the names don't grow with the number of tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespan.llm.scratch import written
from carespan.llm.texts import BASE, all_but, find_words, mix, text_slices

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000

TILE = 1024
TILES = 8  # in a row
DENSE_SHARE = 1 / 16  # pairs per cell from which a tile is counted directly
RANK_BITS = 20
SEEN_BITS = 21
MAP_BITS = 26
MARK_BITS = 15
WORDS_AT_ONCE = 4_000_000
PARTS = 64

BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
NO_LANGUAGE = "und"


def language_keys(languages: pa.Array) -> np.ndarray:
    """A 64-bit value for the language of every text."""
    found = find_words(languages, np.ones(256, dtype=bool))
    keys = np.zeros(len(languages), dtype=np.uint64)
    keys[found.owners()] = found.hashes()
    return mix(keys)


def find_units(languages: pa.Array, texts: pa.Array):
    """The words of some texts, their keys, the runs without a break that they stand in and the marks of their texts.

    Equal words of different languages have different keys.
    """
    words = find_words(texts, all_but(BREAKS + BLANKS), lower=True)
    owner = words.owners()
    keys = mix(words.hashes() ^ language_keys(languages)[owner])
    breaks = np.cumsum(~all_but(BREAKS)[words.data], dtype=np.int32)
    sums = np.append(np.zeros(1, dtype=np.uint64), np.cumsum(keys, dtype=np.uint64))
    marks = (mix(np.diff(sums[words.first])) >> np.uint64(64 - MARK_BITS)).astype(np.int16)
    return words, keys, breaks[words.starts] + owner, marks[owner]


def counted_keys(keys: np.ndarray, marks: np.ndarray, others: tuple = ()) -> pa.RecordBatch:
    """``key, n, mark`` of all different keys, with the mark of one of their texts.

    ``others`` are keys that are counted already, with their counts and marks.
    """
    order = np.argsort(keys)
    keys = keys[order]
    edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    found = keys[edges], np.diff(np.append(edges, len(keys))), marks[order[edges]]
    if others:
        found = [np.concatenate(c) for c in zip(found, others)]
    return pa.record_batch([pa.array(found[0].view(np.int64)), *map(pa.array, found[1:])], names=["key", "n", "mark"])


def marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """One value for a key and a mark, which changes the first and the last digits."""
    marks = marks.astype(np.uint64)
    return keys ^ marks ^ (marks << np.uint64(64 - MARK_BITS))


def longer(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Keys of the phrases that two neighbouring units make."""
    return mix(one * np.uint64(BASE) + other)


def count_tiles(first: np.ndarray, second: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of ranks, how often each occurs and the mark of one place, tile by tile."""
    tile = first // TILE * TILES + second // TILE
    cell = first % TILE * TILE + second % TILE
    order = np.argsort(tile.astype(np.uint8), kind="stable")
    edges = np.searchsorted(tile[order], np.arange(TILES * TILES + 1))
    found = []
    for number, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a == b:
            continue
        cells, cell_marks = cell[order[a:b]], marks[order[a:b]]
        if b - a >= DENSE_SHARE * TILE * TILE:
            counts = np.bincount(cells)
            mark_at = np.zeros(len(counts), dtype=marks.dtype)
            mark_at[cells] = cell_marks
            cells = np.flatnonzero(counts)
            counts, cell_marks = counts[cells], mark_at[cells]
        else:
            cells, places, counts = np.unique(cells, return_index=True, return_counts=True)
            cell_marks = cell_marks[places]
        found.append((cells // TILE + number // TILES * TILE, cells % TILE + number % TILES * TILE, counts, cell_marks))
    empty = np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (empty, empty, empty, marks[:0])


class FrequentUnits:
    """What tasks know of the units of a pass: a bitmap of all, and ranks of the first ones."""

    def __init__(self, bitmap: np.ndarray, ranked: np.ndarray):
        self.bitmap, self.ranked = bitmap, ranked
        self.unused_bits = np.uint64(64 - (len(bitmap) * 64 - 1).bit_length())
        # Of units with one slot the most frequent has a rank; the others are counted by key.
        self.rank_at = np.full(1 << RANK_BITS, -1, dtype=np.int16)
        self.rank_at[self._slots(ranked)[::-1]] = np.arange(len(ranked))[::-1]

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(64 - RANK_BITS)

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        """Whether both bits of a key are set, those of its first and of its last digits."""
        found = np.ones(len(keys), dtype=bool)
        for slot in (keys >> self.unused_bits, keys & np.uint64(len(self.bitmap) * 64 - 1)):
            found &= (self.bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank of every key, -1 for those without."""
        if not len(self.ranked):
            return np.full(len(keys), -1)
        rank = self.rank_at[self._slots(keys)].astype(np.int64)
        return np.where(self.ranked[rank] == keys, rank, -1)

    def count_pairs(self, first: np.ndarray, second: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        """``key, n, mark`` of all different pairs."""
        one, other = self.ranks(first), self.ranks(second)
        inside = (one >= 0) & (other >= 0)
        a, b, counts, found = count_tiles(one[inside], other[inside], marks[inside])
        return counted_keys(longer(first[~inside], second[~inside]), marks[~inside],
                            (longer(self.ranked[a], self.ranked[b]), counts, found))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")


def _summed(counts: DataFrame) -> DataFrame:
    """Total count of every key and one of its marks.

    Tasks have counted what they hold, and most keys are rare, so a second count
    before the shuffle would hardly save a row.
    """
    return counts.repartition("key").groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))


def _count_words(docs: DataFrame) -> DataFrame:
    """``key, n, mark`` of every word."""
    at_once = WORDS_AT_ONCE

    def count(batches):
        held, waiting = [], 0
        for batch in batches:
            for languages, texts in text_slices(batch):
                _, units, _, marks = find_units(languages, texts)
                held.append((units, marks))
                waiting += len(units)
                if waiting >= at_once:
                    yield counted_keys(*(np.concatenate(c) for c in zip(*held)))
                    held, waiting = [], 0
        if waiting:
            yield counted_keys(*(np.concatenate(c) for c in zip(*held)))

    return _summed(_texts(docs).mapInArrow(count, "key bigint, n bigint, mark smallint"))


def _known(units: DataFrame) -> FrequentUnits:
    """Bitmap and ranks of frequent units; both are of bounded size."""
    slots = F.array(F.shiftrightunsigned("key", 64 - MAP_BITS), F.col("key").bitwiseAND((1 << MAP_BITS) - 1))
    rows = (units.select(F.explode(slots).alias("slot"))
            .select(F.shiftright("slot", 6).alias("place"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
            .groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << MAP_BITS - 6, dtype=np.uint64)
    bitmap[rows.column("place").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    first = units.orderBy(F.desc("n"), "key").limit(TILE * TILES).select("key").toArrow()
    return FrequentUnits(bitmap, first.column("key").to_numpy().view(np.uint64))


def _count_phrases(docs: DataFrame, known: FrequentUnits, size: int) -> DataFrame:
    """``key, n, mark`` of phrases with ``size`` words made of two frequent units."""
    at_once = WORDS_AT_ONCE

    def count(batches):
        held, waiting = [], 0
        for batch in batches:
            for languages, texts in text_slices(batch):
                _, units, piece, marks = find_units(languages, texts)
                for _ in range(size - 2):
                    units = longer(units[:-1], units[1:])
                frequent = known.maybe(units)
                whole = piece[:max(0, len(piece) - size + 1)] == piece[size - 1:]
                pairs = np.flatnonzero(frequent[:-1] & frequent[1:] & whole)
                held.append((units[pairs], units[pairs + 1], marks[pairs]))
                waiting += len(pairs)
                if waiting >= at_once:
                    yield known.count_pairs(*(np.concatenate(c) for c in zip(*held)))
                    held, waiting = [], 0
        if waiting:
            yield known.count_pairs(*(np.concatenate(c) for c in zip(*held)))

    return _summed(_texts(docs).mapInArrow(count, "key bigint, n bigint, mark smallint"))


class FirstSeen:
    """Picks the known keys that a task has not met lately, in texts with their marks."""

    def __init__(self, known: FrequentUnits):
        self.known, self.seen = known, np.zeros(1 << SEEN_BITS, dtype=np.uint64)

    def fresh(self, keys: np.ndarray, marks: np.ndarray, usable: np.ndarray | bool = True) -> np.ndarray:
        """One place of every new key among the usable ones."""
        slots = keys >> np.uint64(64 - SEEN_BITS)
        places = np.flatnonzero((self.seen[slots] != keys) & usable)
        places = places[self.known.maybe(marked(keys[places], marks[places]))]
        places = places[np.unique(keys[places], return_index=True)[1]]
        self.seen[slots[places]] = keys[places]
        return places


def _find_names(docs: DataFrame, known: FrequentUnits) -> DataFrame:
    """What the known keys stand for, and how long the texts are; ``known`` holds the keys with their marks.

    Names can be repeated.  Words have ``key, lang, word``, phrases ``key, first, second`` with the units
    that they are made of, and rows without key ``lang, n`` with a number of words.
    """
    longest = LONGEST
    columns = {"key": pa.int64(), "first": pa.int64(), "second": pa.int64(), "lang": pa.string(),
               "word": pa.string(), "n": pa.int64()}

    def rows(**values):
        size = len(next(iter(values.values())))
        return pa.record_batch([pa.array(values[c].view(np.int64) if kind == pa.int64() else values[c], type=kind)
                                if c in values else pa.nulls(size, kind) for c, kind in columns.items()], names=list(columns))

    def find(batches):
        names = FirstSeen(known)
        for batch in batches:
            for languages, texts in text_slices(batch):
                words, units, piece, marks = find_units(languages, texts)
                yield rows(lang=languages, n=np.diff(words.first).astype(np.int64))
                places = names.fresh(units, marks)
                data, ends = words.data.tobytes(), zip(words.starts[places].tolist(), words.ends[places].tolist())
                yield rows(key=units[places], lang=languages.take(pa.array(words.owners()[places])),
                           word=[data[a:b].decode() for a, b in ends])
                for size in range(2, longest + 1):
                    phrases = longer(units[:-1], units[1:])
                    places = names.fresh(phrases, marks, piece[:max(0, len(piece) - size + 1)] == piece[size - 1:])
                    yield rows(key=phrases[places], first=units[places], second=units[places + 1])
                    units = phrases

    return _texts(docs).mapInArrow(find, ", ".join(
        f"{c} {'bigint' if kind == pa.int64() else 'string'}" for c, kind in columns.items()))


def _described(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with their words and the counts on both sides of every cut."""
    head = shorter.select(F.col("key").alias("first"), "lang", F.col("phrase").alias("head"),
                          F.concat("lefts", F.array("n")).alias("lefts"))
    tail = shorter.select(F.col("key").alias("second"), "last", F.concat(F.array("n"), "rights").alias("rights"))
    return (pairs.join(head, "first").join(tail, "second")
            .select("key", "lang", F.concat_ws(" ", "head", "last").alias("phrase"), "last", "n", "lefts", "rights"))


def _uncovered(phrases: DataFrame, longer_pairs: DataFrame) -> DataFrame:
    """Phrases that don't mostly occur inside one that is a word longer.

    Longer ones still need no look: a phrase between the two occurs at least as
    often as they do.
    """
    around = (longer_pairs.select(F.col("first").alias("key"), "n")
              .unionAll(longer_pairs.select(F.col("second").alias("key"), "n"))
              .groupBy("key").agg(F.max("n").alias("around")))
    covered = F.coalesce(F.col("around"), F.lit(0)).cast("decimal(20,0)") * 100 >= (
        F.col("n").cast("decimal(20,0)") * COVERED_PERCENT)
    return phrases.join(around, "key", "left").where(~covered).drop("around")


def find_collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of every language, by how firmly they stick together.

    A phrase never crosses punctuation or a line end; A to Z are folded.  With
    ``a`` occurrences of the phrase and ``l`` and ``r`` of the parts that a cut
    leaves, its score is ``2,000,000 a / (l + r)`` at the lowest-scoring cut.
    Phrases need ``least_count`` occurrences and are left out if 80 % of them lie
    inside one longer phrase.  Returns ``lang, rank, phrase, a, l, r, n, score``
    with ``n`` words in all texts of the language; ties go to the more frequent,
    then to the first phrase in byte order.  Texts without language count as
    ``und``; null and empty texts have no words; repeated rows count each; other
    columns are ignored.
    """
    frequent = F.col("n") >= least_count
    counts = [written(_count_words(docs).where(frequent), "collocation-counts")]
    for size in range(2, LONGEST + 1):
        pairs = _count_phrases(docs, _known(counts[-1]), size)
        counts.append(written(pairs.where(frequent), "collocation-counts"))
    # The same value as ``marked`` gives.
    key = F.col("key").bitwiseXOR(F.col("mark").cast("bigint")).bitwiseXOR(
        F.shiftleft(F.col("mark").cast("bigint"), 64 - MARK_BITS))
    with_marks = reduce(DataFrame.unionAll, counts).select(key.alias("key"), "n")
    names = written(_find_names(docs, _known(with_marks)), "collocation-names")
    counts = [c.drop("mark") for c in counts]
    totals = names.where("key is null").groupBy("lang").agg(F.sum("n").alias("total"))
    words = names.where("word is not null").select("key", "lang", "word").distinct()
    parts = (names.where("first is not null").groupBy("key")
             .agg(F.min("first").alias("first"), F.min("second").alias("second")))

    no_counts = F.array().cast("array<bigint>")
    phrases = counts[0].join(words, "key").select(
        "key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
        no_counts.alias("lefts"), no_counts.alias("rights"))
    found = []
    for counted in counts[1:]:
        pairs = written(counted.join(parts, "key"), "collocation-pairs")
        if found:
            found[-1] = _uncovered(found[-1], pairs)
        phrases = written(_described(pairs, phrases), "collocation-phrases")
        found.append(phrases)

    cuts = F.expr(f"""array_min(transform(sequence(0, size(lefts) - 1), i -> struct(
        cast(n as decimal(28,0)) * {SCALE} div (cast(lefts[i] as decimal(20,0)) + rights[i]) as score,
        i, lefts[i] as l, rights[i] as r)))""")
    scored = reduce(DataFrame.unionAll, found).select("key", "lang", "phrase", F.col("n").alias("a"), cuts.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod("key", F.lit(PARTS)).alias("part"))
    # The best of every part first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for groups in (["lang", "part"], ["lang"]):
        scored = (scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
                  .where(F.col("rank") <= top))
    return (scored.join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r",
                    F.col("total").alias("n"), "score"))
