"""Documents whose word shingles overlap, joined by T-occurrence search.

Equal shingle sets are one node from the start.  For the other nodes:

1. The smallest shingle hashes of a set are its sketch.  Two sets that reach the
   similarity have at least ``needed`` hashes of their sketches in common; the
   chance that a pair of them has fewer is below 1e-15.
2. A node whose sketch has fewer than ``needed`` hashes in common with all
   others together has no partner.  Of the others' hashes the rarest decide:
   partners share at least one of them, which sends both to a common group.
3. In a group, inverted lists lead from a shingle to the texts with it.  For
   each text the short lists are merged and counted, the longest ones are only
   probed for texts that can still reach the overlap (DivideSkip), and the
   overlap of the whole sets decides.

A group returns a spanning tree of its links instead of all pairs.  Large groups
are searched in pairs of blocks.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.llm.components import connected_components
from carespan.llm.scratch import written
from carespan.llm.texts import (ASCII_BLANKS, BASE, all_but, find_words, mix, text_slices,
                                window_hashes)

SHINGLE_WORDS = 5
PERCENT = 75
SKETCH = 64
MISS_CHANCE = 1e-15
BLOCK_SHINGLES = 1_000_000
BROADCAST_ROWS = 200_000
LONG_LIST_SHARE = 1.0  # weight of the list length in DivideSkip's choice


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer words is one shingle; one without words has none.
    """
    found = find_words(texts, all_but(ASCII_BLANKS), lower=True)
    hashes = found.hashes()
    windows = window_hashes(hashes, words)
    sets = []
    for a, b in zip(found.first.tolist(), found.first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(windows[a:b - words + 1]))
        elif b > a:
            value = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for word in hashes[a:b]:
                    value = value * np.uint64(BASE) + word
            sets.append(mix(np.array([value])))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def sketch_overlap(percent: int = PERCENT, size: int = SKETCH) -> int:
    """How many sketch hashes two partners share at least, but for ``MISS_CHANCE``."""
    share, below = percent / 100, 0.0
    for k in range(size + 1):
        below += comb(size, k) * share ** k * (1 - share) ** (size - k)
        if below > MISS_CHANCE:
            return k
    return size


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the set and its smallest hashes."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            for keys, texts in text_slices(batch):
                sets = shingle_sets(texts, words)
                with np.errstate(over="ignore"):
                    digests = [(s.sum(dtype=np.uint64), mix(s + np.uint64(BASE)).sum(dtype=np.uint64))
                               for s in sets]
                digests = np.array(digests, dtype=np.uint64).view(np.int64)
                yield pa.record_batch(
                    [keys, pa.array([len(s) for s in sets]), pa.array(digests[:, 0].copy()),
                     pa.array(digests[:, 1].copy()), pa.array([s[:SKETCH].view(np.int64) for s in sets],
                                                      type=pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, n_shingles bigint, digest_a bigint, digest_b bigint, "
                "sketch array<bigint>")


def _needed(size: Column, percent: int) -> Column:
    """Sketch hashes a set of this size shares with any partner."""
    own = F.ceil(size * percent / 100)
    return F.when(size * 100 <= SKETCH * percent, own).otherwise(
        F.least(own, F.lit(sketch_overlap(percent)))).cast("int")


def _groups(nodes: DataFrame, percent: int) -> DataFrame:
    """``group_id, node, n_shingles``; partners have a group in common."""
    postings = nodes.select("node", "n_shingles", F.explode("sketch").alias("hash"))
    shared = (postings.groupBy("hash").agg(F.count("*").alias("spread"), F.min("node").alias("group_id"))
              .where("spread > 1"))
    own = (postings.join(shared, "hash").groupBy("node", "n_shingles")
           .agg(F.sort_array(F.collect_list(F.struct("spread", "hash", "group_id"))).alias("hashes")))
    spare = F.size("hashes") - _needed(F.col("n_shingles"), percent) + 1
    rarest = F.slice("hashes", F.lit(1), F.greatest(spare, F.lit(0)))
    return own.select("node", "n_shingles",
                      F.explode(F.array_distinct(F.transform(rarest, lambda h: h["group_id"])))
                      .alias("group_id"))


class LinkSearch:
    """Links among the texts of one group, by inverted lists."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sizes = np.array([len(sets[i]) for i in self.order])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        hashes = np.concatenate([sets[i] for i in self.order])
        by_hash = np.argsort(hashes, kind="stable")
        self.members = owners[by_hash]
        hashes = hashes[by_hash]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        spread = np.diff(np.append(first, len(hashes)))
        # The inverted lists of each text, those with other texts only.
        list_of = np.repeat(np.arange(len(first)), spread)
        kept = spread[list_of] > 1
        own = np.argsort(self.members[kept], kind="stable")
        self.lists = list_of[kept][own]
        self.reach = np.searchsorted(self.members[kept][own], np.arange(len(sets) + 1))
        self.first, self.spread = first, spread
        self.root = np.arange(len(sets))

    def find(self, text: int) -> int:
        while self.root[text] != text:
            self.root[text] = self.root[self.root[text]]
            text = self.root[text]
        return text

    def components(self) -> np.ndarray:
        """For every given set, the number of one set that it is linked with."""
        for text in range(1, len(self.sizes)):
            self._search(text)
        roots = np.empty(len(self.order), dtype=np.int64)
        roots[self.order] = self.order[[self.find(i) for i in range(len(self.order))]]
        return roots

    def _search(self, text: int) -> None:
        """Link a text with the smaller ones that overlap with it enough."""
        size = self.sizes[text]
        needed = -(-self.percent * size // 100)
        lists = self.lists[self.reach[text]:self.reach[text + 1]]
        if len(lists) < needed:
            return
        lists = lists[np.argsort(self.spread[lists], kind="stable")]
        probed = int(needed / (LONG_LIST_SHARE * np.log2(self.spread[lists[-1]]) + 1))
        short, long = lists[:len(lists) - probed], lists[len(lists) - probed:]
        counts = np.bincount(self._merged(short), minlength=text)[:text]
        found = np.flatnonzero(counts >= needed - probed)
        found = found[self.sizes[found] * 100 >= self.percent * size]
        counts = counts[found]
        for left, number in enumerate(long[::-1]):
            alive = counts >= needed - (probed - left)
            found, counts = found[alive], counts[alive]
            if not len(found):
                return
            members = self.members[self.first[number]:self.first[number] + self.spread[number]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            counts = counts + (members[place] == found)
        linked = 100 * counts >= self.percent * (size + self.sizes[found] - counts)
        for other in found[linked].tolist():
            self.root[self.find(other)] = self.find(text)

    def _merged(self, lists: np.ndarray) -> np.ndarray:
        """The members of several lists one after the other."""
        spread = self.spread[lists]
        skipped = np.repeat(self.first[lists] - np.cumsum(spread) + spread, spread)
        return self.members[skipped + np.arange(len(skipped))]


def _links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect the linked nodes of every group."""
    groups = written(groups, "jaccard-groups")
    sizes = (groups.groupBy("group_id").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("members"))
             .where("members > 1")
             .select("group_id", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(block, other).alias("low"),
                                               F.greatest(block, other).alias("high")))
    members = (groups.join(sizes, "group_id").select("group_id", "node", F.explode(pairs).alias("part")))
    # Few documents have partners, as a rule; then their texts need no shuffle.
    if groups.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(table: pa.Table) -> pa.Table:
        nodes, sets = table.column("node").combine_chunks(), []
        batch = pa.record_batch([nodes, table.column("text").combine_chunks()], names=["node", "text"])
        for _, texts in text_slices(batch):
            sets += shingle_sets(texts, words)
        roots = LinkSearch(sets, percent).components()
        return pa.table({"a": nodes, "b": nodes.take(pa.array(roots))})

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members, "node")
    return (texts.groupBy("group_id", "part").applyInArrow(search, f"a {kind}, b {kind}")
            .where("a <> b"))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near copies that every document belongs to.

    Two documents are linked if their sets of distinct ``words``-word shingles
    have a Jaccard similarity of ``percent`` or more.  Returns ``doc_id,
    n_shingles, component_id`` for each row: the smallest id that links lead to,
    itself included.  Texts without words are linked with nothing.  Rows with
    one id count as one document; a row without id has no component.  Other
    columns are ignored.
    """
    sketches = written(_sketches(docs, words), "jaccard-sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = usable.groupBy("digest_a", "digest_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"))
    nodes = written(nodes, "jaccard-nodes")
    links = written(_links(docs, _groups(nodes, percent), words, percent), "jaccard-links")
    components = connected_components(links)
    labels = (nodes.join(components, "node", "left")
              .select("digest_a", "digest_b", F.coalesce("component", "node").alias("component_id")))
    # An empty set has its own digest, which no node has.
    return (sketches.drop("sketch").join(labels, ["digest_a", "digest_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))
