"""Exact best matches by inner product, with bounds from segment statistics.

A vector is cut into segments; each has a mean and a deviation (the norm of what
is left without the mean).  In every segment the inner product is at most
``length * mean * mean' + deviation * deviation'``, so the sum bounds the score
from above, which is the same as bounding the distance from below.  Bounds over
few long segments come first and drop most candidates, those over more and
shorter segments drop further ones, and only the survivors are scored exactly.

Candidates are spread over blocks, and blocks of queries are sent to each of
them; a task holds one block of either at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means times the root of the segment length, and deviations, per segment."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    sums = np.add.reduceat(vectors, edges[:-1], axis=1)
    squares = np.add.reduceat(vectors * vectors, edges[:-1], axis=1)
    return sums / np.sqrt(lengths), np.sqrt(np.maximum(squares - sums * sums / lengths, 0))


class CandidateBlock:
    """Candidates of one width, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.levels = [np.hstack(segment_statistics(self.vectors, s)) for s in SEGMENTS]

    def best(self, query_ids: np.ndarray, queries: np.ndarray, count: int):
        """``query, candidate, score`` of the best ``count`` candidates of each query."""
        levels = [np.hstack(segment_statistics(queries, s)) for s in SEGMENTS]
        coarse = levels[0] @ self.levels[0].T
        # What rounding can take off a bound.
        slack = 1 + 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(self.vectors, axis=1).max()
        for i, (own, query) in enumerate(zip(query_ids, queries)):
            bound = coarse[i] + slack[i]
            other = self.ids != own
            likely = np.argpartition(-bound, min(4 * count, len(bound) - 1))[:4 * count + 1]
            scores = np.sort(self._scores(likely[other[likely]], query))
            least = scores[-count] if len(scores) >= count else -np.inf
            alive = np.flatnonzero((bound >= least) & other)
            for own_level, query_level in zip(self.levels[1:], levels[1:]):
                if len(alive) > count:
                    alive = alive[own_level[alive] @ query_level[i] + slack[i] >= least]
            scores = self._scores(alive, query)
            top = np.lexsort((self.ids[alive], -scores))[:count]
            for place, score in zip(alive[top], scores[top]):
                yield own, self.ids[place], int(score)

    def _scores(self, places: np.ndarray, query: np.ndarray) -> np.ndarray:
        return self.vectors[places] @ query


def scaled(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of every component, or null unless all are finite numbers."""
    components = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * factor).cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, components)


def best_matches(vectors: DataFrame, is_query: Column, count: int = 5, factor: int = 256) -> DataFrame:
    """The ``count`` rows with the largest inner product for every query row.

    ``vectors`` has an integer ``vec_id`` and an ``embedding`` array, which is
    scaled to whole numbers first; other columns are ignored.  Returns
    ``query_id, rank, vec_id, score``, ties to the smaller id.  A row stored
    several times counts once.  A query never matches rows of its own id.  Rows
    without id or with a null vector, null or non-finite components take no part,
    and vectors are compared with those of the same width only.  Scores are exact below 2**53.
    """
    usable = (vectors.select("vec_id", scaled(F.col("embedding"), factor).alias("vector"),
                             is_query.alias("is_query"))
              .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
              .withColumn("width", F.size("vector")))
    blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    row_hash = F.xxhash64("vec_id", "vector")
    candidates = usable.select("width", F.pmod(row_hash, F.lit(blocks)).cast("int").alias("block"),
                               F.lit(0).alias("kind"), "vec_id", "vector")
    queries = usable.where("is_query").select(
        "width", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(1).alias("kind"), "vec_id", "vector")

    def search(batches):
        place, held, block = None, [], None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:4]]
            width, number, kind, ids = columns
            values = batch.column(4).flatten().to_numpy(zero_copy_only=False)
            reach = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
            key = np.stack([width, number, kind])
            edges = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            found = []
            for a, b in zip([0, *edges], [*edges, len(ids)]):
                rows = values[reach[a]:reach[b]].reshape(b - a, width[a])
                if kind[a] == 0:
                    if place != (width[a], number[a]):
                        place, held, block = (width[a], number[a]), [], None
                    held.append((ids[a:b], rows))
                    continue
                if place != (width[a], number[a]):
                    continue
                if block is None:
                    block = CandidateBlock(*(np.concatenate(part) for part in zip(*held)))
                for c in range(0, b - a, BLOCK_QUERIES):
                    found += block.best(ids[a:b][c:c + BLOCK_QUERIES], rows[c:c + BLOCK_QUERIES], count)
            if found:
                yield pa.record_batch([pa.array(c, type=pa.int64()) for c in zip(*found)],
                                      names=["query_id", "vec_id", "score"])

    # Copies of a row meet in its block; they must not take several places there.
    together = (candidates.unionAll(queries).repartition("width", "block").distinct()
                .sortWithinPartitions("width", "block", "kind"))
    found = together.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
