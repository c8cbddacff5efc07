"""Near copies among embeddings, found by lattice hashing.

1. Equal vectors of one label count as one node.
2. Every node is hashed to a home cell in several tables and also visits the
   neighbouring cells that it lies closest to (``carespan.llm.lattice``).  The
   number of tables follows from the chance to miss a pair at the limit.
3. Nodes that meet in a cell are compared by cosine.  A pair that meets more than
   once counts where it meets first, which both ends' cells tell, so links are
   counted without a list of pairs.  A cell with many nodes is compared in pairs
   of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.llm.components import connected_components
from carespan.llm.lattice import PROBES, LatticeTables, meeting, points_for, tables_for
from carespan.llm.runs import whole_runs
from carespan.llm.scratch import written

SIMILARITY = 0.93
MISS_CHANCE = 1e-5
BLOCK_NODES = 4096
ROWS_AT_ONCE = 256


def comparable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors of one width, scaled to length 1 in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _with_cells(nodes: DataFrame, tables: int, points: int) -> DataFrame:
    """Nodes with their cells in all tables, the home cell of each table first."""

    def place(batches):
        known = {}
        for batch in batches:
            widths = batch.column("width").to_numpy()
            found = np.zeros((batch.num_rows, tables * (PROBES + 1)), dtype=np.int32)
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                if width not in known:
                    known[width] = LatticeTables(width, tables, points)
                units = unit_rows(batch.column("vector").take(pa.array(rows)), width)
                for some in np.array_split(np.arange(len(rows)), -(-len(rows) // 2048)):
                    found[rows[some]] = known[width].cells(units[some]).reshape(len(some), -1)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(found) + 1) * found.shape[1], type=pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "cells"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(place, f"{columns}, cells array<int>")


class CellMembers:
    """Nodes that meet in one cell of one table, or two blocks of them."""

    def __init__(self, table: int, units: np.ndarray, cells: np.ndarray, home: np.ndarray, block: np.ndarray,
                 digest: np.ndarray, copies: np.ndarray, similarity: float):
        self.table, self.units, self.cells, self.home = table, units, cells, home
        self.block, self.digest, self.copies, self.similarity = block, digest, copies, similarity

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Linked vectors per node that are first met here, and a node that each is connected with."""
        count = len(self.units)
        linked, root = np.zeros(count, dtype=np.int64), np.arange(count)
        mixed = self.block.min() != self.block.max()
        for a in range(0, count, ROWS_AT_ONCE):
            rows = slice(a, min(a + ROWS_AT_ONCE, count))
            near = self.units[rows] @ self.units[a:].T >= self.similarity
            near &= np.arange(a, a + len(near))[:, None] < np.arange(a, count)
            near &= self.home[rows, None] | self.home[a:]
            if mixed:
                near &= self.block[rows, None] != self.block[a:]
            one, other = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if not len(one):
                continue
            near = near[np.ix_(one, other)]
            one, other = one + a, other + a
            near &= self.digest[one, None] != self.digest[other]
            for i, row in zip(one, near):
                together = np.unique(root[np.append(other[row], i)])
                if len(together) > 1:
                    root[np.isin(root, together)] = together[0]
            near &= self._first_met(one, other)
            linked[one] += near @ self.copies[other]
            linked[other] += self.copies[one] @ near
        return linked, root

    def _first_met(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which pairs count in this cell."""
        fresh = np.ones((len(one), len(other)), dtype=bool)
        for table in range(self.table):
            fresh &= ~meeting(self.cells[one, None, table], self.cells[None, other, table])
        # Two nodes that visit each other's homes count in the home of the lesser digest.
        a, b = self.cells[one, self.table], self.cells[other, self.table]
        mutual = ((a[:, None, 1:] == b[None, :, :1]).any(axis=2) & (b[None, :, 1:] == a[:, None, :1]).any(axis=2))
        lesser = np.where(self.digest[one, None] < self.digest[other], self.home[one, None], self.home[other])
        return fresh & (~mutual | lesser)


def _compare(nodes: DataFrame, tables: int, similarity: float) -> DataFrame:
    """``node, linked, other``: links first met in one cell, and a node connected with it."""
    slot = F.posexplode("cells").alias("slot", "cell")
    key = ["space", "table", "cell"]
    placed = nodes.select("*", slot).withColumns({
        "table": (F.col("slot") / (PROBES + 1)).cast("int"), "home": F.col("slot") % (PROBES + 1) == 0})
    # Only cells with several blocks have an entry.
    full = written(placed.groupBy(*key).agg(F.count("*").alias("n"), F.count_if("home").alias("homes"))
            .where((F.col("n") > BLOCK_NODES) & (F.col("homes") > 0))
            .select(*key, F.ceil(F.col("n") / BLOCK_NODES).cast("int").alias("blocks")), "vector-full-cells")
    block = F.pmod("digest", F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    parts = F.transform(others, lambda o: F.least(block, o) * F.col("blocks") + F.greatest(block, o))
    members = (placed.join(full, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .select(*key, F.explode(parts).alias("part"), block.alias("block"), "home", "digest", "node",
                       "copies", "width", "vector", F.col("cells")))

    def compare(batches):
        for found, edges in whole_runs(batches, [*key, "part"]):
            column = {name: found.column(name).to_numpy() for name in (
                "table", "block", "home", "digest", "node", "copies", "width")}
            cells = found.column("cells").combine_chunks().flatten().to_numpy().reshape(
                found.num_rows, tables, PROBES + 1)
            vectors, results = found.column("vector").combine_chunks(), []
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a < 2 or not column["home"][a:b].any():
                    continue
                part = {name: values[a:b] for name, values in column.items()}
                members = CellMembers(int(part["table"][0]), unit_rows(vectors.slice(a, b - a), int(part["width"][0])),
                                      cells[a:b], part["home"], part["block"], part["digest"], part["copies"],
                                      similarity)
                linked, root = members.links()
                used = np.flatnonzero((linked > 0) | (root != np.arange(b - a)))
                results.append((part["node"][used], linked[used], part["node"][root[used]]))
            if results:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*results)],
                                      names=["node", "linked", "other"])

    return (members.repartition(*key, "part").sortWithinPartitions(*key, "part")
            .mapInArrow(compare, "node bigint, linked bigint, other bigint"))


def near_vector_groups(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and group of every vector of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and their cosine is
    ``similarity`` or more; a pair at the limit is missed with a chance of
    1 in 100,000, closer ones hardly ever.  Returns ``vec_id, n_links,
    component_id, kept`` for each row: the number of other vectors linked with
    it, the smallest id that links lead to, itself included, and whether it is
    that one.  A row stored several times counts once; links of several vectors under one id
    add up.  Vectors that are null,
    empty, zero or hold null or non-finite components, rows without label or id
    and vectors of different widths are linked with nothing; a row without id
    has no component and is kept.  Other columns are ignored.
    """
    width = F.size("embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & comparable(F.col("embedding"))
    rows = vectors.select("vec_id", F.when(usable, F.struct(
        F.xxhash64("label", width).alias("space"), F.xxhash64("label", "embedding").alias("digest"),
        F.xxhash64(F.lit("second"), "label", "embedding").alias("digest_b"))).alias("key"), "embedding")
    nodes = (rows.where("key is not null").groupBy("key")
             .agg(F.min("vec_id").cast("bigint").alias("node"), F.count_distinct("vec_id").alias("copies"),
                  F.first("embedding").alias("vector"))
             .select("key.*", "node", "copies", F.size("vector").alias("width"), "vector"))
    points = points_for(vectors.count())
    tables = tables_for(points, similarity, MISS_CHANCE)
    nodes = written(_with_cells(nodes, tables, points), "vector-cells")
    found = written(_compare(nodes, tables, similarity), "vector-links")
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    grouped = (nodes.join(linked, "node", "left").join(components, "node", "left")
               .select(F.struct("space", "digest", "digest_b").alias("key"),
                       (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links"),
                       F.coalesce("component", "node").alias("component")))
    own = F.col("vec_id").cast("bigint")
    return (rows.drop("embedding").join(grouped, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component", own).alias("component_id"),
                    F.coalesce(own == F.coalesce("component", own), F.lit(True)).alias("kept")))
