"""Ordering, top-1 and top-k per group, display order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SAMPLED = 256  # one of so many rows shows how the keys of a large group are spread
SLICE_ROWS = 50_000
MOST_SLICES = 500
MOST_CUT_GROUPS = 1000


def _cut_points(keyed: DataFrame) -> DataFrame:
    """Keys that cut large groups into slices of about ``SLICE_ROWS`` rows.

    They come from a sample chosen by a hash of the keys, so a task that runs
    again finds the same ones.  The table is bounded: only the
    ``MOST_CUT_GROUPS`` largest groups have cut points, ``MOST_SLICES`` each.
    """
    group = ["_owner", "_lead"]
    sample = keyed.where(F.pmod(F.xxhash64("_key"), F.lit(SAMPLED)) == 0).select(*group, "_key")
    sizes = (sample.groupBy(*group).agg(F.count(F.lit(1)).alias("_sampled"))
             .where(F.col("_sampled") * SAMPLED > SLICE_ROWS).orderBy(F.desc("_sampled")).limit(MOST_CUT_GROUPS))
    slices = F.least(F.ceil(F.col("_sampled") * SAMPLED / SLICE_ROWS), F.lit(MOST_SLICES))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("_key"))
    placed = sample.join(F.broadcast(sizes), group).withColumn("_place", place)
    number = F.floor(F.col("_place") * slices / (F.col("_sampled") + 1))
    return (placed.groupBy(*group, number.alias("_slice")).agg(F.min("_key").alias("_cut"))
            .where("_slice > 0").groupBy(*group).agg(F.array_sort(F.collect_list("_cut")).alias("_cuts")))


def ordinal_within(df: DataFrame, owner: str, lead: Column, order: list[Column], name: str = "ordinal",
                   descending: bool = False) -> DataFrame:
    """1-based position of each row within its owner, by ``lead``, then ``order``.

    Rows are numbered in slices: within one owner, one value of ``lead`` and, if
    many rows share both, one range of ``order`` (see ``_cut_points``).  How many
    rows come before a slice is known from counts, which are combined before
    they are shuffled.  So an owner with a large share of all rows is sorted in
    many tasks.  NULL owners and NULL keys count like any other.  ``order`` holds
    plain columns, read in ascending order.  Rows equal in every key are numbered
    in an arbitrary order.
    """
    # Structs compare NULLs inside them as equal.
    keyed = df.select("*", F.struct(F.col(owner).alias("value")).alias("_owner"),
                      F.struct(lead.alias("value")).alias("_lead"),
                      F.struct(*[key.alias(f"k{i}") for i, key in enumerate(order)]).alias("_key"))
    group = ["_owner", "_lead", "_slice"]
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col("_key")))
    keyed = (keyed.join(F.broadcast(_cut_points(keyed)), ["_owner", "_lead"], "left")
             .withColumn("_slice", F.when(F.col("_cuts").isNull(), 0).otherwise(passed)).drop("_cuts"))
    value = F.col("_lead.value")
    earlier = (Window.partitionBy("_owner").orderBy(value.desc() if descending else value.asc(), "_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    counts = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(*group, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("_key"))
    return (keyed.withColumn("_place", place).join(offsets, group)
            .withColumn(name, (F.col("_before") + F.col("_place")).cast("int"))
            .drop(*group, "_key", "_place", "_before"))


def display_order(df: DataFrame, owner: str, index: str, ties: list[Column | str],
                  name: str = "ordinal") -> DataFrame:
    """1-based position within each owner by display index (NULL read as
    9999), then the tie-break columns."""
    return ordinal_within(df, owner, F.coalesce(F.col(index), F.lit(9999)),
                          [F.col(t) if isinstance(t, str) else t for t in ties], name)


def top_n_per_group(df: DataFrame, group: str | list[str], order: list[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group.

    Filtering directly on ``row_number`` lets Spark plan a group limit that
    keeps at most ``n`` rows per group on each map task before the shuffle,
    so a very large group never travels whole to one task.
    """
    group = [group] if isinstance(group, str) else group
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(name) <= n)


def best_per_group(df: DataFrame, group: list[str], order_desc: list[Column],
                   payload: list[str]) -> DataFrame:
    """The single greatest row per group by ``order_desc`` (all descending,
    NULL lowest), as an aggregate of packed structs.

    An aggregate combines on the map side, so a group holding a large share
    of the rows is reduced before it is shuffled.  The order must end with a
    unique key for the result to be deterministic.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_desc)],
                      *[F.col(c) for c in payload])
    return (df.groupBy(*group).agg(F.max(packed).alias("_best"))
              .select(*group, *[F.col("_best")[c].alias(c) for c in payload]))


def first_per_group(df: DataFrame, group: list[str], order_asc: list[Column], payload: list[str]) -> DataFrame:
    """The single smallest row per group by ``order_asc`` (NULL lowest), as
    an aggregate with map-side combining; end the order with a unique key."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_asc)], *[F.col(c) for c in payload])
    return (df.groupBy(*group).agg(F.min(packed).alias("_first"))
              .select(*group, *[F.col("_first")[c].alias(c) for c in payload]))


def partition_count(df: DataFrame, keys: list[str], name: str = "groupRows") -> DataFrame:
    """Every row with the number of rows sharing its keys (detail rows kept)."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def page(df: DataFrame, order: list[Column], offset: int, limit: int, per: str | list[str] | None = None,
         name: str = "pageRank") -> DataFrame:
    """Offset pagination: rows ``offset + 1`` to ``offset + limit`` in
    ``order``, within each ``per`` group when given (a group limit keeps at
    most ``offset + limit`` rows per group on each map task), else over the
    whole result (a bounded top-k sort)."""
    if per is not None:
        ranked = top_n_per_group(df, per, order, offset + limit, name)
        return ranked.filter(F.col(name) > offset)
    top = df.orderBy(*order).limit(offset + limit)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return numbered.filter(F.col(name) > offset)
