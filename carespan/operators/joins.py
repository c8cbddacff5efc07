"""Lookups and owner joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BROADCAST_BYTES = 32 << 20


def is_small(dim: DataFrame) -> bool:
    """Whether the optimizer's upper estimate, from the files read, allows a broadcast."""
    estimate = dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimate)) <= BROADCAST_BYTES


def small(dim: DataFrame) -> DataFrame:
    """Mark a code or facility list for broadcast, if it is as small as expected.

    A larger table is left as it is: it is then shuffled, or broadcast by adaptive
    execution if it turns out small."""
    return F.broadcast(dim) if is_small(dim) else dim


def attach_owner(child: DataFrame, parent: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner equi-join that finds a row's owner; orphans vanish."""
    return child.join(parent, key, "inner")


def lookup(df: DataFrame, dim: DataFrame, on: str | list[str] | Column,
           bounded: bool = False) -> DataFrame:
    """Left join to a dimension that has at most one row per key; facts
    without a match keep NULL dimension columns."""
    return df.join(small(dim) if bounded else dim, on, "left")


def dedupe_by_key(dim: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per key: the first row in ``order``.

    Used before a lookup whose key may repeat, so the lookup cannot multiply
    the fact rows.  It aggregates (with map-side combining) rather than
    sorting whole key groups, so a repeated key costs no more than others.
    """
    cols = [c for c in dim.columns if c != key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in cols])
    return (dim.groupBy(key).agg(F.min(packed).alias("_best"))
               .select(key, *[F.col("_best")[c].alias(c) for c in cols]))


def lookup_spread(df: DataFrame, dim: DataFrame, key: str, unset_keys: tuple = (0,),
                  buckets: int = 64) -> DataFrame:
    """Left join to a dimension with a unique ``key``, spreading unset keys.

    Fact tables mark a missing reference with 0 or NULL, and such rows can
    be a large share of the table; in a plain shuffle join they all land in
    one partition.  Here those rows get a bucket number from a hash of the
    row, and the (at most ``len(unset_keys)``) dimension rows with an unset
    key are repeated once per bucket, so the join stays exact while the
    unset rows are spread over ``buckets`` partitions.  NULL keys never match
    and are spread the same way.
    """
    return lookups_spread(df, [dim], key, unset_keys, buckets)


def lookups_spread(df: DataFrame, dims: list[DataFrame], key: str, unset_keys: tuple = (0,),
                   buckets: int = 64) -> DataFrame:
    """``lookup_spread`` to several dimensions with the same ``key``, for which
    the rows of ``df`` are shuffled only once."""
    k = F.col(key)
    unset = k.isin(*unset_keys) if unset_keys else F.lit(False)
    spread = k.isNull() | unset
    # A deterministic hash of the row: a retried task sends every row to the
    # same bucket again.  Variants and maps can't be hashed.
    plain = [f.name for f in df.schema if f.dataType.typeName() not in ("map", "variant")]
    salt = F.xxhash64(*[F.col(f"`{c}`") for c in plain])
    rows = df.withColumn("_bucket", F.when(spread, F.pmod(salt, F.lit(buckets))).otherwise(F.lit(0)))
    for dim in dims:
        right = dim.withColumn("_bucket", F.explode(
            F.when(unset, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))))
        rows = rows.join(right, [key, "_bucket"], "left")
    return rows.drop("_bucket")


def lookup_roles(df: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str],
                 columns: list[str]) -> DataFrame:
    """Join one dimension under several roles.

    ``roles`` maps each role's key column in ``df`` to a prefix; the
    dimension is narrowed to ``columns`` and renamed ``<prefix>_<column>``
    per role, and every role lookup spreads unset keys.
    """
    for key, prefix in roles.items():
        narrow = dim.select(F.col(dim_key).alias(key), *[F.col(c).alias(f"{prefix}_{c}") for c in columns])
        df = lookup_spread(df, narrow, key)
    return df


def join_composite(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on several columns; a key matching several rows multiplies
    the left row on purpose (one row per match)."""
    return df.join(other, keys, "left")


def lookup_computed(df: DataFrame, dim: DataFrame, key_expr: Column, dim_key: str,
                    name: str = "_key") -> DataFrame:
    """Left join on a computed key (the first non-zero id, or text read as a
    number); rows whose key computes to NULL find nothing."""
    return lookup_spread(df.withColumn(name, key_expr), dim.withColumnRenamed(dim_key, name), name,
                         unset_keys=())


def join_blank_safe(df: DataFrame, other: DataFrame, keys: list[str], blank_safe: list[str]) -> DataFrame:
    """Left join where the ``blank_safe`` keys match case-blind and NULL
    equals ''."""
    from carespan.functions.text import code_key

    left = df.select("*", *[code_key(k).alias(f"_bs_{k}") for k in blank_safe])
    right = other.select(*[c for c in other.columns if c not in blank_safe],
                         *[code_key(k).alias(f"_bs_{k}") for k in blank_safe])
    on = [k for k in keys if k not in blank_safe] + [f"_bs_{k}" for k in blank_safe]
    return left.join(right, on, "left").drop(*[f"_bs_{k}" for k in blank_safe])


def latest_child(parent: DataFrame, child: DataFrame, key: str, order_desc: list[Column],
                 payload: list[str]) -> DataFrame:
    """Attach to each parent its greatest child by ``order_desc`` (a top-1
    lateral lookup); parents without children keep NULLs."""
    from carespan.operators.ranking import best_per_group

    return parent.join(best_per_group(child, [key], order_desc, payload), key, "left")


def primary_row(parent: DataFrame, child: DataFrame, key: str, seq_col: str, tie: str,
                payload: list[str]) -> DataFrame:
    """Attach the child with sequence number 1; the lowest ``tie`` wins when
    several claim it."""
    cand = child.filter(F.col(seq_col) == 1)
    packed = F.min(F.struct(F.col(tie), *[F.col(c) for c in payload if c != tie]))
    best = cand.groupBy(key).agg(packed.alias("_p")).select(key, *[F.col(f"_p.{c}").alias(c) for c in payload])
    return parent.join(best, key, "left")


def expand_children(df: DataFrame, items: DataFrame, parent_key: str, item_parent: str = "parentID") -> DataFrame:
    """One row per (row, child item) for a one-level hierarchy, from a panel
    to its items."""
    return df.join(small(items.withColumnRenamed(item_parent, parent_key)), parent_key, "inner")
