"""Nesting child rows into arrays and objects, and document envelopes.

Arrays are built by one aggregate per parent key (with the order carried
inside each element and applied by sorting the collected array), then
joined to the parents; there is no correlated lookup per parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_array(child: DataFrame, keys: list[str], element: Column, order: list[Column],
               name: str) -> DataFrame:
    """Per key, the child rows as an array of ``element`` in ``order``
    (ascending, NULL first; negate a key for descending order).  Keys
    without children are absent, so a left join gives them NULL, not []."""
    packed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], element.alias("_e"))
    return child.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(packed)), lambda x: x["_e"]).alias(name))


def nest_object(parent: DataFrame, child: DataFrame, key: str, fields: list[Column], name: str) -> DataFrame:
    """Attach a one-to-one child as an object; a parent without a child gets
    NULL (the key is omitted from JSON), never an all-NULL object."""
    marked = child.withColumn("_matched", F.lit(True))
    joined = parent.join(marked, key, "left")
    return joined.withColumn(name, F.when(F.col("_matched"), F.struct(*fields))).drop("_matched")


def wrap_envelope(df: DataFrame, key: str, list_name: str, element: Column, order: list[Column],
                  document: str = "document") -> DataFrame:
    """One JSON document per key: ``{key: ..., list_name: [element, ...]}``
    with the elements in ``order``."""
    lists = nest_array(df, [key], element, order, list_name)
    return lists.select(key, F.to_json(F.struct(F.col(key), F.col(list_name))).alias(document))
