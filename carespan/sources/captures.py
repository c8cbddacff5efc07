"""Captured API answers in text files.

A file holds many captures, each as it was received: on one line or pretty-printed,
whole or cut off.  Every capture is a line with its ids as a JSON object, followed by
the answer itself, and ends with a boundary line that occurs in none of the answers.
Spark's text reader cuts files at the boundary, so a large file is read by many tasks,
and a broken answer cannot reach into its neighbours.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROKEN = "broken"
IDS = "captureId bigint, resource string, entityId bigint"


def _no_json(name: str):
    raise ValueError(f"{name} is no JSON value")


def root_type(text: str | None) -> str:
    """``object`` or ``array`` if a text is one JSON value with such a root, else ``broken``.

    So are texts nested deeper than Python's JSON reader goes.
    """
    try:
        # Numbers are not needed, and large ones would not fit an int.
        root = json.loads(text or "", parse_constant=_no_json, parse_int=float)
    except (ValueError, RecursionError):
        return BROKEN
    return {dict: "object", list: "array"}.get(type(root), BROKEN)


def _root_types(texts: pd.Series) -> pd.Series:
    return texts.map(root_type, na_action=None).astype(object)


def root_types(text: Column) -> Column:
    """``root_type`` of every row."""
    return F.pandas_udf(_root_types, "string")(text)


def boundary_line(boundary: str) -> str:
    return f"\n{boundary}\n"


def read_capture_files(spark: SparkSession, path: str, boundary: str) -> DataFrame:
    """``captureId, resource, entityId, rootType, payload`` of every capture in the files below ``path``.

    Broken captures are reported with their text and the root type ``broken``;
    repeated captures all stay.  The ids are NULL where their line is damaged.
    """
    rows = spark.read.option("lineSep", boundary_line(boundary)).option("recursiveFileLookup", True).text(path)
    ids = F.substring_index("value", "\n", 1)
    captures = rows.select(F.from_json(ids, IDS).alias("ids"),
                           F.substr("value", F.length(ids) + 2).alias("payload"))
    return captures.select("ids.*", root_types(F.col("payload")).alias("rootType"), "payload")
