"""Captured API payloads: loading, flattening, reconciliation with produced
resources, coverage reports, field catalogs, rule comparison and source
column scoring.

Payloads are JSON text.  They are parsed into Spark's variant type and
flattened level by level into one row per (entity, field path), so that two
sets of documents can be compared with one equi-join on the path, in
parallel over all entities.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespan.functions.json_lists import ABSENT, align_texts

OUTCOMES = ["match", "value_mismatch", "type_mismatch", "missing", "extra"]


def read_payloads(spark: SparkSession, path: str, resource: str, key_field: str,
                  separator: str = "\n") -> DataFrame:
    """Load captured payloads of one resource.

    Files are cut at ``separator``, by many tasks if they are large; each part
    holds one JSON value whose root is either one document or an array of
    documents.  Documents are keyed by ``key_field``.  Returns (resource, entityId,
    document, broken) with the document as JSON text; a part that is not JSON has
    a row with its text in ``broken`` alone, a blank one has none.
    """
    raw = spark.read.text(path, lineSep=separator).where(F.col("value").rlike(r"\S"))
    docs = raw.select("value", F.try_parse_json("value").alias("v")).select(
        F.when(F.col("v").isNull(), F.col("value")).alias("broken"),
        F.explode(F.coalesce(
            F.try_variant_get("v", "$", "array<variant>"),
            F.array(F.col("v")))).alias("doc"))
    return docs.select(
        F.lit(resource).alias("resource"),
        F.try_variant_get("doc", f"$.{key_field}", "string").alias("entityId"),
        F.to_json("doc").alias("document"), "broken")


def latest_captures(captures: DataFrame) -> DataFrame:
    """The latest readable answer of every entity, one row per resource and entity.

    ``captures`` holds (captureId, resource, entityId, payload).  Answers that
    are no JSON, such as cut-off text and error messages, are counted in
    ``unreadable``; an entity with no other answers has a NULL document.
    """
    root = F.try_parse_json("payload")
    document = F.when(root.isNotNull(), F.struct("captureId", F.to_json(root).alias("document")))
    return (captures.select("resource", F.col("entityId").cast("string").alias("entityId"), document.alias("d"))
            .groupBy("resource", "entityId")
            .agg(F.max("d").alias("d"), F.count(F.lit(1)).alias("captures"),
                 F.count_if(F.col("d").isNull()).alias("unreadable"))
            .select("resource", "entityId", "d.captureId", "d.document", "captures", "unreadable"))


def nesting_depth(docs: DataFrame) -> int:
    """How deep objects and arrays are nested in the deepest document."""
    bare = F.regexp_replace("document", r'"(?:[^"\\]|\\.)*"', "")
    brackets = F.regexp_extract_all(bare, F.lit(r"[\[\]{}]"), F.lit(0))

    def step(state: Column, bracket: Column) -> Column:
        now = state["now"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return docs.agg(F.max(F.aggregate(brackets, start, step, lambda s: s["most"]))).first()[0] or 0


def _json_type(v: Column) -> Column:
    """JSON type of a variant value in the catalog vocabulary."""
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), F.lit("object"))
             .when(t.startswith("ARRAY"), F.lit("array"))
             .when(t == "STRING", F.lit("string"))
             .when(t == "BOOLEAN", F.lit("boolean"))
             .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
             .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("number"))
             .when(t == "VOID", F.lit("null"))
             .otherwise(F.lower(t)))


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One row per (resource, entityId, path) with the JSON type and the
    JSON text of every leaf (scalar, null, empty object or empty array).

    Paths look like ``insurances[0].copays``.  Each level turns objects and
    arrays into one map (array positions become keys) and explodes it, while
    leaves pass through as a one-entry map; the plan is one chain of
    generators with no shuffle, union or lambda function.  It is as long as
    the deepest document needs, which is found out first.  NULL documents have
    no rows.
    """
    level = docs.select("resource", "entityId", F.lit("").alias("path"),
                        F.parse_json("document").alias("v"), F.lit(False).alias("leaf")).where("v is not null")
    for _ in range(nesting_depth(docs)):
        as_map = F.try_variant_get("v", "$", "map<string,variant>")
        as_list = F.try_variant_get("v", "$", "array<variant>")
        kind = (F.when(F.col("leaf"), F.lit("leaf"))
                 .when(F.coalesce(F.size(as_map), F.lit(0)) > 0, F.lit("object"))
                 .when(F.coalesce(F.size(as_list), F.lit(0)) > 0, F.lit("array"))
                 .otherwise(F.lit("leaf")))
        positions = F.sequence(F.lit(0), F.size(as_list) - 1).cast("array<string>")
        entries = (F.when(F.col("_kind") == "object", as_map)
                    .when(F.col("_kind") == "array", F.map_from_arrays(positions, as_list))
                    .otherwise(F.create_map(F.lit(""), F.col("v"))))
        exploded = level.withColumn("_kind", kind).select(
            "resource", "entityId", "path", "_kind", F.explode(entries).alias("_k", "_v"))
        path = (F.when(F.col("_kind") == "object", F.concat("path", F.lit("."), "_k"))
                 .when(F.col("_kind") == "array", F.concat("path", F.lit("["), "_k", F.lit("]")))
                 .otherwise(F.col("path")))
        level = exploded.select("resource", "entityId", path.alias("path"), F.col("_v").alias("v"),
                                (F.col("_kind") == "leaf").alias("leaf"))
    path = F.regexp_replace("path", r"^\.", "")
    return level.select("resource", "entityId", path.alias("path"),
                        _json_type(F.col("v")).alias("jsonType"), F.to_json("v").alias("value"))


def _aligned(actual: pd.Series, expected: pd.Series) -> pd.DataFrame:
    pairs = [align_texts(e, a) for a, e in zip(actual, expected)]
    return pd.DataFrame({"actual": [a for _, a in pairs], "expected": [e for e, _ in pairs]}, dtype=object)


def align_lists(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """``resource, entityId, actual, expected``: documents of one entity side by
    side, with matching list elements at the same position.

    An entity has one document on each side at most; a missing one is NULL.
    """
    key = ["resource", "entityId"]
    sides = actual.select(*key, F.col("document").alias("actual")).join(
        expected.select(*key, F.col("document").alias("expected")), key, "full")
    aligned = F.pandas_udf(_aligned, "struct<actual: string, expected: string>")
    return sides.select(*key, aligned("actual", "expected").alias("sides")).select(*key, "sides.*")


def reconcile_payloads(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare produced documents with captured ones, per entity and path.

    Both inputs are (resource, entityId, document), one document for each entity.
    Outcome per path: ``match`` (same type and value), ``value_mismatch``,
    ``type_mismatch``, ``missing`` (only in the capture) or ``extra`` (only
    produced).  JSON nulls compare as values of type null.  List elements are
    matched by content before they are compared, so an inserted one is missing
    or extra and the others still match; positions in paths are those of the
    capture, with extra elements behind them.
    """
    sides = align_lists(actual, expected)
    # Both sides are flattened in one go, so that they are built once.
    side = F.explode(F.array(*[F.struct(F.lit(name).alias("side"), F.col(name).alias("document"))
                               for name in ("actual", "expected")])).alias("s")
    leaves = flatten_documents(sides.select("resource", "entityId", side).select(
        "resource", F.struct("entityId", "s.side").alias("entityId"), "s.document"))

    def of(name: str, column: str) -> Column:
        return F.max(F.when(F.col("entityId.side") == name, F.col(column)))

    joined = (leaves.where(F.col("value") != F.lit(json.dumps(ABSENT)))
              .groupBy("resource", F.col("entityId.entityId").alias("entityId"), "path")
              .agg(of("actual", "jsonType").alias("actualType"), of("expected", "jsonType").alias("expectedType"),
                   of("actual", "value").alias("actualValue"), of("expected", "value").alias("expectedValue")))
    outcome = (F.when(F.col("expectedType").isNull(), F.lit("extra"))
                .when(F.col("actualType").isNull(), F.lit("missing"))
                .when(F.col("actualType") != F.col("expectedType"), F.lit("type_mismatch"))
                .when(F.col("actualValue") != F.col("expectedValue"), F.lit("value_mismatch"))
                .otherwise(F.lit("match")))
    return joined.select("resource", "entityId", "path", outcome.alias("outcome"),
                         "actualType", "expectedType", "actualValue", "expectedValue")


def field_pattern(path: Column) -> Column:
    """A path with array positions replaced by ``[*]``."""
    return F.regexp_replace(path, r"\[[0-9]+\]", "[*]")


def field_coverage(diffs: DataFrame) -> DataFrame:
    """Count and share of compared fields per resource and outcome; every
    outcome appears for every resource, zero counts included."""
    counts = diffs.groupBy("resource").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    pairs = [x for o in OUTCOMES for x in (F.lit(o), F.col(o))]
    long = counts.select("resource", F.stack(F.lit(len(OUTCOMES)), *pairs).alias("outcome", "fields"))
    total = F.sum("fields").over(Window.partitionBy("resource"))
    return long.select("resource", "outcome", "fields",
                       F.round(F.col("fields") / F.when(total > 0, total), 4).alias("share"))


def profile_payloads(docs: DataFrame) -> DataFrame:
    """Field catalog of captured payloads: per resource and field path (array
    positions as ``[*]``), the JSON types seen, the number of documents and
    values, the empty rate (null, '', [] or {}) and the number of distinct values.
    A field is coded if its values repeat, twice each on average; it has a row for
    every value, with ``codeValue`` and ``codeCount``.  Any other field has one
    row, where these are NULL."""
    leaves = flatten_documents(docs).withColumn("field", field_pattern(F.col("path")))
    empty = F.col("value").isin("null", '""', "[]", "{}")
    group = ["resource", "field"]
    stats = leaves.groupBy(*group).agg(
        F.array_sort(F.collect_set("jsonType")).alias("jsonTypes"),
        F.count(F.lit(1)).alias("values"),
        F.countDistinct("entityId").alias("documents"),
        F.round(F.avg(F.when(empty, 1.0).otherwise(0.0)), 4).alias("emptyRate"))
    per_value = leaves.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    distinct = per_value.groupBy(*group).agg(F.count(F.lit(1)).alias("distinctValues"), F.sum("n").alias("_all"))
    coded = distinct.where(F.col("distinctValues") * 2 <= F.col("_all"))
    codes = (per_value.join(coded.select(*group), group, "left_semi")
             .select(*group, F.col("value").alias("codeValue"), F.col("n").alias("codeCount")))
    return stats.join(distinct.drop("_all"), group).join(codes, group, "left")


def compare_rules(df: DataFrame, key: str, rules: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Current and proposed derivations side by side.

    ``rules`` maps a field name to (current, proposed) expressions over
    ``df``.  Returns one row per (key, field) with both values as text and
    whether they differ (NULL-safe).
    """
    pairs = []
    for name, (current, proposed) in rules.items():
        pairs += [F.lit(name), current.cast("string"), proposed.cast("string")]
    long = df.select(F.col(key), F.stack(F.lit(len(rules)), *pairs).alias("field", "current", "proposed"))
    return long.withColumn("changed", ~F.col("current").eqNullSafe(F.col("proposed")))


def summarize_rules(side_by_side: DataFrame) -> DataFrame:
    """Rows and changed rows per compared field."""
    return side_by_side.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("changed").alias("changedRows")).withColumn(
        "changedShare", F.round(F.col("changedRows") / F.col("rows"), 4))


def score_candidates(expected: DataFrame, source: DataFrame, key: str, candidates: list[str]) -> DataFrame:
    """Which source column best reproduces each expected field.

    ``expected`` holds (key, field, value), ``source`` one row per key with the
    candidate columns.  Values are compared as trimmed text on the same row;
    NULL equals NULL.  All fields share one join on the key and one aggregate.
    Returns a row per field and candidate with its match rate and rank.
    """
    joined = expected.join(source.select(key, *[F.col(f"`{c}`") for c in candidates]), key, "inner")
    wanted = F.trim(F.col("value").cast("string"))

    def hit(c: str) -> Column:
        return F.trim(F.col(f"`{c}`").cast("string")).eqNullSafe(wanted)

    counts = joined.groupBy("field").agg(
        F.count(F.lit(1)).alias("compared"), *[F.count_if(hit(c)).alias(f"_m{i}") for i, c in enumerate(candidates)])
    pairs = [x for i, c in enumerate(candidates) for x in (F.lit(c), F.col(f"_m{i}"))]
    scores = counts.select("field", "compared", F.stack(F.lit(len(candidates)), *pairs).alias("candidate", "matches"))
    order = Window.partitionBy("field").orderBy(F.desc("matches"), "candidate")
    return scores.select("field", "candidate", "compared", "matches",
                         F.round(F.col("matches") / F.col("compared"), 4).alias("matchRate"),
                         F.row_number().over(order).alias("rank"))
