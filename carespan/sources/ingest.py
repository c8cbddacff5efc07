"""Ingest checks: schema drift per file, row and key counts per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespan.sources.schemas import SOURCE_SCHEMAS
from carespan.sources.tables import read_table, table_path


class SchemaDriftError(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def _footer_check(declared: dict[str, dict[str, str]]):
    """A mapInPandas function that opens each file's Parquet footer on an
    executor and reports every declared column that is missing or typed
    differently.  It is self-contained so executors need no copy of this
    package to run it."""

    def check(batches):
        import pandas as pd
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def type_name(t) -> str:
            if pa.types.is_int64(t):
                return "bigint"
            if pa.types.is_int32(t):
                return "int"
            if pa.types.is_string(t) or pa.types.is_large_string(t):
                return "string"
            if pa.types.is_date32(t):
                return "date"
            if pa.types.is_timestamp(t):
                return "timestamp_ntz" if t.tz is None else "timestamp"
            return str(t)

        for batch in batches:
            out = []
            for table, path in zip(batch["table"], batch["path"]):
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as handle:
                    schema = pq.read_schema(handle)
                found = {f.name: type_name(f.type) for f in schema}
                for name, dtype in declared[table].items():
                    if name not in found:
                        out.append((table, path, name, dtype, None))
                    elif found[name] != dtype:
                        out.append((table, path, name, dtype, found[name]))
            yield pd.DataFrame(out, columns=["table", "path", "column", "declared", "found"])

    return check


def schema_drift(spark: SparkSession, location: str, names: list[str] | None = None) -> DataFrame:
    """Files of the given tables whose footer lacks a declared column or
    types it differently.

    Files are listed by the binary-file source (only paths are selected, so
    no content is read) and their footers are read in parallel on
    executors, one task per group of files.
    """
    names = list(names or SOURCE_SCHEMAS)
    declared = {n: {f.name: f.dataType.simpleString() for f in SOURCE_SCHEMAS[n].fields} for n in names}
    files = None
    for n in names:
        listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                  .load(table_path(location, n)).select(F.lit(n).alias("table"), "path"))
        files = listed if files is None else files.unionByName(listed)
    return files.mapInPandas(_footer_check(declared),
                             "table string, path string, column string, declared string, found string")


def require_declared_schema(spark: SparkSession, location: str, names: list[str] | None = None) -> None:
    problems = schema_drift(spark, location, names).limit(20).collect()
    if problems:
        detail = "; ".join(f"{r.table} {r.path}: {r.column} declared {r.declared}, found {r.found or 'nothing'}"
                           for r in problems)
        raise SchemaDriftError(f"source tables drifted from their declared schemas: {detail}")


def table_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows, NULL first-column values and rows whose first-column value also
    occurs in another row.  Keys are counted per value first, so the final
    aggregate sees one row per distinct key."""
    key = df.columns[0]
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(name).alias("tableName"),
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long")
         .alias("nullFirstColumn"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
         .cast("long").alias("duplicateFirstColumn"))


def source_ingest(spark: SparkSession, location: str, register: bool = True) -> DataFrame:
    """Check every source table against its declared schema, register it as
    a temporary view for the resource jobs and report row and key counts.

    Raises ``SchemaDriftError`` when any file drifted.
    """
    require_declared_schema(spark, location)
    reports = []
    for name in SOURCE_SCHEMAS:
        df = read_table(spark, location, name)
        if register:
            df.createOrReplaceTempView(name)
        reports.append(table_counts(df, name))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result

