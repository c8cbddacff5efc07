"""Sinks: flat Parquet tables, date-partitioned tables and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

# File names a Spark write leaves in its output folder.
_SPARK_OUTPUT = r"^(part-.*|_SUCCESS|\..*\.crc|_committed_.*|_started_.*)$"


class OutputNotReplaceable(ValueError):
    """The output folder holds files that no earlier write of a result made."""


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder unless everything in it is the output of
    an earlier Spark write (part files, success markers, partition folders).

    Replacing the previous run of a job is intended; replacing a folder of
    other files given by mistake is not.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(path).select("path"))
    except AnalysisException:
        return
    foreign = files.where(~F.element_at(F.split("path", "/"), -1).rlike(_SPARK_OUTPUT)).first()
    if foreign:
        raise OutputNotReplaceable(f"{path} holds files that are not job output, e.g. {foreign.path}")


def write_rows(df: DataFrame, path: str) -> None:
    """Write a flat result, replacing the previous run."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, *partition_cols: str, spread: int = 16) -> None:
    """Write a result partitioned by the given columns, replacing the previous run.

    Rows are shuffled on the partition value plus a hash bucket of the row
    (``spread`` buckets per value), so each task writes files for few
    partition values and a busy value (one date holding a large share of
    rows) is still written by up to ``spread`` tasks in parallel.  Files per
    partition value stay at most ``spread``.
    """
    check_replaceable(df.sparkSession, path)
    # Maps and variants can't be hashed.
    others = [f.name for f in df.schema
              if f.name not in partition_cols and f.dataType.typeName() not in ("map", "variant")]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in others]), F.lit(spread)) if others else F.lit(0)
    (df.repartition(*[F.col(c) for c in partition_cols], bucket)
       .sortWithinPartitions(*partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(*partition_cols)
       .parquet(path))


def write_documents(df: DataFrame, path: str, document_col: str = "document") -> None:
    """Write one JSON text per line (no array wrapper), rewriting the folder.

    Without a column of ready JSON texts, every row becomes one JSON object;
    its NULL fields are left out."""
    check_replaceable(df.sparkSession, path)
    document = F.col(document_col) if document_col in df.columns else F.to_json(F.struct("*"))
    df.select(document.alias("value")).write.mode("overwrite").text(path)
