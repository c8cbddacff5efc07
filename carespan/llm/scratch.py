"""Tables that a job writes for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carespan.session import scratch_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage and survives lost executors; whoever keeps
    ``spark.checkpoint.dir`` clears its old folders.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
