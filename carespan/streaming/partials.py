"""A table of partial results, one set of rows per micro-batch.

Every batch appends what it alone says about the keys it touches, and readers
merge these rows.  Nothing is ever rewritten or deleted, so a stop at any moment
loses nothing, and a batch costs what it holds, however large the table is.  A
batch that runs again after a stop appends the same rows again; readers take
one row per key and batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from carespan.sources.schemas import SOURCE_SCHEMAS

BATCH = "batch"


def read_partials(spark: SparkSession, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The rows of all batches, those of repeated batches once."""
    rows = spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(table)
    return rows.dropDuplicates([*keys, BATCH]).drop(BATCH)


def start_partials_stream(spark: SparkSession, name: str, source: str, table: str, checkpoint: str,
                          schema: StructType, summarize: Callable[[DataFrame], DataFrame],
                          files_per_trigger: int | None, available_now: bool) -> StreamingQuery:
    """Read the source table ``name`` as a stream and append ``summarize`` of
    every batch to ``table``.

    ``checkpoint`` holds the offsets, so a restart resumes where the stream
    stopped.  A table belongs to one checkpoint, as batches are told apart by
    their numbers.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def append(rows: DataFrame, batch_id: int) -> None:
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in schema], F.lit(batch_id).cast("bigint").alias(BATCH))
         .write.mode("append").partitionBy(BATCH).parquet(table))

    # Appending no rows makes sure that there is a table to read.
    append(spark.createDataFrame([], schema), 0)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: append(summarize(batch), batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def source_path(location: str, name: str) -> str:
    """Stream path of a source table.  A glob that matches the table works
    whether the table is a single file or a folder of files."""
    return f"{location.rstrip('/')}/{name}.parque[t]"
