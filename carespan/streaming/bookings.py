"""Booking counts kept current from the encounter table read as a stream.

Counts of a batch add up, and the first booking and the spelling shown are
minimums, so late back-dated rows count like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from carespan.plans.scheduling import BOOKING_COLUMNS, DEFAULT_END, DEFAULT_START, booking_groups
from carespan.session import scratch_dir
from carespan.streaming.partials import read_partials, source_path, start_partials_stream

KEYS = ["doctorId", "bookDate", "startTime", "visitKey"]
SCHEMA = StructType([
    StructField("doctorId", LongType()), StructField("bookDate", DateType()), StructField("startTime", StringType()),
    StructField("visitKey", StringType()), StructField("visitTypeId", StringType()),
    StructField("bookedCount", LongType()), StructField("firstEncounterId", LongType()),
    StructField("firstPatientId", LongType()), StructField("firstFacilityId", LongType())])


def start_booking_counts_stream(spark: SparkSession, enc_path: str, table: str, checkpoint: str,
                                start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                                files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``enc_path`` to ``table``; see ``partials``."""
    return start_partials_stream(spark, "enc", enc_path, table, checkpoint, SCHEMA,
                                 lambda batch: booking_groups(batch, start, end), files_per_trigger, available_now)


def read_booking_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The booking counts over all batches so far."""
    first = ["firstEncounterId", "firstPatientId", "firstFacilityId"]
    merged = read_partials(spark, table, SCHEMA, KEYS).groupBy(*KEYS).agg(
        F.min("visitTypeId").alias("visitTypeId"), F.sum("bookedCount").alias("bookedCount"),
        F.min(F.struct(*first)).alias("first"))
    return merged.select("*", "first.*").select(*BOOKING_COLUMNS)


def booking_counts_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the stream over ``<location>/enc.parquet`` until every file is
    read, in a fresh folder under the shared checkpoint location, and return
    the result table."""
    root = scratch_dir(spark, "booking-counts-stream")
    query = start_booking_counts_stream(spark, source_path(location, "enc"), f"{root}/table",
                                        f"{root}/checkpoint")
    query.awaitTermination()
    return read_booking_counts_table(spark, f"{root}/table")
