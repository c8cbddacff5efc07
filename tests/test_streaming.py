"""The streaming jobs end equal to their batch versions, whatever the
micro-batch split and across a stop and restart."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from carespan import jobs
from carespan.plans import scheduling
from carespan.sources.tables import Tables
from carespan.streaming.bookings import read_booking_counts_table, start_booking_counts_stream
from carespan.streaming.social import read_social_history_table, start_social_history_stream
from conftest import scale_dir


def split_table(location, name, parts, late_first=False):
    """Write a table as ``parts`` files into a new folder; optionally put the
    second half of the rows in the first file so later files hold older rows."""
    table = pq.read_table(os.path.join(location, f"{name}.parquet"))
    n = table.num_rows
    if late_first:
        table = pa.concat_tables([table.slice(n // 2), table.slice(0, n // 2)])
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-", dir="/tmp")
    step = -(-n // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def stage(files, upto):
    """A folder that holds the first ``upto`` files (hard links)."""
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    for path in files[:upto]:
        os.link(path, os.path.join(folder, os.path.basename(path)))
    return folder


def add_files(folder, files):
    for path in files:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_social_stream_with_restart_equals_batch(spark):
    location = scale_dir("sf0.01")
    t = Tables(spark, location)
    _, files = split_table(location, "social", 6)
    source = stage(files, 3)
    work = tempfile.mkdtemp(prefix="social-stream-", dir="/tmp")
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    start_social_history_stream(spark, source, table, checkpoint,
                                files_per_trigger=1).awaitTermination()
    add_files(source, files)
    start_social_history_stream(spark, source, table, checkpoint,
                                files_per_trigger=2).awaitTermination()
    result = read_social_history_table(spark, table, t.enc, t.itemdict)
    batch = jobs.social_history(spark, location)
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0
    assert batch.exceptAll(result).count() == 0


def test_answers_may_come_before_their_encounter_and_go_with_it(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="early-answers-", dir="/tmp")
    answers = spark.createDataFrame(
        [(1, 7, 83, 1, "old"), (2, 7, 83, 1, "new"), (2, 7, 91, 1, "status"), (2, 7, 83, 2, "later")],
        "encounterID bigint, itemID bigint, propID int, displayIndex int, value string")
    answers.write.parquet(f"{work}/social")
    start_social_history_stream(spark, f"{work}/social", f"{work}/table", f"{work}/checkpoint").awaitTermination()

    def shown(*encounters):
        rows = spark.createDataFrame(encounters, "encounterID bigint, patientID bigint, day string, deleteFlag int")
        enc = rows.withColumn("date", rows["day"].cast("timestamp_ntz"))
        return [r.socialValue for r in read_social_history_table(spark, f"{work}/table", enc, t.itemdict).collect()]

    first, second = (1, 5, "2024-01-01", 0), (2, 5, "2024-02-01", 0)
    assert shown(first) == ["old"]
    assert shown(first, second) == ["new"]
    assert shown(first, (*second[:3], 1)) == ["old"]


def test_booking_stream_with_late_rows_and_restart_equals_batch(spark):
    location = scale_dir("sf0.01")
    _, files = split_table(location, "enc", 5, late_first=True)
    source = stage(files, 2)
    work = tempfile.mkdtemp(prefix="booking-stream-", dir="/tmp")
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    start_booking_counts_stream(spark, source, table, checkpoint).awaitTermination()
    add_files(source, files)
    start_booking_counts_stream(spark, source, table, checkpoint, files_per_trigger=2).awaitTermination()
    # A stop between writing a batch and noting it makes the batch run again.
    batch = spark.read.parquet(table).where("batch = 1")
    assert not batch.isEmpty()
    batch.write.mode("append").partitionBy("batch").parquet(table)
    result = read_booking_counts_table(spark, table)
    batch = scheduling.booking_counts(Tables(spark, location).enc)
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0
    assert batch.exceptAll(result).count() == 0
