"""Ingest rejects drifted files and reports counts."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carespan.sources.ingest import SchemaDriftError, source_ingest
from carespan.sources.schemas import SOURCE_SCHEMAS
from conftest import scale_dir


def copy_tables(src):
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    for name in SOURCE_SCHEMAS:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_counts_on_odd_rows(spark):
    rows = {r.tableName: r for r in source_ingest(spark, scale_dir("odd"), register=False).collect()}
    assert set(rows) == set(SOURCE_SCHEMAS)
    social = pq.read_table(os.path.join(scale_dir("odd"), "social.parquet")).column("encounterID").to_pylist()
    assert rows["social"].rows == len(social)
    assert rows["social"].duplicateFirstColumn == sum(1 for v in social if social.count(v) > 1)


@pytest.mark.parametrize("change", ["retype", "drop"])
def test_drifted_file_is_rejected(spark, change):
    folder = copy_tables(scale_dir("sf0.001"))
    path = os.path.join(folder, "doctors.parquet")
    table = pq.read_table(path)
    if change == "retype":
        table = table.set_column(table.schema.get_field_index("inactive"), "inactive",
                                 table.column("inactive").cast(pa.string()))
    else:
        table = table.drop(["NPI"])
    pq.write_table(table, path)
    with pytest.raises(SchemaDriftError):
        source_ingest(spark, folder, register=False).collect()


def test_catalog_tables_read_registered_views(spark):
    from carespan.plans.social import social_history
    from carespan.sources.tables import Tables, catalog_tables

    location = scale_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS carespan_test")
    for name in SOURCE_SCHEMAS:
        spark.read.parquet(os.path.join(location, f"{name}.parquet")).write.mode("overwrite").saveAsTable(
            f"carespan_test.{name}")
    t = catalog_tables(spark, "carespan_test")
    direct = Tables(spark, location)
    a = social_history(t.social, t.enc, t.itemdict)
    b = social_history(direct.social, direct.enc, direct.itemdict)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_partitioned_sink_round_trip(spark):
    from carespan import jobs
    from carespan.sources.sinks import write_partitioned

    out = tempfile.mkdtemp(prefix="slots-", dir="/tmp") + "/slots"
    slots = jobs.slot_availability(spark, scale_dir("sf0.001"))
    write_partitioned(slots, out, "slotDate", spread=4)
    back = spark.read.parquet(out).select(*slots.columns)
    assert back.count() == slots.count()
    assert back.exceptAll(slots).count() == 0
    dates = [d for d in os.listdir(out) if d.startswith("slotDate=")]
    assert all(len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]) <= 4 for d in dates)


def test_sinks_replace_their_own_output_only(spark):
    from carespan.sources.sinks import OutputNotReplaceable, write_rows

    folder = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    df = spark.range(5)
    write_rows(df, folder + "/out")
    write_rows(spark.range(3), folder + "/out")
    assert spark.read.parquet(folder + "/out").count() == 3
    with open(os.path.join(folder, "notes.txt"), "w") as handle:
        handle.write("not job output")
    with pytest.raises(OutputNotReplaceable):
        write_rows(df, folder)
    assert os.path.exists(os.path.join(folder, "notes.txt"))
