"""Best-match history, formulation backfill, rule pivot and diagnosis
choice on small hand-built prescription tables.  All values are made up for
the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carespan import record_jobs
from carespan.sources.schemas import OPTIONAL_SCHEMAS
from conftest import scale_dir


def table(spark, name, rows):
    schema = OPTIONAL_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("location", ["sf0.01", "odd"])
def test_records_agree_with_dosing_and_diagnosis_jobs(spark, location):
    records = record_jobs.medication_records(spark, scale_dir(location))
    names = ["strength", "take", "route", "frequency", "duration", "dispense", "formulation"]
    dosing = record_jobs.prescription_dosing(spark, scale_dir(location)).select(F.col("oldRxId").cast("string"), *names)
    own = records.select("OldRxId", *[f"{n}value" for n in names])
    assert own.exceptAll(dosing).count() == 0 and own.count() > 0
    codes = record_jobs.encounter_diagnosis_codes(spark, scale_dir(location)).select(
        F.col("encounterId").cast("string").alias("encounterId"), F.col("dxName").alias("name"), F.col("dxCode").alias("code"))
    both = records.join(codes, "encounterId")
    assert both.where("DxNameOnly <> name or DxCodeOnly <> code").count() == 0 and both.count() > 0
