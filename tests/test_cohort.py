"""A cohort run equals the full run filtered to that cohort, and dates given to a job are kept."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carespan.__main__ import find_jobs, job_options
from conftest import scale_dir

# Jobs that show no patient; those about encounters or prescriptions are traced through them.
TRACED = {"social_attribute_pivot": "encounterId", "encounter_diagnosis_codes": "encounterId",
          "encounter_documents": "encounterId", "medication_records": "encounterId"}
UNTRACED = {"coverage_policies", "policy_status", "primary_insurance", "prescription_dosing", "transcriptions"}
# Where rows tie on the order keys, their numbers are open.
OPEN_ORDINAL = {"problem_lists", "document_index"}


def cohort_jobs():
    return sorted(n for n, job in find_jobs().items() if "cohort" in job_options(job) and n not in UNTRACED)


@pytest.mark.parametrize("name", cohort_jobs())
def test_cohort_equals_filtered_full_run(spark, name):
    location, job = scale_dir("odd"), find_jobs()[name]
    enc = spark.read.parquet(f"{location}/enc.parquet").select(
        F.col("encounterID").cast("string").alias("encounterId"), F.col("patientID").alias("patientId"))
    cohort = enc.where("patientId % 3 = 0").select("patientId").distinct()
    full, part = job(spark, location), job(spark, location, cohort=cohort)
    if name in TRACED:
        ids, key = enc.where("patientId % 3 = 0").select("encounterId"), "encounterId"
    else:
        key = next(c for c in full.columns if c.lower() == "patientid")
        ids = cohort.select(F.col("patientId").alias(key))
    wanted = ids.select(F.col(key).cast(full.schema[key].dataType).alias("_id"))
    expected = full.join(wanted, full[key] == wanted["_id"], "left_semi")
    if name in OPEN_ORDINAL:
        part, expected = part.drop("ordinal"), expected.drop("ordinal")

    def texts(df):
        return sorted(r[0] for r in df.select(F.to_json(F.struct("*"))).collect())

    assert texts(part) == texts(expected)


def test_slot_jobs_keep_to_their_days(spark):
    first, last = dt.date(2026, 5, 4), dt.date(2026, 5, 8)
    found, location = find_jobs(), scale_dir("sf0.001")
    for name in ("slot_availability", "slot_booking_details"):
        inside = found[name](spark, location).where(F.col("slotDate").between(first, last))
        part = found[name](spark, location, start=first, end=last)
        assert part.exceptAll(inside).isEmpty() and inside.exceptAll(part).isEmpty()
        assert not part.isEmpty()
