"""Nested documents hold exactly the rows of the flat jobs they are built from."""

import json

import pytest

from carespan import jobs, record_jobs
from carespan.plans.charts import CHART_LISTS, patient_charts
from carespan.plans.summaries import DOCUMENT_SECTIONS
from conftest import scale_dir


@pytest.mark.parametrize("location", ["sf0.001", "odd"])
def test_encounter_documents_group_the_summaries(spark, location):
    summaries = record_jobs.encounter_summaries(spark, scale_dir(location))
    documents = record_jobs.encounter_documents(spark, scale_dir(location))
    assert documents.columns == ["encounterId", *DOCUMENT_SECTIONS]
    expected = sorted(json.dumps([str(row["encounterId"])] + [
        [None if row[f] is None else str(row[f]) for f in fields] for fields in DOCUMENT_SECTIONS.values()])
        for row in summaries.collect())
    got = sorted(json.dumps([row[0], *[list(section) for section in row[1:]]]) for row in documents.collect())
    assert got == expected


def test_charts_hold_every_list_entry_of_known_patients(spark):
    location = scale_dir("sf0.001")
    charts = {row["patientId"]: row for row in record_jobs.patient_charts(spark, location).collect()}
    pids = {row[0] for row in spark.read.parquet(f"{location}/patients.parquet").select("pid").collect()}
    assert set(charts) == pids
    for name, job in (("medicalHistory", jobs.medical_history), ("obHistory", record_jobs.ob_history),
                      ("immunizations", record_jobs.immunization_lists)):
        expected = {}
        for row in job(spark, location).orderBy("ordinal").collect():
            expected.setdefault(row["patientId"], []).append(tuple(row[f] for f in CHART_LISTS[name]))
        for pid in pids:
            got = charts[pid][name]
            assert (None if got is None else [tuple(e) for e in got]) == expected.get(pid), (name, pid)


def test_chart_of_repeated_unknown_and_listless_patients(spark):
    """Rows are made up for the test."""
    patients = spark.createDataFrame([(1,), (1,), (2,)], "pid long")
    lists = {name: spark.createDataFrame([], "patientId long, ordinal int, " + ", ".join(
        f"{f} {'boolean' if f == 'isStructured' else 'string'}" for f in fields)) for name, fields in CHART_LISTS.items()}
    lists["familyHistories"] = spark.createDataFrame([(1, 2, "b"), (1, 1, "c"), (0, 1, "x"), (None, 1, "y")],
                                                     "patientId long, ordinal int, itemValue string")
    rows = sorted((r["patientId"], r["familyHistories"], r["allergies"]) for r in patient_charts(patients, lists).collect())
    assert [r[0] for r in rows] == [1, 1, 2]
    assert [[e["itemValue"] for e in r[1]] for r in rows[:2]] == [["c", "b"]] * 2
    assert rows[2][1:] == (None, None) and rows[0][2] is None
