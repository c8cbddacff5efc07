"""Encounter summaries and visit board on small hand-built tables: latest
live ticket, primary policy ties, fallbacks and childless encounters.  All
values are made up for the test."""

import contextlib
import datetime as dt
import io
import re

import pytest

from carespan import record_jobs
from carespan.operators import joins
from carespan.plans import summaries
from carespan.sources.schemas import OPTIONAL_SCHEMAS, SOURCE_SCHEMAS
from conftest import scale_dir
from test_plans import physical_plan


def table(spark, name, rows, optional=False):
    schema = (OPTIONAL_SCHEMAS if optional else SOURCE_SCHEMAS)[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def base(spark):
    enc = table(spark, "enc", [
        {"encounterID": 1, "patientID": 10, "doctorID": 5, "facilityId": 1, "deleteFlag": 0,
         "date": dt.datetime(2025, 3, 1), "startTime": dt.datetime(1900, 1, 1, 9, 30), "VisitType": "TELE",
         "generalNotes": "gn", "arrivedTime": dt.datetime(2025, 3, 1, 9, 25)},
        {"encounterID": 2, "patientID": 0, "doctorID": 5, "deleteFlag": None, "date": dt.datetime(2025, 3, 2)},
        {"encounterID": 3, "patientID": 10, "doctorID": 5, "deleteFlag": 1, "date": dt.datetime(2025, 3, 3)},
    ])
    patients = table(spark, "patients", [{"pid": 10, "ControlNo": 1, "insname": "Fallback Ins"}])
    users = table(spark, "users", [
        {"uid": 10, "ulname": "Doe", "ufname": "Jo", "dob": "02/29/2000", "sex": "F", "upPhone": "555"},
        {"uid": 5, "ulname": "Kay", "ufname": "Al", "uminitial": "B"}])
    facilities = table(spark, "edi_facilities", [{"Id": 1, "Name": "Main", "DeleteFlag": 0, "TimeZoneCode": "ET"}])
    policies = table(spark, "insurancedetail", [
        {"Id": 8, "pid": 10, "insid": 2, "SeqNo": 1, "DeleteFlag": 0},
        {"Id": 7, "pid": 10, "insid": 1, "SeqNo": 1, "DeleteFlag": 0},
        {"Id": 6, "pid": 10, "insid": 3, "SeqNo": 1, "DeleteFlag": 1}])
    return enc, patients, users, facilities, policies


def test_encounter_summary_latest_live_ticket_and_fallbacks(spark):
    enc, patients, users, facilities, policies = base(spark)
    tickets = table(spark, "telenc", [
        {"TicketID": 11, "encounterId": 1, "uid": 5, "actiontaken": "", "teldeleteflag": 0},
        {"TicketID": 13, "encounterId": 1, "uid": 5, "actiontaken": "x", "teldeleteflag": 1},
        {"TicketID": 12, "encounterId": 1, "uid": 5, "actiontaken": "", "priority": 2, "teldeleteflag": None}],
        optional=True)
    insurers = table(spark, "insurance", [{"insId": 1, "insuranceName": "First"}], optional=True)
    rows = {r.encounterId: r for r in summaries.encounter_summaries(
        enc, patients, users, facilities, policies, tickets=tickets, insurers=insurers,
        as_of=dt.date(2026, 2, 28)).collect()}
    assert set(rows) == {1, 2}
    one = rows[1]
    assert (one.ticketId, one.priority, one.notes) == ("12", "2", "gn")
    assert one.primaryInsurance == "First"
    assert (one.age, one.dob, one.phone, one.facilityName) == ("25 Y", "02/29/2000", "555", "Main")
    assert one.providerName == "Kay, Al B" and one.userFullName == "Kay, Al"
    two = rows[2]
    assert (two.ticketId, two.primaryInsurance, two.name, two.age) == ("0", "", ", ", None)


def test_visit_board_defaults_without_optional_tables(spark):
    enc, patients, users, facilities, _ = base(spark)
    rows = {r.encounterId: r for r in summaries.office_visit_board(enc, patients, users,
            table(spark, "doctors", [{"doctorID": 5, "providerCode": "K1"}]), facilities).collect()}
    assert set(rows) == {"1", "2", "3"}
    one = rows["1"]
    assert (one.arrivedTime, one.depTime, one.UTClogDate, one.telemedVisit) == ("09:25:00", "00:00:00", "", "0")
    assert (one.providercode, one.facilityTimeZone, one.time) == ("K1", "ET", "09:30:00")


def test_visit_board_claim_insurer(spark):
    enc, patients, users, facilities, _ = base(spark)
    claims = table(spark, "enc_ins_claimdata", [{"encId": 1, "insId": 7, "displayIndex": 2},
                                                {"encId": 1, "insId": 9, "displayIndex": 1}], optional=True)
    insurers = table(spark, "insurance", [{"insId": 9, "insuranceName": "Ninth"}], optional=True)
    rows = {r.encounterId: r.insName for r in summaries.office_visit_board(
        enc, patients, users, table(spark, "doctors", []), facilities,
        claim_insurers=claims, insurers=insurers).collect()}
    assert rows == {"1": "Ninth", "2": "", "3": ""}


@pytest.mark.parametrize("job", [record_jobs.encounter_documents, record_jobs.encounter_summaries])
def test_only_the_encounter_columns_shown_are_read(spark, job):
    spark.conf.set("spark.sql.debug.maxToStringFields", "200")
    try:
        plan = physical_plan(job(spark, scale_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    scans = [line for line in plan.splitlines() if "FileScan" in line and "generalNotes#" in line]
    assert scans
    for line in scans:
        read = set(re.findall(r"(\w+)#", line.split("Batched")[0]))
        assert not read & {"Notes", "roomNo", "STATUS", "endTime", "arrivedTime"}


def test_pharmacy_of_the_ticket_comes_before_that_of_the_patient(spark):
    _, _, users, facilities, policies = base(spark)
    enc = table(spark, "enc", [{"encounterID": i, "patientID": 10, "doctorID": 5, "deleteFlag": 0} for i in range(1, 6)])
    patients = table(spark, "patients", [{"pid": 10, "ControlNo": 1, "pmcId": 70}])
    tickets = table(spark, "telenc", [
        {"TicketID": i, "encounterId": i, "uid": 5, "pmcid": pmcid} for i, pmcid in ((1, 80), (2, 0), (3, None), (4, 99))],
        optional=True)
    pharmacies = spark.createDataFrame([(70, "Home", 0), (80, "Other", 0)], "pmcid long, pharmacyname string, delFlag int")
    rows = summaries.encounter_summaries(enc, patients, users, facilities, policies, tickets=tickets,
                                         pharmacies=pharmacies).collect()
    assert {r.encounterId: (r.pharmacyId, r.pharmacyName) for r in rows} == {
        1: ("80", "Other"), 2: ("70", "Home"), 3: ("70", "Home"), 4: ("99", ""), 5: ("70", "Home")}


def test_encounters_are_shuffled_twice_and_never_sorted(spark):
    settings = {"spark.sql.debug.maxToStringFields": "200", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    out = io.StringIO()
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        with contextlib.redirect_stdout(out):
            record_jobs.encounter_summaries(spark, scale_dir("sf0.001")).explain("formatted")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    steps = re.findall(r"^\(\d+\) (\w+).*\nInput \[\d+\]: (.*)$", out.getvalue(), re.M)
    wide = [step for step, columns in steps if "generalNotes#" in columns]
    assert wide.count("Exchange") == 2 and "Sort" not in wide


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_staff_outside_the_directory_and_unset_patients(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    _, patients, users, facilities, policies = base(spark)
    enc = table(spark, "enc", [{"encounterID": i, "patientID": patient, "doctorID": doctor} for i, patient, doctor in (
        (1, 10, 5), (2, 0, 10), (3, None, 5), (4, 10, 77))])
    tickets = table(spark, "telenc", [{"TicketID": i, "encounterId": i, "uid": uid} for i, uid in ((2, 5), (3, 10), (4, 0))],
                    optional=True)
    rows = summaries.encounter_summaries(enc, patients, users, facilities, policies, tickets=tickets,
                                         doctors=table(spark, "doctors", [{"doctorID": 5}])).collect()
    assert {r.encounterId: (r.name, r.doctorName, r.userFullName, r.ticketId) for r in rows} == {
        1: ("Doe, Jo", "Kay, Al", "", "0"), 2: (", ", "Doe, Jo", "Kay, Al", "2"),
        3: (", ", "Kay, Al", "Doe, Jo", "3"), 4: ("Doe, Jo", "", "", "4")}
