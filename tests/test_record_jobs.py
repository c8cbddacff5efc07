"""Jobs over the record tables: whole tables, and rows built by hand.

All values are made up for the test."""

import datetime as dt

import pytest

from carespan import record_jobs
from carespan.plans.clinical_lists import referrals
from carespan.plans.summaries import primary_policy
from carespan.sources.records import Records
from carespan.sources.schemas import OPTIONAL_SCHEMAS
from conftest import scale_dir


@pytest.mark.parametrize("name, kind, live", [
    ("hospital_history", "hospitalization", None), ("allergy_lists", "allergies", None),
    ("immunization_lists", "immunizations", "deleteFlag"), ("document_index", "document", "delFlag"),
    ("referrals", "referral", "deleteFlag"), ("pharmacy_directory", "pharmacy", "delFlag"),
    ("medication_records", "oldrxmain", None), ("transcriptions", "transcriptions", "deleteflag"),
    ("lab_orders", "labdata", "deleteFlag")])
def test_every_live_row_appears_once(spark, name, kind, live):
    """Rows that hang off an encounter need one; lookups never multiply rows."""
    location = scale_dir("sf0.01")
    rows = getattr(Records(spark, location), kind)
    if live:
        rows = rows.where(f"coalesce({live}, 0) = 0")
    key = {"labdata": "EncounterId", "transcriptions": "encounterid", "hospitalization": "encounterID"}.get(kind)
    if key:
        enc = spark.read.parquet(f"{location}/enc.parquet")
        if kind != "hospitalization":
            enc = enc.where("coalesce(deleteFlag, 0) = 0")
        rows = rows.join(enc.select("encounterID").withColumnRenamed("encounterID", key), key, "left_semi")
    assert getattr(record_jobs, name)(spark, location).count() == rows.count()


def test_prescriptions_name_their_own_pharmacy(spark):
    r = Records(spark, scale_dir("sf0.1"))
    named = (r.oldrxmain_addlinfo.selectExpr("cast(OldRxId as string) OldRxId", "PharmacyId as pmcid")
             .join(r.pharmacy.where("coalesce(delFlag, 0) = 0 and pharmacyname <> ''"), "pmcid"))
    expected = {row.OldRxId: row.pharmacyname for row in named.select("OldRxId", "pharmacyname").collect()}
    records = record_jobs.medication_records(spark, scale_dir("sf0.1")).select("OldRxId", "PharmacyName").collect()
    assert expected
    assert {row.OldRxId: row.PharmacyName for row in records if row.OldRxId in expected} == expected


def test_policy_of_unknown_insurer_gives_way(spark):
    policies = spark.createDataFrame([(1, 10, 99, 1, 0), (2, 10, 5, 1, 0), (3, 10, 5, 2, 0)],
                                     "Id long, pid long, insid long, SeqNo int, DeleteFlag int")
    insurers = spark.createDataFrame([(5, "Acme", None, None)], OPTIONAL_SCHEMAS["insurance"])
    row, = primary_policy(policies, insurers).collect()
    assert (row["primaryPolicyId"], row["insuranceName"]) == (2, "Acme")


def test_referral_names_its_insurer_and_providers(spark):
    day = dt.datetime(2025, 3, 1)
    referral = spark.createDataFrame(
        [(1, 7, 8, 0, "stored from", "stored to", "Open", day, 4, 2, 3, 5, 0), (2, 7, 8, 8, None, None, None, None, 4, None, None, None, 1)],
        "ReferralId long, patientID long, refFrom long, RefTo long, refFromName string, refToName string, "
        "status string, date timestamp_ntz, speciality long, visitsAllowed int, visitsUsed int, insId long, "
        "deleteFlag int").selectExpr("*", "null as reason", "0L as fromfacility", "0L as ToFacility",
                                     "0 as priority", "date as apptDate", "date as modifiedDate")
    users = spark.createDataFrame([(7, "Doe", "Jo", None, "01/02/1990", "1", "male"), (8, "Roe", "Al", "B", None, None, None)],
                                  "uid long, ulname string, ufname string, uminitial string, dob string, umobileno string, sex string")
    facilities = spark.createDataFrame([(1, "Main", 0)], "Id long, Name string, DeleteFlag int")
    row, = referrals(referral, users, facilities,
                     spark.createDataFrame([(3, "Open")], OPTIONAL_SCHEMAS["referralstatus"]),
                     spark.createDataFrame([(4, "Eyes", 0)], OPTIONAL_SCHEMAS["edi_speciality"]),
                     spark.createDataFrame([(5, "Acme", None, None)], OPTIONAL_SCHEMAS["insurance"])).collect()
    assert (row["insuranceName"], row["refFromFullName"], row["refToFullName"], row["refToSpeciality"],
            row["requestStatus"]) == ("Acme", "Roe, Al, B", "stored to", "Eyes", "3")
