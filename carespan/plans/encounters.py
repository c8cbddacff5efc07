"""Encounter-centred jobs: latest visit per patient, appointment view,
participants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.functions.codes import visit_type_label
from carespan.functions.dates import iso_date_text, parse_us_or_iso_date, time_of_day, us_date_text
from carespan.functions.names import comma_name
from carespan.functions.text import has_text, or_empty
from carespan.operators.filters import live
from carespan.operators.joins import lookup_spread, small
from carespan.operators.ranking import best_per_group


def latest_encounter_per_patient(patients: DataFrame, enc: DataFrame) -> DataFrame:
    """Latest live encounter of every patient (greatest date, NULL lowest,
    then greatest id); patients without one keep NULLs.

    The pick is an aggregate, so a patient with a very long history is
    combined on the map side rather than sorted in one task.
    """
    live_enc = live(enc, "deleteFlag").select(
        F.col("patientID").alias("patientId"), "date", "encounterID", "doctorID", "facilityId")
    latest = best_per_group(live_enc, ["patientId"],
                            order_desc=[F.col("date"), F.col("encounterID")],
                            payload=["encounterID", "date", "doctorID", "facilityId"])
    return (patients.select(F.col("pid").alias("patientId"))
            .join(latest, "patientId", "left")
            .select("patientId",
                    F.col("encounterID").alias("encounterId"),
                    F.to_date("date").alias("encDate"),
                    F.col("doctorID").alias("doctorId"),
                    "facilityId"))


def appointment_details(enc: DataFrame, patients: DataFrame, users: DataFrame,
                        facilities: DataFrame) -> DataFrame:
    """Appointment view of every encounter (deleted ones included) with
    patient contact, decoded visit type, note fallback and facility name.

    Patient lookups spread the unset patient id 0 and NULL over many
    partitions; the facility list is fixed-size and broadcast.
    """
    accounts = patients.select(F.col("pid").alias("patientID"), "ControlNo", "employerPhone", "SelfPay")
    people = users.select(F.col("uid").alias("patientID"), "ulname", "ufname", "uminitial", "suffix",
                          "dob", "sex", "umobileno", "upPhone", "uemail")
    names = live(facilities, "DeleteFlag", null_is_live=False).select(
        F.col("Id").alias("facilityId"), F.col("Name").alias("facilityName"))
    # One person dimension keyed by patient id, so the encounter table is
    # shuffled once for both lookups.
    person = accounts.join(people, "patientID", "full")
    rows = lookup_spread(enc, person, "patientID")
    rows = rows.join(small(names), "facilityId", "left")
    name = F.concat(
        or_empty("ulname"),
        F.when(has_text("suffix"), F.concat(F.lit(" "), F.col("suffix"))).otherwise(F.lit("")),
        F.lit(", "), or_empty("ufname"), F.lit(", "), or_empty("uminitial"))
    return rows.select(
        F.col("encounterID").alias("encounterId"),
        time_of_day("startTime").alias("time"),
        time_of_day("endTime").alias("endTime"),
        iso_date_text("date").alias("date"),
        F.col("STATUS").alias("status"),
        F.col("patientID").alias("patientId"),
        "ControlNo",
        name.alias("name"),
        us_date_text(parse_us_or_iso_date("dob")).alias("dob"),
        "sex",
        F.col("umobileno").alias("cellphoneNo"),
        "upPhone", "uemail",
        F.col("employerPhone").alias("empPhone"),
        "reason",
        F.col("VisitType").alias("visitType"),
        visit_type_label("VisitType").alias("visitTypeDetails"),
        F.when(has_text("Notes"), F.col("Notes")).otherwise(F.col("generalNotes")).alias("notes"),
        "generalNotes", "facilityId",
        F.coalesce("facilityName", F.lit("")).alias("facilityName"),
        "POS", "encType",
        F.col("doctorID").alias("doctorid"),
        "ResourceId",
        F.col("SelfPay").alias("selfPay"),
        iso_date_text("arrivedTime").alias("arrivedTime"),
        iso_date_text("depTime").alias("depTime"))


def encounter_participants(enc: DataFrame, users: DataFrame, doctors: DataFrame) -> DataFrame:
    """Every live encounter with the names of its patient, provider and
    resource person ('' where the person is unknown)."""
    rows = live(enc, "deleteFlag").select("encounterID", "patientID", "doctorID", "ResourceId")

    def person(role_key: str, out: str) -> DataFrame:
        return users.select(F.col("uid").alias(role_key), comma_name("ulname", "ufname").alias(out))

    rows = lookup_spread(rows, person("patientID", "patientName"), "patientID")
    rows = lookup_spread(rows, person("ResourceId", "resourceName"), "ResourceId")
    providers = doctors.select("doctorID", or_empty("PrintName").alias("providerName"))
    rows = rows.join(providers, "doctorID", "left")
    return rows.select(
        F.col("encounterID").alias("encounterId"), F.col("patientID").alias("patientId"),
        F.col("doctorID").alias("doctorId"), F.col("ResourceId").alias("resourceId"),
        F.coalesce("patientName", F.lit("")).alias("patientName"),
        F.coalesce("providerName", F.lit("")).alias("providerName"),
        F.coalesce("resourceName", F.lit("")).alias("resourceName"))
