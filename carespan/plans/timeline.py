"""All dated events of a patient in one list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.operators.filters import live
from carespan.operators.joins import small
from carespan.operators.ranking import ordinal_within

UNSET_YEARS = (1900, 1901)


def _event(rows: DataFrame, kind: str, owner: str, date: str, source: str, title: str) -> DataFrame:
    day = F.col(date).cast("date")
    recorded: Column = F.when(~F.year(day).isin(*UNSET_YEARS), day)
    return rows.select(F.col(owner).cast("bigint").alias("owner"), recorded.alias("eventDate"), F.lit(kind).alias("kind"),
                       F.col(source).cast("bigint").alias("sourceId"), F.coalesce(title, F.lit("")).alias("title"))


def patient_timeline(enc: DataFrame, itemdict: DataFrame, labs: DataFrame, prescriptions: DataFrame,
                     immunizations: DataFrame, documents: DataFrame, referrals: DataFrame) -> DataFrame:
    """Visits, lab orders, prescriptions, immunizations, documents and referrals of
    every patient, newest first; events without a recorded date come last.

    Deleted rows don't count, nor do lab orders and prescriptions without a live
    encounter, which tells their patient.  Patient 0 stands for none.
    """
    visits = live(enc, "deleteFlag")
    panels = small(itemdict.select(F.col("itemID").alias("ItemId"), "itemName"))
    of_encounters = _event(live(labs, "deleteFlag").join(panels, "ItemId", "left"),
                           "lab", "EncounterId", "collDate", "ReportId", "itemName").unionAll(
        _event(prescriptions, "prescription", "encounterId", "StartDate", "OldRxId", "MedicineName"))
    patients = visits.select(F.col("encounterID").alias("owner"), F.col("patientID").alias("patient"))
    events = reduce(DataFrame.unionAll, [
        of_encounters.join(patients, "owner").withColumn("owner", F.col("patient")).drop("patient"),
        _event(visits, "visit", "patientID", "date", "encounterID", "reason"),
        _event(live(immunizations, "deleteFlag"), "immunization", "patientId", "givenDate", "ImmunizationId", "vaccinename"),
        _event(live(documents, "delFlag"), "document", "PatientId", "scanDate", "docID", "customName"),
        _event(live(referrals, "deleteFlag"), "referral", "patientID", "date", "ReferralId", "reason")])
    numbered = ordinal_within(events.where("owner != 0"), "owner", F.col("eventDate"),
                              [F.col("kind"), F.col("sourceId")], descending=True)
    return numbered.select(F.col("owner").alias("patientId"), F.col("ordinal").cast("bigint").alias("ordinal"),
                           "eventDate", "kind", "sourceId", "title")
