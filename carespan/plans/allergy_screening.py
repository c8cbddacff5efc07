"""Prescriptions that name a drug to which the patient is allergic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.operators.joins import lookup_spread


def _words(text: str) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda word: word != "")


def _phrases(words: Column) -> Column:
    """All different runs of neighbouring words."""
    size = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(
        F.sequence(i, size), lambda j: F.array_join(F.slice(words, i, j - i + 1), " ")))
    return F.when(size > 0, F.array_distinct(F.flatten(runs)))


def prescription_allergy_screening(prescriptions: DataFrame, enc: DataFrame, allergies: DataFrame) -> DataFrame:
    """Every prescription with the number of its patient's recorded allergies and
    an alert for each that names the drug: by item, by name or by both.

    ``allergies`` has ``recordId`` besides its own columns.  A name matches if the
    words of the allergy's drug stand side by side in the name of the medicine.
    Both kinds of match are equi-joins on patient and item or phrase, so the rows
    of a patient with a long history are not all paired.  ``alerts`` is NULL where
    there are none.
    """
    owners = enc.select(F.col("encounterID").alias("encounterId"), F.col("patientID").alias("patient"))
    scripts = lookup_spread(prescriptions.select("OldRxId", "encounterId", "ItemId", "MedicineName"), owners, "encounterId")
    scripts = scripts.select(F.col("OldRxId").alias("oldRxId"), F.nullif("patient", F.lit(0)).alias("patientId"),
                             "ItemId", "MedicineName")
    known = allergies.select(F.col("patientID").alias("patientId"), F.col("recordId").alias("allergyRecordId"),
                             "itemID", "drug", "criticality", "status")
    alert = ["allergyRecordId", "drug", "criticality", "status"]

    by_item = scripts.where("ItemId > 0").select("oldRxId", "patientId", F.col("ItemId").alias("key")).join(
        known.select("patientId", F.col("itemID").alias("key"), *alert), ["patientId", "key"])
    by_name = scripts.select("oldRxId", "patientId", F.explode(_phrases(_words("MedicineName"))).alias("key")).join(
        known.select("patientId", F.array_join(_words("drug"), " ").alias("key"), *alert), ["patientId", "key"])
    matches = by_item.select("oldRxId", *alert, F.lit("item").alias("by")).unionAll(
        by_name.select("oldRxId", *alert, F.lit("name").alias("by")))
    matched_by = F.when(F.min("by") != F.max("by"), "both").otherwise(F.min("by"))
    alerts = (matches.groupBy("oldRxId", *alert).agg(matched_by.alias("matchedBy"))
              .groupBy("oldRxId").agg(F.array_sort(F.collect_list(F.struct(*alert, "matchedBy"))).alias("alerts")))

    checked = known.groupBy("patientId").agg(F.count(F.lit(1)).alias("checked"))
    return (lookup_spread(scripts.select("oldRxId", "patientId"), checked, "patientId").join(alerts, "oldRxId", "left")
            .select("oldRxId", "patientId", F.coalesce("checked", F.lit(0)).cast("bigint").alias("allergiesChecked"), "alerts"))
