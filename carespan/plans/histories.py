"""Patient history lists kept per encounter: hospitalisations, surgeries,
gynaecological, obstetric and family history.

Each history table hangs off an encounter and reaches its patient only
through ``enc`` (an inner join: rows of unknown encounters vanish).  These
lists do not check the encounter's delete flag.  Results hold every patient
at once, with a per-patient ``ordinal`` for display order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.functions.text import fold_key, or_empty
from carespan.operators.filters import live
from carespan.operators.joins import attach_owner, join_composite, small
from carespan.operators.ranking import display_order, ordinal_within


def _owners(enc: DataFrame, key: str = "encounterID") -> DataFrame:
    return enc.select(F.col("encounterID").alias(key), F.col("patientID").alias("patientId"),
                      F.col("date").alias("encDate"))


def history_date_key(text: Column | str) -> Column:
    """Sort key of a free-text history date: MM/dd/yyyy, M/yyyy (or MM/yy)
    and a bare year are read; anything else gives NULL (sorted last)."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return (F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "M/d/yyyy"))
             .when(t.rlike(r"^[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(F.concat(F.lit("1/"), t), "d/M/yyyy"))
             .when(t.rlike(r"^[0-9]{1,2}/[0-9]{2}$"), F.try_to_date(F.concat(F.lit("1/"), t), "d/M/yy"))
             .when(t.rlike(r"^[0-9]{4}$"), F.try_to_date(t, "yyyy")))


def hospital_history(hospitalization: DataFrame, enc: DataFrame) -> DataFrame:
    """Reason and date text of every hospitalisation per patient, in display
    order (NULL index last) then date text; duplicates are kept."""
    rows = attach_owner(hospitalization, _owners(enc), "encounterID")
    ordered = display_order(rows, "patientId", "displayIndex",
                            [F.col("date"), F.col("reason"), F.col("encounterID")])
    return ordered.select("patientId", "ordinal", or_empty("reason").alias("reason"),
                          or_empty("date").alias("hospDate"))


def surgical_history(surgicalhistory: DataFrame, enc: DataFrame) -> DataFrame:
    """Distinct surgery reason and date pairs per patient, collapsing rows
    copied between encounters; newest parsed date first, unreadable dates
    last, then date text and reason."""
    rows = attach_owner(surgicalhistory, _owners(enc), "encounterID").select(
        "patientId", or_empty("reason").alias("surgicalReason"), or_empty("date").alias("surgicalDate"))
    distinct = rows.distinct()
    ordered = ordinal_within(distinct, "patientId", history_date_key("surgicalDate"),
                             [F.col("surgicalDate"), F.col("surgicalReason")], descending=True)
    return ordered.select("patientId", "ordinal", "surgicalReason", "surgicalDate")


def _symptom_items(itemdict: DataFrame) -> DataFrame:
    return live(itemdict, "deleteFlag").select(F.col("itemID").alias("itemId"), F.col("itemName").alias("_item"))


def gyn_history(gynhistory: DataFrame, enc: DataFrame, itemdict: DataFrame) -> DataFrame:
    """Distinct gynaecological entries per patient: encounter date, symptom
    (live dictionary name), notes and the history and denial flags; newest
    encounter date first, then symptom."""
    rows = attach_owner(gynhistory, _owners(enc, "encounterId"), "encounterId")
    rows = rows.join(small(_symptom_items(itemdict)), "itemId", "left")
    distinct = rows.select(
        "patientId", F.to_date("encDate").alias("_day"),
        F.date_format("encDate", "MM/dd/yyyy").alias("date"),
        or_empty("_item").alias("symptom"), or_empty("Notes").alias("notes"),
        F.col("hxFlag").cast("string").alias("hxFlag"),
        F.col("denyFlag").cast("string").alias("denyFlag")).distinct()
    ordered = ordinal_within(distinct, "patientId", F.col("_day"), [
        F.col("symptom"), F.col("notes"), F.col("hxFlag"), F.col("denyFlag")], descending=True)
    return ordered.select("patientId", "ordinal", "date", "symptom", "notes", "hxFlag", "denyFlag")


def ob_history(obhistory: DataFrame, obhistoryids: DataFrame, enc: DataFrame,
               itemdict: DataFrame) -> DataFrame:
    """Distinct obstetric entries per patient: encounter date, symptom (live
    dictionary name, else the obstetric label table) and notes; newest
    encounter date first, then symptom."""
    rows = attach_owner(obhistory, _owners(enc, "encounterId"), "encounterId")
    labels = obhistoryids.groupBy("itemId").agg(F.min("NAME").alias("_label"))
    rows = rows.join(small(_symptom_items(itemdict)), "itemId", "left").join(labels, "itemId", "left")
    distinct = rows.select(
        "patientId", F.to_date("encDate").alias("_day"),
        F.date_format("encDate", "MM/dd/yyyy").alias("date"),
        F.coalesce("_item", "_label", F.lit("")).alias("symptom"),
        or_empty("Notes").alias("notes")).distinct()
    ordered = ordinal_within(distinct, "patientId", F.col("_day"), [F.col("symptom"), F.col("notes")],
                             descending=True)
    return ordered.select("patientId", "ordinal", "date", "symptom", "notes")


def family_history(familydata: DataFrame, family: DataFrame, enc: DataFrame,
                   itemdict: DataFrame) -> DataFrame:
    """Distinct family-history sentences per patient, in text order.

    A sentence is ``name[: status][ age yrs][, condition]``; one relative
    with several recorded conditions gives one sentence per condition (the
    relative's rows are matched on encounter and on the name compared
    without case or trailing spaces).
    """
    rows = attach_owner(familydata, _owners(enc), "encounterID")
    conditions = family.select("encounterID", fold_key("name").alias("_name"), "itemID").join(
        small(live(itemdict, "deleteFlag").select("itemID", F.col("itemName").alias("_cond"))), "itemID", "left")
    rows = join_composite(rows.withColumn("_name", fold_key("name")), conditions, ["encounterID", "_name"])
    sentence = F.concat(
        or_empty("name"),
        F.when(or_empty("status") != "", F.concat(F.lit(": "), F.col("status"))).otherwise(F.lit("")),
        F.when(or_empty("age") != "", F.concat(F.lit(" "), F.col("age"), F.lit(" yrs"))).otherwise(F.lit("")),
        F.when(or_empty("_cond") != "", F.concat(F.lit(", "), F.col("_cond"))).otherwise(F.lit("")))
    distinct = rows.select("patientId", sentence.alias("itemValue")).distinct()
    ordered = ordinal_within(distinct, "patientId", F.substring("itemValue", 1, 3), [F.col("itemValue")])
    return ordered.select("patientId", "ordinal", "itemValue")
