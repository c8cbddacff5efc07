"""Person and patient jobs: names, birth dates, ages, decoded codes and the
responsible party."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.functions.codes import ethnicity_label
from carespan.functions.dates import (
    age_text,
    completed_years,
    iso_date_text,
    parse_us_date,
    us_date_text,
)
from carespan.functions.names import comma_name, directory_name, list_name
from carespan.operators.joins import lookup_spread

DEFAULT_AS_OF = dt.date(2026, 4, 8)


def person_name_styles(users: DataFrame) -> DataFrame:
    """Every person's name in the three display styles the resources use."""
    return users.select(
        "uid",
        comma_name("ulname", "ufname").alias("commaName"),
        list_name("ulname", "ufname", "uminitial", "suffix").alias("listName"),
        directory_name("ulname", "ufname", "uminitial").alias("directoryName"))


def dob_normalization(users: DataFrame) -> DataFrame:
    """Birth-date text parsed (M/d/yyyy naming a real date) and rendered in
    the US and ISO styles."""
    parsed = users.select("uid", parse_us_date("dob").alias("birthDate"))
    return parsed.select(
        "uid", "birthDate",
        us_date_text("birthDate").alias("dobUs"),
        iso_date_text("birthDate").alias("dobIso"),
        F.col("birthDate").isNotNull().alias("dobValid"))


def patient_ages(patients: DataFrame, users: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Completed age of every patient at ``as_of`` from the person record's
    text birth date."""
    births = users.select(F.col("uid").alias("patientId"), parse_us_date("dob").alias("birthDate"))
    joined = patients.select(F.col("pid").alias("patientId")).join(births, "patientId", "left")
    years = completed_years("birthDate", as_of)
    return joined.select(
        "patientId", "birthDate", years.alias("years"), age_text(years).alias("age"))


def ethnicity_labels(patients: DataFrame) -> DataFrame:
    """Ethnicity codes decoded to labels; other values pass through."""
    return patients.select(
        F.col("pid").alias("patientId"),
        F.col("ethnicity").alias("ethnicityCode"),
        ethnicity_label("ethnicity").alias("ethnicity"))


def responsible_party(patients: DataFrame, users: DataFrame) -> DataFrame:
    """The responsible-party object of every patient.

    Many patients have no guarantor (0 or NULL), so the guarantor lookup
    spreads those keys instead of sending them all to one partition.
    """
    guarantors = users.select(
        F.col("uid").alias("GrId"),
        F.lit(True).alias("_found"),
        F.concat(F.col("ulname"), F.lit(", "), F.col("ufname")).alias("_name"),
        F.col("upPhone").alias("_phone"))
    joined = lookup_spread(patients.select("pid", "GrId", "GrRel", "IsGrPt"), guarantors, "GrId")
    party = F.struct(
        F.col("GrId").alias("guarantorId"),
        F.coalesce("_name", F.lit("")).alias("guarantorName"),
        F.coalesce("_phone", F.lit("")).alias("guarantorPhone"),
        F.col("GrRel").alias("guarantorRelation"),
        F.col("IsGrPt").alias("isGuarantorPatient"))
    return joined.select(F.col("pid").alias("patientId"), party.alias("responsibleParty"))
