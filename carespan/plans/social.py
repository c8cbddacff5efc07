"""Social-history jobs.

Social answers are attribute-value rows: one row per encounter, question
(item), display slot and property, where property 83 holds a free-text answer
and property 91 a status answer.  The jobs pivot them, keep each patient's
latest answer per question and export them as documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.operators.filters import live
from carespan.operators.joins import small
from carespan.operators.nesting import wrap_envelope
from carespan.operators.ranking import best_per_group, display_order

TEXT_ANSWER = 83
STATUS_ANSWER = 91
GROUP = ["encounterID", "itemID", "displayIndex"]


def social_attribute_pivot(social: DataFrame) -> DataFrame:
    """One row per (encounter, item, display index) with its text (v83) and
    status (v91) answers.

    Each answer is the greatest trimmed, non-empty value of its property,
    compared case-blind; among values equal so, the smallest original wins.
    That order cannot be expressed as one max, so it takes two aggregates:
    first the smallest original per case-folded value, then the greatest
    case-folded value per group.  Both combine on the map side, so repeated
    rows and busy groups are reduced before each shuffle.
    """
    value = F.trim("value")
    usable = F.col("propID").isin(TEXT_ANSWER, STATUS_ANSWER) & (value != F.lit(""))
    candidates = social.select(
        *GROUP,
        F.when(usable, F.col("propID")).alias("prop"),
        F.when(usable, value).alias("v"))
    per_form = (candidates
                .groupBy(*GROUP, "prop", F.lower("v").alias("folded"))
                .agg(F.min("v").alias("v")))

    def pick(prop: int) -> F.Column:
        return F.max(F.when(F.col("prop") == prop, F.struct("folded", "v")))

    pivot = per_form.groupBy(*GROUP).agg(
        pick(TEXT_ANSWER).alias("b83"), pick(STATUS_ANSWER).alias("b91"))
    return pivot.select(
        F.col("encounterID").alias("encounterId"),
        F.col("itemID").alias("itemId"),
        "displayIndex",
        F.col("b83.v").alias("v83"),
        F.col("b91.v").alias("v91"))


def latest_answers(social: DataFrame, enc: DataFrame) -> DataFrame:
    """Latest non-blank answer per (patient, item) over live encounters.

    The answer of a group is its text answer, else its status answer.  The
    latest group has the latest encounter date (NULL oldest), then the higher
    encounter id, then the lower display index (NULL last).  The choice is an
    aggregate over packed ordering keys, so a patient with very many
    encounters is combined on the map side instead of sorted whole.
    """
    answered = (social_attribute_pivot(social)
                .select("encounterId", "itemId", "displayIndex",
                        F.coalesce("v83", "v91").alias("socialValue"))
                .filter(F.col("socialValue").isNotNull()))
    encounters = live(enc, "deleteFlag").select(
        F.col("encounterID").alias("encounterId"), F.col("patientID").alias("patientId"), "date")
    joined = answered.join(encounters, "encounterId", "inner")
    return best_per_group(
        joined, ["patientId", "itemId"],
        order_desc=[F.col("date"), F.col("encounterId"), -F.col("displayIndex").cast("long")],
        payload=["displayIndex", "socialValue", "encounterId"])


def name_answers(latest: DataFrame, itemdict: DataFrame) -> DataFrame:
    """Attach question names and the per-patient display order."""
    names = live(itemdict, "deleteFlag").select(F.col("itemID").alias("itemId"), "itemName")
    named = latest.join(small(names), "itemId", "left")
    ordered = display_order(named, "patientId", "displayIndex", ["itemId"])
    return ordered.select(
        "patientId", "itemId",
        F.coalesce("itemName", F.lit("")).alias("socialName"),
        "socialValue", "displayIndex", "ordinal")


def social_history(social: DataFrame, enc: DataFrame, itemdict: DataFrame) -> DataFrame:
    """Latest non-blank social-history answer per patient and question over
    live encounters, with question name, in display order."""
    return name_answers(latest_answers(social, enc), itemdict)


def social_history_documents(history: DataFrame) -> DataFrame:
    """One JSON document per patient: ``{"patientId": n, "socials": [...]}``
    with one ``{socialName, socialValue}`` object per answer in display order.

    A patient's list is bounded by the size of the question dictionary.
    """
    element = F.struct(F.col("socialName"), F.col("socialValue"))
    return wrap_envelope(history, "patientId", "socials", element, [F.col("ordinal")])


def copied_social_answers(social: DataFrame, enc: DataFrame) -> DataFrame:
    """Answers copied unchanged across several encounters of one patient.

    Every social row counts, whatever its property and the encounter's
    delete flag; the answer is the trimmed value, compared exactly.
    """
    answers = (social
               .select("encounterID", "itemID", F.trim("value").alias("answer"))
               .filter(F.col("answer") != F.lit("")))
    owners = enc.select("encounterID", F.col("patientID").alias("patientId"))
    joined = answers.join(owners, "encounterID", "inner")
    grouped = joined.groupBy("patientId", F.col("itemID").alias("itemId"), "answer").agg(
        F.countDistinct("encounterID").alias("encounters"),
        F.count(F.lit(1)).alias("rows"))
    return grouped.filter(F.col("encounters") > 1)
