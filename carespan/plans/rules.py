"""Current and proposed derivations of patient-document fields, side by
side, to see how many rows a proposed rule would change before adopting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.functions.codes import ETHNICITY_LABELS, ethnicity_label
from carespan.functions.names import provider_name
from carespan.functions.text import or_empty
from carespan.operators.joins import dedupe_by_key, lookup_spread
from carespan.plans.payloads import compare_rules, summarize_rules


def _plain_provider(last, first, middle, suffix):
    """The earlier provider style: ``Last[ suffix], First[, M]`` as stored."""
    return F.when(last.isNotNull(), F.concat(
        last, F.when(or_empty(suffix) != F.lit(""), F.concat(F.lit(" "), suffix)).otherwise(F.lit("")),
        F.lit(", "), or_empty(first),
        F.when(or_empty(middle) != F.lit(""), F.concat(F.lit(", "), middle)).otherwise(F.lit(""))))


def patient_rules(patients: DataFrame, users: DataFrame, doctors: DataFrame) -> DataFrame:
    """One row per (patient, field): current value, proposed value, changed."""
    person = users.select(F.col("uid").alias("pid"), F.col("primaryservicelocation").alias("_psl"))
    providers = dedupe_by_key(
        users.filter(F.col("updid").isNotNull()).select(
            F.col("updid").alias("refPrId"), "uid", F.col("ulname").alias("_l"), F.col("ufname").alias("_f"),
            F.col("uminitial").alias("_m"), F.col("suffix").alias("_s"), F.col("degreeCredentials").alias("_d")),
        "refPrId", [F.col("uid")]).drop("uid")
    printed = doctors.select(F.col("doctorID").alias("refPrId"), F.col("PrintName").alias("_print"))
    rows = (patients.join(person, "pid", "left"))
    rows = lookup_spread(rows, providers, "refPrId")
    rows = lookup_spread(rows, printed, "refPrId")
    exact = F.col("ethnicity")
    exact_decode = None
    for code, label in ETHNICITY_LABELS.items():
        cond = exact == F.lit(code)
        exact_decode = F.when(cond, F.lit(label)) if exact_decode is None else exact_decode.when(cond, F.lit(label))
    rules = {
        "ethnicity": (exact_decode.otherwise(exact), ethnicity_label("ethnicity")),
        "needsTranslator": (F.coalesce(F.col("bTranslator"), F.lit(0)), F.col("bTranslator")),
        "referringProvider": (
            F.coalesce(F.col("_print"), _plain_provider(F.col("_l"), F.col("_f"), F.col("_m"), F.col("_s")),
                       F.lit("")),
            F.coalesce(F.col("_print"), provider_name("_l", "_f", "_m", "_s", "_d"), F.lit(""))),
        "primaryServiceLocation": (
            F.coalesce(F.col("pmcId"), F.lit(0)),
            F.when((F.coalesce(F.col("pmcId"), F.lit(0)) == 0) & (F.coalesce(F.col("_psl"), F.lit(0)) != 0),
                   F.col("_psl")).otherwise(F.coalesce(F.col("pmcId"), F.lit(0)))),
    }
    return compare_rules(rows, "pid", rules).withColumnRenamed("pid", "patientId")


def rule_summary(patients: DataFrame, users: DataFrame, doctors: DataFrame) -> DataFrame:
    """Rows and changed rows per compared field."""
    return summarize_rules(patient_rules(patients, users, doctors))
