"""Insurance policy jobs: typed coverage rows, status, per-patient policy
arrays and the primary policy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.functions.dates import parse_policy_date, us_date_text
from carespan.functions.numbers import copay_amount, whole_number
from carespan.functions.text import or_empty
from carespan.operators.filters import live
from carespan.operators.nesting import nest_array

DEFAULT_AS_OF = dt.date(2026, 4, 8)


def coverage_policies(insurancedetail: DataFrame) -> DataFrame:
    """One typed coverage row per policy record, deleted ones included."""
    d = insurancedetail
    return d.select(
        F.col("Id").alias("id"),
        F.col("pid").alias("patientId"),
        F.col("insid").alias("insuranceId"),
        F.col("AssignBenefits").alias("assignBenefits"),
        copay_amount("copays").alias("coPay"),
        F.col("copayType"),
        F.rtrim("EncEligibilityStatus").alias("encEligibilityStatus"),
        us_date_text(parse_policy_date("endDate")).alias("endDate"),
        F.col("groupName"),
        whole_number("groupNo").alias("groupNo"),
        F.col("GrId").alias("guarantorId"),
        F.col("GrRel").alias("guarantorRelation"),
        F.col("InsType").alias("insType"),
        F.col("InsuranceClass").alias("insuranceClass"),
        F.col("IsGrPt").alias("isGuarantorPatient"),
        F.col("PaymentSource").alias("paymentSource"),
        F.col("PtSigSource").alias("ptSigSource"),
        F.col("SeqNo").alias("seqNo"),
        us_date_text(parse_policy_date("startDate")).alias("startDate"),
        whole_number("subscriberNo").alias("subscriberNo"))


def _active_flag(end_text: F.Column, as_of: dt.date) -> F.Column:
    """'I' when the end date is before ``as_of``; blank, NULL or unreadable
    end dates are open-ended, hence 'A'.  The start date is ignored."""
    end = parse_policy_date(end_text)
    return F.when(end < F.lit(as_of), F.lit("I")).otherwise(F.lit("A"))


def policy_status(insurancedetail: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = live(insurancedetail, "DeleteFlag", null_is_live=False)
    return rows.select(
        F.col("Id").alias("policyId"), F.col("pid").alias("patientId"),
        parse_policy_date("endDate").alias("endDate"),
        _active_flag(F.col("endDate"), as_of).alias("active"))


def patient_policy_arrays(patients: DataFrame, insurancedetail: DataFrame,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per patient, the array of live policies ordered by sequence number
    (NULL first) then id; NULL for a patient without live policies.

    Policies are aggregated once per patient id (a patient holds a handful)
    and then joined to the patients, which keeps the join one-to-one.
    """
    rows = live(insurancedetail, "DeleteFlag", null_is_live=False)
    element = F.struct(
        F.col("Id").alias("ptInsId"),
        F.col("insid").alias("insId"),
        F.col("SeqNo").alias("seqNo"),
        F.when(F.coalesce(F.col("insOrder"), F.lit(0)) != 0, F.col("insOrder").cast("string"))
         .otherwise(F.lit("")).alias("insOrder"),
        or_empty("startDate").alias("stDate"),
        or_empty("endDate").alias("endDate"),
        _active_flag(F.col("endDate"), as_of).alias("active"),
        whole_number("subscriberNo").alias("subscriberNumber"))
    arrays = nest_array(rows.withColumnRenamed("pid", "patientId"), ["patientId"], element,
                        [F.col("SeqNo"), F.col("Id")], "insurances")
    return patients.select(F.col("pid").alias("patientId")).join(arrays, "patientId", "left")


def _primary_candidates(insurancedetail: DataFrame) -> DataFrame:
    return live(insurancedetail, "DeleteFlag", null_is_live=False).filter(F.col("SeqNo") == 1)


def primary_insurance(insurancedetail: DataFrame) -> DataFrame:
    """The policy with sequence number 1 per patient; the lowest id wins when
    several claim it, and ``candidates`` says how many did."""
    grouped = _primary_candidates(insurancedetail).groupBy("pid").agg(
        F.min(F.struct("Id", "insid", "GrId")).alias("p"),
        F.count(F.lit(1)).alias("candidates"))
    return grouped.select(
        F.col("pid").alias("patientId"), F.col("p.Id").alias("policyId"),
        F.col("p.insid").alias("insuranceId"), F.col("p.GrId").alias("guarantorId"), "candidates")


def primary_policy_conflicts(insurancedetail: DataFrame) -> DataFrame:
    """Patients with more than one live policy claiming sequence number 1."""
    grouped = _primary_candidates(insurancedetail).groupBy("pid").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sort_array(F.collect_list("Id")).alias("policyIds"))
    return grouped.filter(F.col("policies") > 1).select(
        F.col("pid").alias("patientId"), "policies", "policyIds")
