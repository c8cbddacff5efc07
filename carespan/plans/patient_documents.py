"""Nested patient documents: one JSON resource per patient with
demographics, decoded codes, the array of live insurance policies,
preference objects, the responsible party and provider names.

Fields whose source tables are not part of the record set (insurer master,
fee schedules, text and voice message settings, attending doctor) are left
out; ``to_json`` omits NULL fields, so the documents carry only what the
sources hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.functions.codes import ethnicity_label
from carespan.functions.dates import parse_policy_date, parse_us_date, us_date_text
from carespan.functions.flags import one_or_blank
from carespan.functions.names import provider_name
from carespan.functions.numbers import copay_amount, whole_number
from carespan.functions.text import or_empty
from carespan.operators.filters import live
from carespan.operators.joins import dedupe_by_key, lookup_spread
from carespan.operators.nesting import nest_array
from carespan.plans.insurance import DEFAULT_AS_OF
from carespan.plans.persons import responsible_party


def policy_arrays(insurancedetail: DataFrame, users: DataFrame,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per patient id, the live policies as an array ordered by sequence
    number (NULL first) then id, each with its guarantor's name."""
    rows = live(insurancedetail, "DeleteFlag", null_is_live=False)
    guarantors = users.select(F.col("uid").alias("GrId"),
                              F.concat(F.col("ulname"), F.lit(", "), F.col("ufname")).alias("_grName"))
    rows = lookup_spread(rows, guarantors, "GrId")
    end = parse_policy_date("endDate")
    element = F.struct(
        F.when(end < F.lit(as_of), F.lit("I")).otherwise(F.lit("A")).alias("active"),
        or_empty("copayType").alias("copayType"),
        copay_amount("copays").alias("copays"),
        or_empty(F.rtrim("EncEligibilityStatus")).alias("eligibilityStatus"),
        one_or_blank("MultipleCoPay").alias("enableMultipleCoPay"),
        or_empty("endDate").alias("endDate"),
        whole_number("groupNo").alias("groupNumber"),
        F.col("GrId").alias("guarantorId"),
        or_empty("_grName").alias("guarantorName"),
        F.col("GrRel").alias("guarantorRelation"),
        F.col("insid").alias("id"),
        F.when(F.coalesce(F.col("insOrder"), F.lit(0)) != 0, F.col("insOrder").cast("string"))
         .otherwise(F.lit("")).alias("insOrder"),
        F.col("InsType").alias("insType"),
        F.col("IsGrPt").alias("isGuarantorPatient"),
        F.col("Id").alias("ptInsId"),
        F.col("SeqNo").alias("seqNo"),
        or_empty("startDate").alias("stDate"),
        whole_number("subscriberNo").alias("subscriberNumber"))
    return nest_array(rows, ["pid"], element, [F.col("SeqNo"), F.col("Id")], "insurances")


def provider_names(doctors: DataFrame, users: DataFrame) -> DataFrame:
    """Display name per provider id: the doctor's print name, else a name
    built from the person row whose ``updid`` is that id (the lowest uid
    when several are), else ''."""
    people = dedupe_by_key(
        users.filter(F.col("updid").isNotNull()).select(
            F.col("updid").alias("providerId"), "uid", "ulname", "ufname", "uminitial", "suffix",
            "degreeCredentials"),
        "providerId", [F.col("uid")])
    built = people.select(
        "providerId",
        provider_name("ulname", "ufname", "uminitial", "suffix", "degreeCredentials").alias("_built"))
    printed = doctors.select(F.col("doctorID").alias("providerId"), F.col("PrintName").alias("_print"))
    both = printed.join(built, "providerId", "full")
    return both.select("providerId",
                       F.coalesce("_print", "_built", F.lit("")).alias("providerName"))


def patient_documents(patients: DataFrame, users: DataFrame, insurancedetail: DataFrame,
                      doctors: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One nested document per patient, as a struct column ``resource`` and
    its JSON text ``document``."""
    person = users.select(
        F.col("uid").alias("pid"), "upaddress", "dob", "uemail", "ufname", "ulname", "sex", "upPhone",
        "umobileno", "uname", "upcity", "upstate", "webenabled", "zipcode", "primaryservicelocation",
        F.lit(True).alias("_person"))
    names = provider_names(doctors, users)
    rows = (patients
            .join(person, "pid", "left")
            .join(policy_arrays(insurancedetail, users, as_of), "pid", "left")
            .join(responsible_party(patients, users).withColumnRenamed("patientId", "pid"), "pid", "left"))
    rows = lookup_spread(rows, names.select(F.col("providerId").alias("refPrId"),
                                            F.col("providerName").alias("_referring")), "refPrId")
    rows = lookup_spread(rows, names.select(F.col("providerId").alias("rendPrId"),
                                            F.col("providerName").alias("_rendering")), "rendPrId")
    birth = us_date_text(parse_us_date("dob"))
    user_prefs = F.when(F.col("_person"), F.struct(
        birth.alias("dob"), F.col("pid").cast("string").alias("id"), or_empty("sex").alias("sex"),
        or_empty("uemail").alias("uemail"), or_empty("ufname").alias("ufname"),
        or_empty("ulname").alias("ulname"), or_empty("umobileno").alias("umobileno"),
        or_empty("uname").alias("uname"), or_empty("upaddress").alias("upaddress"),
        or_empty("upcity").alias("upcity"), or_empty("upPhone").alias("upphone"),
        or_empty("upstate").alias("upstate"), F.col("webenabled").cast("string").alias("webenabled"),
        or_empty("zipcode").alias("zipcode")))
    preferences = F.struct(
        F.array().cast("array<string>").alias("contacttypeoptions"),
        F.struct(or_empty("employerPhone").alias("employerphone"),
                 F.col("pid").cast("string").alias("id"), F.col("language")).alias("patient"),
        user_prefs.alias("user"))
    service = (F.when((F.coalesce(F.col("pmcId"), F.lit(0)) == 0)
                      & (F.coalesce(F.col("primaryservicelocation"), F.lit(0)) != 0),
                      F.col("primaryservicelocation"))
                .otherwise(F.coalesce(F.col("pmcId"), F.lit(0))))
    resource = F.struct(
        F.col("pid").alias("accountNo"),
        F.col("upaddress").alias("address1"),
        birth.alias("birthDate"),
        F.date_format("regdate", "yyyy-MM-dd HH:mm:ss").alias("createdDate"),
        F.col("deceased").cast("string").alias("deceased"),
        or_empty("uemail").alias("email"),
        ethnicity_label("ethnicity").alias("ethnicity"),
        or_empty("ufname").alias("firstName"),
        or_empty("sex").alias("gender"),
        or_empty("upPhone").alias("homePhone"),
        F.col("insurances"),
        F.col("language"),
        or_empty("ulname").alias("lastName"),
        F.coalesce(F.col("bTranslator"), F.lit(0)).alias("needsTranslator"),
        F.col("pid").alias("patientId"),
        preferences.alias("preferences"),
        service.alias("primaryServiceLocation"),
        F.col("race"),
        F.coalesce("_referring", F.lit("")).alias("referringProvider"),
        F.col("GrRel").alias("relationToGuarantor"),
        F.col("RelInfo").alias("releaseOfInfo"),
        F.coalesce("_rendering", F.lit("")).alias("renderingProvider"),
        F.col("responsibleParty"),
        F.col("RxConsent").alias("rxHistoryConsent"),
        F.col("SelfPay").cast("string").alias("selfPay"),
        F.coalesce(F.col("PtStatus").cast("string"), F.lit("0")).alias("status"))
    return rows.select(F.col("pid").alias("patientId"), resource.alias("resource")).select(
        "patientId", "resource", F.to_json("resource").alias("document"))
