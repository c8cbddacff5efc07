"""Entry points of the jobs that read the record tables (see ``sources.records``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespan import jobs
from carespan.plans import (
    allergy_screening,
    charts,
    clinical_lists,
    diagnoses,
    histories,
    labs,
    medications,
    payloads,
    summaries,
    timeline,
    waiting,
)
from carespan.plans.persons import DEFAULT_AS_OF
from carespan.sources.records import Records
from carespan.sources.tables import Tables, table_path


def hospital_history(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return histories.hospital_history(Records(spark, location, cohort).hospitalization,
                                     Tables(spark, location, cohort=cohort).enc)


def surgical_history(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return histories.surgical_history(Records(spark, location, cohort).surgicalhistory,
                                     Tables(spark, location, cohort=cohort).enc)


def gyn_history(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return histories.gyn_history(Records(spark, location, cohort).gynhistory, t.enc, t.itemdict)


def ob_history(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return histories.ob_history(r.obhistory, r.obhistoryids, t.enc, t.itemdict)


def family_history(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return histories.family_history(r.familydata, r.family, t.enc, t.itemdict)


def encounter_summaries(spark: SparkSession, location: str,
                        cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return summaries.encounter_summaries(t.enc, t.patients, t.users, t.edi_facilities, t.insurancedetail,
                                         tickets=r.telenc, pharmacies=r.pharmacy, insurers=r.insurance,
                                         as_of=as_of, doctors=t.doctors)


def encounter_documents(spark: SparkSession, location: str,
                        cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return summaries.encounter_documents(encounter_summaries(spark, location, cohort, as_of))


def patient_charts(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return charts.patient_charts(Tables(spark, location, cohort=cohort).patients, {
        "allergies": allergy_lists(spark, location, cohort=cohort),
        "immunizations": immunization_lists(spark, location, cohort=cohort),
        "medicalHistory": jobs.medical_history(spark, location, cohort=cohort),
        "socialHistory": jobs.social_history(spark, location, cohort=cohort),
        "familyHistories": family_history(spark, location, cohort=cohort),
        "surgicals": surgical_history(spark, location, cohort=cohort),
        "hospitalizations": hospital_history(spark, location, cohort=cohort),
        "gynHistory": gyn_history(spark, location, cohort=cohort),
        "obHistory": ob_history(spark, location, cohort=cohort)})


def office_visit_board(spark: SparkSession, location: str,
                       cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return summaries.office_visit_board(t.enc, t.patients, t.users, t.doctors, t.edi_facilities,
                                        utc_times=r.enc_utctimes, status_log=r.encstatushistory,
                                        visit_codes=r.visitcodes, claim_insurers=r.enc_ins_claimdata,
                                        insurers=r.insurance, as_of=as_of)


def _lab_orders(t: Tables, r: Records, as_of: dt.date) -> DataFrame:
    return labs.lab_orders(r.labdata, t.enc, t.patients, t.users, t.itemdict, t.edi_facilities,
                           r.assessment_lab_history, r.labdataex, r.bodysites, r.config, as_of)


def lab_flowsheets(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    """Results of every lab test of a patient over time."""
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return labs.lab_flowsheets(r.labdata, r.labdatadetail, t.enc, t.itemdict)


def lab_orders(spark: SparkSession, location: str,
               cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return labs.lab_order_rows(_lab_orders(t, r, as_of))


def lab_reports(spark: SparkSession, location: str,
                cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return labs.lab_reports(_lab_orders(t, r, as_of), r.labdata, t.enc, t.itemdict, r.labdatadetail,
                            r.labdatadetailrefrange)


def medication_records(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return medications.medication_records(
        r.oldrxmain, t.enc, t.users, t.itemdict, r.assessment_rx_history, r.oldrxdetail, r.definition,
        r.diagnosis, r.edi_dfr_cptdiagnosismap, r.mcmp_dxcode, r.rxhub_scriptlog, r.oldrxmain_addlinfo,
        pharmacies=r.pharmacy, all_rx=Records(spark, location).oldrxmain if cohort is not None else None)


def prescription_dosing(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    r = Records(spark, location, cohort)
    return medications.prescription_dosing(r.oldrxmain, Tables(spark, location).itemdict, r.assessment_rx_history,
                                           r.oldrxdetail, r.definition)


def allergy_lists(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    r = Records(spark, location, cohort)
    return clinical_lists.allergy_lists(r.allergies, r.allergytypes, r.allergycriticality)


def immunization_lists(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return clinical_lists.immunization_lists(Records(spark, location, cohort).immunizations,
                                             Tables(spark, location).itemdict)


def pharmacy_directory(spark: SparkSession, location: str) -> DataFrame:
    return clinical_lists.pharmacy_directory(Records(spark, location).pharmacy)


def transcriptions(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return clinical_lists.transcriptions(Records(spark, location, cohort).transcriptions, t.enc, t.users)


def document_index(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    r = Records(spark, location, cohort)
    return clinical_lists.document_index(r.document, r.documentfolders, Tables(spark, location).users)


def referrals(spark: SparkSession, location: str,
              cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return clinical_lists.referrals(r.referral, t.users, t.edi_facilities, r.referralstatus, r.edi_speciality,
                                    r.insurance, as_of)


def patient_timeline(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    return timeline.patient_timeline(t.enc, t.itemdict, r.labdata, r.oldrxmain, r.immunizations, r.document, r.referral)


def prescription_allergy_screening(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t, r = Tables(spark, location, cohort=cohort), Records(spark, location, cohort)
    screened = allergy_screening.prescription_allergy_screening(r.oldrxmain, t.enc, r.numbered("allergies"))
    # Prescriptions of other patients find no encounter.
    return screened if cohort is None else screened.where("patientId is not null")


def visit_wait_times(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return waiting.visit_wait_times(t.enc, Records(spark, location).enc_utctimes)


def encounter_diagnosis_codes(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    r = Records(spark, location, cohort)
    return diagnoses.encounter_diagnosis_codes(r.diagnosis, Tables(spark, location).itemdict, r.mcmp_dxcode,
                                               r.edi_dfr_cptdiagnosismap)


def payload_load(spark: SparkSession, location: str) -> DataFrame:
    """Latest readable captured answer per resource and entity."""
    return payloads.latest_captures(spark.read.parquet(table_path(location, "payloads")))


def produced_documents(spark: SparkSession, location: str, captured: DataFrame) -> DataFrame:
    """Our own answers for the captured entities, one document each."""
    patients = captured.where("resource = 'allergies'").select(F.expr("try_cast(entityId as bigint)").alias("patientId"))
    pharmacies = pharmacy_directory(spark, location)
    allergies = allergy_lists(spark, location, cohort=patients.where("patientId is not null"))
    element = F.struct(*[c for c in allergies.columns if c not in ("patientId", "ordinal")])
    lists = allergies.groupBy("patientId").agg(F.array_sort(F.collect_list(F.struct("ordinal", element.alias("e")))).alias("l"))
    return pharmacies.select(
        F.lit("pharmacy").alias("resource"), F.col("Id").cast("string").alias("entityId"),
        F.to_json(F.struct(*pharmacies.columns)).alias("document")).unionAll(lists.select(
            F.lit("allergies"), F.col("patientId").cast("string"), F.to_json(F.transform("l", lambda x: x["e"]))))


def payload_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Our answers against the captured ones, for captured entities."""
    captured = payload_load(spark, location).where("document is not null")
    produced = produced_documents(spark, location, captured).join(captured, ["resource", "entityId"], "left_semi")
    return payloads.reconcile_payloads(produced, captured)


def field_coverage_report(spark: SparkSession, location: str) -> DataFrame:
    return payloads.field_coverage(payload_reconciliation(spark, location))


def payload_catalog_profile(spark: SparkSession, location: str) -> DataFrame:
    return payloads.profile_payloads(payload_load(spark, location))


def candidate_column_scoring(spark: SparkSession, location: str) -> DataFrame:
    """Which pharmacy column each captured pharmacy field comes from."""
    captured = payload_load(spark, location).where("resource = 'pharmacy'")
    leaves = payloads.flatten_documents(captured).select(
        F.col("entityId").cast("bigint").alias("pmcid"), F.col("path").alias("field"),
        F.try_variant_get(F.parse_json("value"), "$", "string").alias("value"))
    source = Records(spark, location).pharmacy
    keyed = source.withColumn("id", F.col("pmcid"))
    return payloads.score_candidates(leaves, keyed, "pmcid", [c for c in keyed.columns if c != "pmcid"])
