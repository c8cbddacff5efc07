"""Entry points: one function per job, taking ``(spark, location)``.

``location`` is the folder that holds the source tables as
``<location>/<table>.parquet``.  Each function returns the job's result as a
lazy DataFrame; writing it is left to the caller (see ``carespan.sources.sinks``
and the command line in ``carespan.__main__``).

Jobs about patients take a ``cohort``, a table of ``patientId``: their result is
that of the full run for these patients.  Slot jobs take the first and last day
of their range, and jobs that tell ages or active policies the day ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carespan.plans import (
    field_rules,
    directories,
    encounters,
    insurance,
    persons,
    problems,
    quality,
    scheduling,
    social,
)
from carespan.plans import patient_documents as patient_docs
from carespan.plans import rules
from carespan.plans.persons import DEFAULT_AS_OF
from carespan.plans.scheduling import DEFAULT_END, DEFAULT_START
from carespan.sources import ingest
from carespan.streaming import bookings as stream_bookings
from carespan.streaming import social as stream_social
from carespan.sources.tables import Tables


def social_attribute_pivot(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return social.social_attribute_pivot(Tables(spark, location, cohort=cohort).social)


def social_history(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return social.social_history(t.social, t.enc, t.itemdict)


def social_history_export(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return social.social_history_documents(social_history(spark, location, cohort=cohort))


def copied_social_answers(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return social.copied_social_answers(t.social, t.enc)


def _schedule(spark: SparkSession, t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    return scheduling.expand_schedule(spark, t.workinghourssets, t.workhours, t.visittyperules, start, end)


def _availability(spark: SparkSession, t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    return scheduling.slot_availability(
        _schedule(spark, t, start, end), scheduling.booking_groups(t.enc, start, end), t.doctors, t.edi_facilities)


def schedule_expansion(spark: SparkSession, location: str,
                       start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    return _schedule(spark, Tables(spark, location), start, end)


def booking_counts(spark: SparkSession, location: str,
                   start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    return scheduling.booking_counts(Tables(spark, location).enc, start, end)


def slot_availability(spark: SparkSession, location: str,
                      start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    return _availability(spark, Tables(spark, location), start, end)


def slot_booking_details(spark: SparkSession, location: str,
                         start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    t = Tables(spark, location)
    groups = scheduling.booking_groups(t.enc, start, end)
    return scheduling.slot_booking_details(_schedule(spark, t, start, end), groups, t.enc, t.users, start, end)


def slot_search_page(spark: SparkSession, location: str,
                     start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    return scheduling.slot_search_page(_availability(spark, Tables(spark, location), start, end))


def provider_utilization(spark: SparkSession, location: str,
                         start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    return scheduling.provider_utilization(_availability(spark, Tables(spark, location), start, end))


def unmatched_bookings(spark: SparkSession, location: str,
                       start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    t = Tables(spark, location)
    return scheduling.unmatched_bookings(scheduling.booking_groups(t.enc, start, end), _schedule(spark, t, start, end))


def slot_rule_collisions(spark: SparkSession, location: str,
                         start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    return scheduling.slot_rule_collisions(_schedule(spark, Tables(spark, location), start, end))


def facility_day_load(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return scheduling.facility_day_load(t.enc, t.edi_facilities)


def latest_encounter_per_patient(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return encounters.latest_encounter_per_patient(t.patients, t.enc)


def appointment_details(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return encounters.appointment_details(t.enc, t.patients, t.users, t.edi_facilities)


def encounter_participants(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return encounters.encounter_participants(t.enc, t.users, t.doctors)


def problem_lists(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return problems.problem_lists(t.problemlist, t.itemdict, t.users)


def medical_history(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return problems.medical_history(t.problemlist, t.itemdict)


def top_history_patients(spark: SparkSession, location: str) -> DataFrame:
    return problems.top_history_patients(Tables(spark, location).problemlist)


def person_name_styles(spark: SparkSession, location: str) -> DataFrame:
    return persons.person_name_styles(Tables(spark, location).users)


def dob_normalization(spark: SparkSession, location: str) -> DataFrame:
    return persons.dob_normalization(Tables(spark, location).users)


def patient_ages(spark: SparkSession, location: str,
                 cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return persons.patient_ages(t.patients, t.users, as_of)


def ethnicity_labels(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return persons.ethnicity_labels(Tables(spark, location, cohort=cohort).patients)


def patient_guarantor_objects(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return persons.responsible_party(t.patients, t.users)


def coverage_policies(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return insurance.coverage_policies(Tables(spark, location, cohort=cohort).insurancedetail)


def policy_status(spark: SparkSession, location: str,
                  cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return insurance.policy_status(Tables(spark, location, cohort=cohort).insurancedetail, as_of)


def patient_policy_arrays(spark: SparkSession, location: str,
                          cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    return insurance.patient_policy_arrays(t.patients, t.insurancedetail, as_of)


def primary_insurance(spark: SparkSession, location: str, cohort: DataFrame | None = None) -> DataFrame:
    return insurance.primary_insurance(Tables(spark, location, cohort=cohort).insurancedetail)


def primary_policy_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return insurance.primary_policy_conflicts(Tables(spark, location).insurancedetail)


def practitioner_directory(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return directories.practitioner_directory(t.doctors, t.users)


def location_directory(spark: SparkSession, location: str) -> DataFrame:
    return directories.location_directory(Tables(spark, location).edi_facilities)


def panel_members(spark: SparkSession, location: str) -> DataFrame:
    return directories.panel_members(Tables(spark, location).itemdict)


def repeated_row_audit(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return quality.repeated_row_audit(t.social, t.problemlist)


def code_usage_profile(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return quality.code_usage_profile(t.enc, t.social, t.insurancedetail, t.patients)


def orphan_audit(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return quality.orphan_audit(spark, t.social, t.enc, t.problemlist, t.insurancedetail, t.patients)


def contract_violations(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return quality.contract_violations(t.users, t.enc, t.edi_facilities, t.workhours)


def source_ingest(spark: SparkSession, location: str) -> DataFrame:
    return ingest.source_ingest(spark, location)


def social_history_stream(spark: SparkSession, location: str) -> DataFrame:
    return stream_social.social_history_stream(spark, location)


def booking_counts_stream(spark: SparkSession, location: str) -> DataFrame:
    return stream_bookings.booking_counts_stream(spark, location)


def patient_documents(spark: SparkSession, location: str,
                      cohort: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location, cohort=cohort)
    documents = patient_docs.patient_documents(t.patients, t.users, t.insurancedetail, t.doctors, as_of)
    return documents.select("patientId", "document")


def rule_comparison(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return rules.rule_summary(t.patients, t.users, t.doctors)


def join_fanout_audit(spark: SparkSession, location: str) -> DataFrame:
    return quality.join_fanout_audit(Tables(spark, location))


def no_show_rates(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.no_show_rates(Tables(spark, location).enc)


def undocumented_codes(spark: SparkSession, location: str) -> DataFrame:
    """Codes in use that the field catalog doesn't document."""
    return field_rules.undocumented_codes(Tables(spark, location))


def field_rule_report(spark: SparkSession, location: str) -> DataFrame:
    """How many rows break the documented codes, formats and references of each column."""
    return field_rules.rule_report(Tables(spark, location))
