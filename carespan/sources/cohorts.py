"""Restricting source tables to a cohort of patients where they are read.

Every row that belongs to one patient, directly or through an encounter, is
selected before any join or aggregate, so a job over a small cohort shuffles
only the cohort's rows.  Tables of other things (people, providers, code lists)
stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The column that names the patient.
PATIENT_KEYS = {
    "patients": "pid", "enc": "patientID", "insurancedetail": "pid", "problemlist": "patientId",
    "allergies": "patientID", "immunizations": "patientId", "document": "PatientId", "referral": "patientID",
}

# The column that names the encounter.
ENCOUNTER_KEYS = {
    "social": "encounterID", "hospitalization": "encounterID", "surgicalhistory": "encounterID",
    "gynhistory": "encounterId", "obhistory": "encounterId", "familydata": "encounterID", "family": "encounterID",
    "transcriptions": "encounterid", "telenc": "encounterId", "encstatushistory": "encId",
    "enc_utctimes": "encounterID", "enc_ins_claimdata": "encId", "diagnosis": "EncounterId",
    "edi_dfr_cptdiagnosismap": "encounterId", "labdata": "EncounterId", "oldrxmain": "encounterId",
    "rxhub_scriptlog": "EncounterId",
}


def in_cohort(rows: DataFrame, name: str, cohort: DataFrame, enc: DataFrame) -> DataFrame:
    """Rows of the table ``name`` that belong to the patients in ``cohort``, a
    table with ``patientId``; ``enc`` says whose an encounter is."""
    def owned(df: DataFrame, key: str, ids: DataFrame, id_column: str) -> DataFrame:
        wanted = ids.select(F.col(id_column).alias("_owner"))
        return df.join(wanted, df[key] == wanted["_owner"], "left_semi")

    if name in PATIENT_KEYS:
        return owned(rows, PATIENT_KEYS[name], cohort, "patientId")
    if name in ENCOUNTER_KEYS:
        return owned(rows, ENCOUNTER_KEYS[name], owned(enc, "patientID", cohort, "patientId"), "encounterID")
    return rows
