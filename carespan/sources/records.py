"""Rows of one kind out of the shared record tables.

A record table holds rows of many kinds, each in a struct column named after
its kind; a row fills the struct of its own kind only.  Reading one kind scans
just that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespan.sources.cohorts import in_cohort
from carespan.sources.schemas import OPTIONAL_SCHEMAS
from carespan.sources.tables import read_table, table_path

CODE_KINDS = """insurance pharmacy visitcodes obhistoryids allergytypes allergycriticality documentfolders
    referralstatus edi_speciality bodysites definition mcmp_dxcode config""".split()
CHART_KINDS = """telenc encstatushistory enc_utctimes enc_ins_claimdata hospitalization surgicalhistory
    gynhistory obhistory familydata family allergies immunizations document transcriptions referral diagnosis
    edi_dfr_cptdiagnosismap""".split()
ORDER_KINDS = """labdata labdatadetail labdatadetailrefrange assessment_lab_history labdataex oldrxmain
    assessment_rx_history oldrxdetail oldrxmain_addlinfo rxhub_scriptlog""".split()
RECORD_TABLES = {kind: table for table, kinds in (
    ("code_records", CODE_KINDS), ("chart_records", CHART_KINDS), ("order_records", ORDER_KINDS))
    for kind in kinds}


class Records:
    """Lazily scanned kinds of one location, each an attribute; with a
    ``cohort``, a table of ``patientId``, only rows of these patients."""

    def __init__(self, spark: SparkSession, location: str, cohort: DataFrame | None = None):
        self._spark = spark
        self._location = location
        self._cohort = cohort

    def __getattr__(self, kind: str) -> DataFrame:
        if kind not in RECORD_TABLES:
            raise AttributeError(kind)
        return self.numbered(kind).drop("recordId")

    def numbered(self, kind: str) -> DataFrame:
        """Rows of one kind with the ``recordId`` of each."""
        table = self._spark.read.parquet(table_path(self._location, RECORD_TABLES[kind]))
        rows = table.where(F.col(kind).isNotNull()).select("recordId", f"{kind}.*")
        if self._cohort is not None:
            rows = in_cohort(rows, kind, self._cohort, read_table(self._spark, self._location, "enc"))
        # Declared columns that this source does not keep are NULL.
        present = {c.lower() for c in rows.columns}
        missing = [f for f in OPTIONAL_SCHEMAS.get(kind, []) if f.name.lower() not in present]
        return rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
