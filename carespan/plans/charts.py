"""The whole clinical chart of a patient as one nested document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.operators.joins import lookup_spread

# The lists of a chart, in document order, and the fields shown of each.
CHART_LISTS = {
    "allergies": ["AllergyType", "allergyDesc", "criticality", "drug", "onsetdate", "status"],
    "immunizations": ["Name", "givenDate", "DoseNumber"],
    "medicalHistory": ["problems", "isStructured"],
    "socialHistory": ["socialName", "socialValue"],
    "familyHistories": ["itemValue"],
    "surgicals": ["surgicalReason", "surgicalDate"],
    "hospitalizations": ["reason", "hospDate"],
    "gynHistory": ["date", "symptom", "notes", "hxFlag", "denyFlag"],
    "obHistory": ["date", "symptom", "notes"],
}


def patient_charts(patients: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """One row per patient with an array per list, in order of ``ordinal``.

    ``lists`` holds a table with ``patientId`` and ``ordinal`` for every name
    in ``CHART_LISTS``.  A patient without entries in a list has NULL there.
    All lists travel in one shuffle.  Entries of unknown patients, who can own
    a large share of them, are dropped before anything is collected.
    """
    entries = [lists[name].select("patientId", F.struct("ordinal", F.struct(*fields).alias("entry")).alias(name))
               for name, fields in CHART_LISTS.items()]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), entries)
    ids = patients.select(F.col("pid").alias("patientId"))
    known = lookup_spread(merged, ids.distinct().withColumn("_known", F.lit(True)), "patientId").where("_known")
    # collect_list skips the NULLs that rows of other lists hold.
    arrays = known.groupBy("patientId").agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in CHART_LISTS])
    charts = ids.join(arrays, "patientId", "left")
    return charts.select("patientId", *[
        F.when(F.size(name) > 0, F.col(f"{name}.entry")).alias(name) for name in CHART_LISTS])
