"""Problem-list jobs: problem lists, medical history and the busiest charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespan.functions.names import comma_name
from carespan.functions.text import has_text, or_empty
from carespan.operators.filters import live
from carespan.operators.joins import lookup_spread, small
from carespan.operators.ranking import display_order


def _with_item(problems: DataFrame, itemdict: DataFrame) -> DataFrame:
    """Attach the dictionary name of the problem's diagnosis item; only a
    positive ``asmtId`` on a live dictionary row counts."""
    items = live(itemdict, "deleteFlag").select(F.col("itemID").alias("_item"), "itemName")
    keyed = problems.withColumn("_item", F.when(F.col("asmtId") > 0, F.col("asmtId")))
    return keyed.join(small(items), "_item", "left").drop("_item")


def problem_lists(problemlist: DataFrame, itemdict: DataFrame, users: DataFrame) -> DataFrame:
    """Every live problem-list entry per patient, inactive ones included,
    with dictionary name and author, in display order.  Repeated rows stay
    repeated; ties on display index and serial number are ordered by the
    remaining values so the result is deterministic."""
    live_rows = live(problemlist, "deleteFlag")
    rows = display_order(live_rows, "patientId", "displayIndex",
                         ["SlNo", "asmtId", "encounterId", "condition", "notes"])
    rows = _with_item(rows, itemdict)
    authors = users.select(F.col("uid").alias("userid"),
                           comma_name("ulname", "ufname").alias("username"))
    rows = lookup_spread(rows, authors, "userid")
    text = ["notes", "ProblemType", "condition", "AddedDate", "onsetdate", "logdate", "WUStatus",
            "specify", "Risk", "resolvedon"]
    named = {"ProblemType": "problemtype", "WUStatus": "wustatus", "Risk": "risk"}
    return rows.select(
        "patientId", "ordinal",
        F.col("asmtId").cast("string").alias("itemid"),
        F.col("encounterId").cast("string").alias("encounterid"),
        F.col("userid").cast("string").alias("userid"),
        or_empty("itemName").alias("itemname"),
        F.coalesce("username", F.lit(", ")).alias("username"),
        *[or_empty(c).alias(named.get(c, c)) for c in text],
        F.coalesce(F.col("inactiveFlag").cast("string"), F.lit("0")).alias("inactiveFlag"),
        F.coalesce(F.col("newlyadded").cast("string"), F.lit("0")).alias("convFlag"),
    )


def medical_history(problemlist: DataFrame, itemdict: DataFrame) -> DataFrame:
    """Each live problem-list entry reduced to its dictionary name or free
    text, with a flag telling whether it is coded, in display order; entries
    with the same display index and serial number are in text order."""
    live_rows = live(problemlist, "deleteFlag")
    name = F.trim("itemName")
    entries = _with_item(live_rows, itemdict).select(
        "patientId", "displayIndex", "SlNo",
        F.when(name != F.lit(""), name).otherwise(F.trim(or_empty("condition"))).alias("problems"),
        F.coalesce(F.col("asmtId") > 0, F.lit(False)).alias("isStructured"))
    ordered = display_order(entries, "patientId", "displayIndex", ["SlNo", "problems", "isStructured"])
    return ordered.select("patientId", "ordinal", "problems", "isStructured")


def top_history_patients(problemlist: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` patients with the most live, non-blank problem-list entries
    (ties by patient id).  Counting combines on the map side and the top-k
    runs as a bounded sort that keeps ``n`` rows per task; only those ``n``
    rows reach the final single-partition ranking."""
    counted = (live(problemlist, "deleteFlag").filter(has_text("condition"))
               .groupBy("patientId").agg(F.count(F.lit(1)).alias("historyCount")))
    top = counted.orderBy(F.desc("historyCount"), F.asc("patientId")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("historyCount"), F.asc("patientId"))).alias("rank"),
        "patientId", "historyCount")
