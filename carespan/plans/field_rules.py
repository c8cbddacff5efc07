"""What columns may hold, as a table of rules, and the values that break them.

A rule names a table, a column, its kind and what it expects:

* ``code``: one of the column's documented codes; a column has one rule for each
* ``pattern``: a regular expression that the whole text matches
* ``type``: a type that the text can be read as
* ``reference``: ``table.column`` where the value is found

To check something new, add a rule.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.operators.joins import small
from carespan.sources.tables import Tables

# Documented codes by table and column, separated by blanks.
DOCUMENTED_CODES = [
    ("insurancedetail", "AssignBenefits", "Y N"), ("insurancedetail", "EncEligibilityStatus", "V U I"),
    ("insurancedetail", "copayType", "$ %"), ("insurancedetail", "PaymentSource", "CI"),
    ("insurancedetail", "PtSigSource", "B"), ("insurancedetail", "GrRel", "1"), ("insurancedetail", "IsGrPt", "0 1"),
    ("patients", "deceased", "0 1"), ("patients", "SelfPay", "0 1"), ("patients", "PtStatus", "0 1"),
    ("patients", "bTranslator", "0 1"), ("patients", "IsGrPt", "0 1"), ("patients", "RelInfo", "Y N"),
    ("patients", "RxConsent", "U Y N"), ("patients", "GrRel", "1"),
    ("doctors", "inactive", "0 1"), ("doctors", "providerStatus", "0 1"),
    ("enc", "STATUS", "PEN ARR CAN VER"), ("enc", "VisitType", "NP FU"), ("enc", "encType", "1 11"),
    ("enc", "POS", "11 21 22"), ("edi_facilities", "POS", "11 21 22"),
]
CODE_RULES = [(table, column, "code", code) for table, column, codes in DOCUMENTED_CODES for code in codes.split()]

FORMAT_RULES = [
    ("users", "dob", "pattern", r"\d{2}/\d{2}/\d{4}"),
    ("users", "zipcode", "pattern", r"\d{5}(-\d{4})?"),
    ("doctors", "NPI", "pattern", r"\d{10}"),
    ("insurancedetail", "startDate", "type", "date"),
    ("insurancedetail", "endDate", "type", "date"),
    ("insurancedetail", "copays", "type", "decimal(10,2)"),
    ("enc", "facilityId", "reference", "edi_facilities.Id"),
    ("enc", "doctorID", "reference", "doctors.doctorID"),
    ("workhours", "facilityId", "reference", "edi_facilities.Id"),
    ("visittyperules", "SetId", "reference", "workhours.Id"),
]

Rule = tuple[str, str, str, str]


def stored_text(column: str) -> Column:
    """The value as text without trailing blanks, or NULL if nothing is left."""
    text = F.rtrim(F.col(column).cast("string"))
    return F.when(text != "", text)


def _breaks(column: str, kind: str, expected: list[str]) -> Column:
    text = stored_text(column)
    if kind == "code":
        return ~text.isin(expected)
    if kind == "pattern":
        return ~text.rlike(f"^(?:{expected[0]})$")
    if kind == "type":
        return text.isNotNull() & F.trim(text).try_cast(expected[0]).isNull()
    raise ValueError(f"unknown kind of rule: {kind}")


def _breaking_values(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """``columnName, rule, value, rows`` of a table, found in one scan."""
    found = []
    for (column, kind), group in groupby(sorted(rules, key=lambda r: r[1:3]), key=lambda r: r[1:3]):
        value = F.struct(F.lit(column).alias("columnName"), F.lit(kind).alias("rule"), stored_text(column).alias("value"))
        found.append(F.when(_breaks(column, kind, [r[3] for r in group]), value))
    rows = df.select(F.explode(F.array_compact(F.array(*found))).alias("found")).select("found.*")
    return rows.groupBy("columnName", "rule", "value").agg(F.count(F.lit(1)).alias("rows"))


def breaking_values(tables: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Values that break a rule, with the number of rows that hold them.

    Returns ``tableName, columnName, rule, value, rows``.  NULL and blank values
    break no rule, and neither does a reference of 0, which stands for none.
    Each table is read once for all its rules, and once more for each reference.
    """
    parts = []
    for table, group in groupby(sorted(rules), key=lambda r: r[0]):
        group, df = list(group), getattr(tables, table)
        plain = [r for r in group if r[2] != "reference"]
        if plain:
            parts.append(_breaking_values(df, plain).select(F.lit(table).alias("tableName"), "*"))
        for _, column, _, target in (r for r in group if r[2] == "reference"):
            other, key = target.split(".")
            counts = df.where(F.col(column) != 0).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
            known = getattr(tables, other).select(F.col(key).alias("key")).distinct()
            parts.append(counts.join(small(known), "key", "left_anti").select(
                F.lit(table).alias("tableName"), F.lit(column).alias("columnName"), F.lit("reference").alias("rule"),
                F.col("key").cast("string").alias("value"), "rows"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every


def undocumented_codes(tables: Tables, rules: Iterable[Rule] = tuple(CODE_RULES)) -> DataFrame:
    """Codes in use that are not documented for their column."""
    return breaking_values(tables, rules).select("tableName", "columnName", F.col("value").alias("code"), "rows")


def rule_report(tables: Tables, rules: Iterable[Rule] = tuple(CODE_RULES + FORMAT_RULES)) -> DataFrame:
    """Rows and different values that break the rules of each column, zeros included."""
    rules = list(rules)
    found = breaking_values(tables, rules).groupBy("tableName", "columnName", "rule").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("differentValues"), F.max_by("value", "rows").alias("mostFrequent"))
    session = tables.enc.sparkSession
    expected = session.createDataFrame(rules, "tableName string, columnName string, rule string, expected string")
    expected = expected.groupBy("tableName", "columnName", "rule").agg(
        F.array_sort(F.collect_list("expected")).alias("expected"))
    return expected.join(found, ["tableName", "columnName", "rule"], "left").fillna(0, ["rows", "differentValues"])
