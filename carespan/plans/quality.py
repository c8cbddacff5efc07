"""Data-quality audits of the source tables: repeated rows, code usage,
orphans and documented-format violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespan.functions.dates import is_strict_us_date
from carespan.operators.joins import small


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Exact repeated rows of one table (NULL equals NULL, text exact)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.lit(table).alias("tableName"),
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinctRows"),
        F.count_if(F.col("n") > 1).alias("repeatedGroups"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("surplusRows"))


def repeated_row_audit(social: DataFrame, problemlist: DataFrame) -> DataFrame:
    return repeated_rows(social, "social").unionByName(repeated_rows(problemlist, "problemlist"))


def _profile(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Row counts per stored value of several columns of one table, from a
    single scan: the columns are unpivoted into (columnName, code) pairs and
    counted with map-side combining."""
    pairs = [x for c in columns for x in (F.lit(f"{table}.{c}"), F.col(c).cast("string"))]
    long = df.select(F.stack(F.lit(len(columns)), *pairs).alias("columnName", "code"))
    return long.groupBy("columnName", "code").agg(F.count(F.lit(1)).alias("rows"))


def code_usage_profile(enc: DataFrame, social: DataFrame, insurancedetail: DataFrame,
                       patients: DataFrame) -> DataFrame:
    """Distinct code values in use, with row counts, for the main code columns."""
    return (_profile(enc, "enc", ["STATUS", "VisitType", "encType", "POS"])
            .unionByName(_profile(social, "social", ["propID"]))
            .unionByName(_profile(insurancedetail, "insurancedetail", ["InsType"]))
            .unionByName(_profile(patients, "patients", ["ethnicity"])))


def _orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
             relation: str, deleted_flag: str | None = None) -> DataFrame:
    """Child rows whose set key (non-NULL, not 0) finds no parent, and, with
    ``deleted_flag``, rows whose parent is soft-deleted.

    Child rows are first counted per key, so the join sees one row per
    distinct key however many children share it.
    """
    per_key = (child.filter(F.col(child_key).isNotNull() & (F.col(child_key) != 0))
               .groupBy(F.col(child_key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")))
    parent_cols = [F.col(parent_key).alias("_key"), F.lit(True).alias("_found")]
    if deleted_flag:
        parent_cols.append(F.col(deleted_flag).alias("_flag"))
    joined = per_key.join(parent.select(*parent_cols), "_key", "left")
    reason = F.when(F.col("_found").isNull(), F.lit("missing"))
    if deleted_flag:
        reason = reason.when(F.col("_flag").isNotNull() & (F.col("_flag") != 0), F.lit("deleted"))
    return (joined.select("_key", "_rows", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.sum("_rows").cast("long").alias("childRows"),
                                   F.count(F.lit(1)).alias("distinctKeys"))
            .withColumn("relation", F.lit(relation)))


ORPHAN_CHECKS = [
    ("social.encounterID->enc", "missing"),
    ("social.encounterID->enc", "deleted"),
    ("problemlist.patientId->patients", "missing"),
    ("insurancedetail.pid->patients", "missing"),
    ("enc.patientID->patients", "missing"),
]


def orphan_audit(spark: SparkSession, social: DataFrame, enc: DataFrame, problemlist: DataFrame,
                 insurancedetail: DataFrame, patients: DataFrame) -> DataFrame:
    """Child rows lost to a missing or deleted parent, one row per relation
    and reason, zero counts included."""
    found = (_orphans(social, "encounterID", enc, "encounterID", ORPHAN_CHECKS[0][0], "deleteFlag")
             .unionByName(_orphans(problemlist, "patientId", patients, "pid", ORPHAN_CHECKS[2][0]))
             .unionByName(_orphans(insurancedetail, "pid", patients, "pid", ORPHAN_CHECKS[3][0]))
             .unionByName(_orphans(enc, "patientID", patients, "pid", ORPHAN_CHECKS[4][0])))
    checks = spark.createDataFrame(ORPHAN_CHECKS, "relation string, reason string")
    return (checks.join(small(found), ["relation", "reason"], "left")
            .select("relation", "reason",
                    F.coalesce("childRows", F.lit(0)).cast("long").alias("childRows"),
                    F.coalesce("distinctKeys", F.lit(0)).cast("long").alias("distinctKeys")))


def contract_violations(users: DataFrame, enc: DataFrame, facilities: DataFrame,
                        workhours: DataFrame) -> DataFrame:
    """Rows that break documented formats, one row per check and row key."""
    def hits(df: DataFrame, cond: F.Column, check: str, table: str, key: str) -> DataFrame:
        return df.filter(cond).select(F.lit(check).alias("check"), F.lit(table).alias("tableName"),
                                      F.col(key).alias("rowKey"))

    dob = hits(users, F.col("dob").isNotNull() & ~is_strict_us_date("dob"), "dob_format", "users", "uid")
    unset = hits(enc, (F.coalesce(F.col("deleteFlag"), F.lit(0)) == 0)
                 & (F.coalesce(F.col("facilityId"), F.lit(0)) == 0),
                 "facility_unset", "enc", "encounterID")
    known = facilities.filter(F.col("DeleteFlag") == 0).select(F.col("Id").alias("facilityId"))
    unknown = hits(enc.filter(F.col("facilityId") > 0).join(small(known), "facilityId", "left_anti"),
                   F.lit(True), "facility_unknown", "enc", "encounterID")
    sched = hits(workhours, F.coalesce(F.col("facilityId"), F.lit(0)) == 0,
                 "schedule_facility_unset", "workhours", "Id")

    def not_bool(c: str) -> F.Column:
        return F.coalesce(~F.col(c).isin(0, 1), F.lit(False))

    flags = hits(enc, not_bool("deleteFlag") | not_bool("encLock") | not_bool("newPt"),
                 "flag_not_boolean", "enc", "encounterID")
    return dob.unionByName(unset).unionByName(unknown).unionByName(sched).unionByName(flags)


def audit_fanout(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                 relation: str) -> DataFrame:
    """Rows a lookup multiplies: child rows whose key matches more than one
    parent row.  Both sides are counted per key before the join, so the
    join sees one row per distinct key on each side and no pair is built."""
    dup = (parent.filter(F.col(parent_key).isNotNull())
           .groupBy(F.col(parent_key).alias("_key")).agg(F.count(F.lit(1)).alias("_matches"))
           .filter(F.col("_matches") > 1))
    per_key = child.filter(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"))
    hit = per_key.join(dup, "_key", "inner")
    return hit.agg(
        F.lit(relation).alias("relation"),
        F.count(F.lit(1)).alias("duplicatedKeys"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("affectedRows"),
        F.coalesce(F.sum(F.col("_rows") * (F.col("_matches") - 1)), F.lit(0)).cast("long").alias("extraRows"))


def join_fanout_audit(t) -> DataFrame:
    """Fan-out of every lookup the resource jobs make, one row per relation
    (zero rows included)."""
    checks = [
        (t.patients, "refPrId", t.users, "updid", "patients.refPrId->users.updid"),
        (t.patients, "rendPrId", t.users, "updid", "patients.rendPrId->users.updid"),
        (t.social, "encounterID", t.enc, "encounterID", "social.encounterID->enc"),
        (t.problemlist, "userid", t.users, "uid", "problemlist.userid->users"),
        (t.problemlist, "asmtId", t.itemdict, "itemID", "problemlist.asmtId->itemdict"),
        (t.enc, "patientID", t.patients, "pid", "enc.patientID->patients"),
        (t.enc, "doctorID", t.doctors, "doctorID", "enc.doctorID->doctors"),
        (t.enc, "facilityId", t.edi_facilities, "Id", "enc.facilityId->edi_facilities"),
        (t.insurancedetail, "GrId", t.users, "uid", "insurancedetail.GrId->users"),
        (t.visittyperules, "SetId", t.workhours, "Id", "visittyperules.SetId->workhours"),
        (t.workhours, "SetId", t.workinghourssets, "SetId", "workhours.SetId->workinghourssets"),
    ]
    out = None
    for child, ck, parent, pk, relation in checks:
        part = audit_fanout(child, ck, parent, pk, relation)
        out = part if out is None else out.unionByName(part)
    return out
