"""Lab orders and lab reports.

An order (``labdata``) belongs to an encounter and names a panel item; the
panel's live member tests come from the item dictionary (one level of
``parentID``).  Orders carry a patient block, the assignee, the performing
lab facility, the body site, and three arrays: diagnoses, panel tests and a
fixed set of named settings.  Reports add the result, the result date and
one detail element per live panel test, resulted or not.

Arrays are built by aggregating each child table once per parent key and
joining the result back, never by a correlated lookup per order; the panel
test arrays are built once per panel from the fixed-size dictionary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.functions.dates import (
    age_text,
    completed_years,
    day_or_sentinel,
    parse_us_date,
    time_of_day,
    us_date_text,
)
from carespan.functions.flags import true_false_text
from carespan.functions.names import comma_name, suffixed_name
from carespan.functions.text import has_text, or_empty
from carespan.operators.filters import filter_in, live
from carespan.operators.joins import lookup_spread, small
from carespan.operators.nesting import nest_array

DEFAULT_AS_OF = dt.date(2026, 4, 8)

# Setting names attached to every lab order.
LAB_SETTINGS = [
    "EnableWebPortal", "LockTimeStamp", "EnableCorrectionalFeatures", "SortLabByOrderDate",
    "ReportDateOnResultReport", "CustomDisabledPACSButton", "EnableStudyPACSButton",
    "DefaultDoNotPublishDImaging", "lab_proc_doc", "QuestBiDir",
    "ShowReviewandPublishtoProgressNoteForLab", "DefaultDoNotPublishProcedures", "Administrator",
    "MigrateReasonToInterfaceStatus", "DefaultDoNotPublishLabs", "AllowOnlySelectionSrcDesc",
    "PessimisticSecurity", "EnableVoiceInterface", "NewDocumentFolders",
]


def panel_tests(itemdict: DataFrame) -> DataFrame:
    """Per panel id, its live member tests ordered by display index then id:
    (panelId, tests array, members array for detail building)."""
    members = live(itemdict, "deleteFlag").filter(F.col("parentID") > 0)
    element = F.struct(
        F.col("itemID").alias("id"), or_empty("itemName").alias("name"), or_empty("itemType").alias("type"),
        F.col("parentID").alias("parentId"),
        F.concat(F.col("parentID").cast("string"), F.lit("_"), F.col("itemID").cast("string")).alias("parentIdItemId"))
    keyed = members.select(F.col("parentID").alias("ItemId"), F.struct(
        F.col("displayIndex").alias("k1"), F.col("itemID").alias("k2"), element.alias("e")).alias("x"))
    return keyed.groupBy("ItemId").agg(
        F.transform(F.sort_array(F.collect_list("x")), lambda x: x["e"]).alias("LabAttributeNames"))


def settings_array(config: DataFrame) -> Column:
    """The allow-listed settings, in name order, as one array for all rows."""
    chosen = (filter_in(config, "name", LAB_SETTINGS)
              .select(F.struct(F.col("name").alias("Name"), or_empty("value").alias("Value")).alias("s")))
    ordered = chosen.agg(F.sort_array(F.collect_set("s")).alias("s"))
    return ordered.select(F.transform("s", lambda s: F.struct(
        s["Value"].alias("Value"), s["Name"].alias("Name")))).scalar()


def diagnoses(assessments: DataFrame, itemdict: DataFrame) -> DataFrame:
    """Live diagnoses per (report, encounter) as an array of objects."""
    names = live(itemdict, "deleteFlag").select(F.col("itemID").alias("AsmtId"), F.col("itemName").alias("_n"))
    rows = live(assessments, "delFlag").join(small(names), "AsmtId", "left")
    element = F.struct(
        F.col("AsmtId").cast("string").alias("AsmtId"), or_empty("icdCode").alias("Code"),
        or_empty("_n").alias("Name"), or_empty("icdGroup").alias("Specify"),
        F.coalesce(F.col("FavouriteHistoryItem"), F.lit(1)).cast("string").alias("Check"))
    return rows.groupBy(F.col("LabId").alias("ReportId"), F.col("encounterId").alias("EncounterId")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("AsmtId").alias("k"), element.alias("e")))).alias("_d")
    ).select("ReportId", "EncounterId", F.transform("_d", lambda x: x["e"]).alias("Assessments"))


def lab_orders(labdata: DataFrame, enc: DataFrame, patients: DataFrame, users: DataFrame,
               itemdict: DataFrame, facilities: DataFrame, assessments: DataFrame, labdataex: DataFrame,
               bodysites: DataFrame, config: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per live order on a live encounter."""
    orders = live(labdata, "deleteFlag").join(
        live(enc, "deleteFlag").select(F.col("encounterID").alias("EncounterId"), "patientID",
                                       F.col("date").alias("encDate"), "encType", "encLock"),
        "EncounterId", "inner")
    person = users.select(F.col("uid").alias("patientID"), "ulname", "ufname", "uminitial", "suffix", "dob",
                          "sex", "umobileno", "upPhone", "webenabled")
    account = patients.select(F.col("pid").alias("patientID"), "ControlNo")
    orders = lookup_spread(orders, account.join(person, "patientID", "full"), "patientID")
    assignee = users.select(F.col("uid").alias("assignedToId"),
                            F.concat(F.col("ulname"), F.lit(", "), F.col("ufname")).alias("_asgn"),
                            F.col("status").alias("_asgnStatus"), F.lit(True).alias("_asgnFound"))
    orders = lookup_spread(orders, assignee, "assignedToId")
    panels = live(itemdict, "deleteFlag").select(F.col("itemID").alias("ItemId"), F.col("itemName").alias("_panel"))
    orders = orders.join(small(panels), "ItemId", "left")
    labs = live(facilities, "DeleteFlag").select(F.col("Id").alias("tolabid"), F.col("Name").alias("_lab"),
                                                 F.col("code").alias("_labCode"))
    orders = orders.join(small(labs), "tolabid", "left")
    sites = live(bodysites, "deleteflag").groupBy("bodysitecode").agg(F.min("bodysitename").alias("_site"))
    extra = labdataex.groupBy(F.col("reportId").alias("ReportId")).agg(
        F.min("bodysitecode").alias("bodysitecode"), F.min("interfacestatus").alias("_iface"))
    orders = orders.join(extra, "ReportId", "left").join(small(sites), "bodysitecode", "left")
    orders = orders.join(diagnoses(assessments, itemdict), ["ReportId", "EncounterId"], "left")
    orders = orders.join(small(panel_tests(itemdict)), "ItemId", "left")
    birth = parse_us_date("dob")
    phone = F.coalesce(F.nullif("umobileno", F.lit("")), F.nullif("upPhone", F.lit("")), F.lit(""))
    return orders.select(
        F.col("ReportId").alias("reportId"),
        F.col("EncounterId").cast("string").alias("encounterId"),
        F.col("ItemId").cast("string").alias("itemId"),
        day_or_sentinel("transDate", F.date_format("encDate", "yyyy-MM-dd")).alias("labdate"),
        F.coalesce(F.col("ordPhyId"), F.lit(0)).cast("string").alias("ProviderId"),
        or_empty("ordPhyName").alias("ProviderName"),
        or_empty("reason").alias("reason"),
        or_empty("Notes").alias("notes"),
        F.coalesce(time_of_day("collTime"), F.lit("00:00:00")).alias("collTime"),
        day_or_sentinel("collDate", F.lit("0000-00-00")).alias("collDate"),
        F.col("patientID").cast("string").alias("PatientId"),
        F.concat_ws("", F.col("ulname"), F.lit(", "), F.col("ufname")).alias("PatientName"),
        comma_name("ulname", "ufname").alias("PatientNamewithsuffix"),
        suffixed_name("ulname", "ufname", "suffix").alias("patdata_PatientName"),
        or_empty("ulname").alias("lastName"),
        or_empty("ufname").alias("firstName"),
        or_empty("uminitial").alias("middleInitial"),
        or_empty("suffix").alias("suffix"),
        F.when(F.col("webenabled") == 1, "true").otherwise("false").alias("WebEnabled"),
        us_date_text(birth).alias("PatientDob"),
        F.lower(or_empty("sex")).alias("PatientSex"),
        phone.alias("PatientTel"),
        age_text(completed_years(birth, as_of)).alias("Age"),
        F.col("ControlNo"),
        F.coalesce(F.col("encType"), F.lit(0)).cast("string").alias("enctype"),
        F.coalesce(F.col("encLock"), F.lit(0)).cast("string").alias("enclock"),
        or_empty("_panel").alias("name"),
        F.coalesce(F.col("status"), F.lit(0)).cast("string").alias("status"),
        F.coalesce(F.col("priority"), F.lit(0)).cast("string").alias("priority"),
        F.coalesce(F.col("assignedToId"), F.lit(0)).cast("string").alias("assignedTo"),
        or_empty("_asgn").alias("assignedToName"),
        true_false_text("_asgnStatus").alias("assigneeActiveStatus"),
        F.coalesce(F.col("tolabid"), F.lit(0)).cast("string").alias("facilityId"),
        or_empty("_lab").alias("facilityName"),
        or_empty("_labCode").alias("facilityCode"),
        or_empty("bodysitecode").alias("bodySiteCode"),
        or_empty("_site").alias("bodySiteName"),
        or_empty("_iface").alias("InterfaceStatus"),
        F.col("Assessments").alias("AssessmentsJSONArray"),
        F.col("LabAttributeNames").alias("LabAttributeNamesJSONArray"),
        settings_array(config).alias("ItemKeysJSONArray"),
        # carried for reports
        F.col("ReportId").alias("_report"), F.col("ResultDate").alias("_resultDate"),
        F.col("result").alias("_result"))


def _public(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def lab_flowsheets(labdata: DataFrame, details: DataFrame, enc: DataFrame, itemdict: DataFrame) -> DataFrame:
    """Results of every lab test of a patient, oldest first.

    A result counts if it has a value and its order and encounter are live.  It
    dates from the collection, or from the visit where that day is unset.
    """
    visits = live(enc, "deleteFlag").where("patientID <> 0").select(
        F.col("encounterID").alias("EncounterId"), F.col("patientID").alias("patientId"), F.col("date").alias("_visit"))
    orders = live(labdata, "deleteFlag").select("ReportId", "EncounterId", "collDate").join(visits, "EncounterId")
    collected = F.when(F.col("collDate") >= F.lit("2000-01-01").cast("timestamp_ntz"), F.col("collDate"))
    results = details.where(has_text("Value")).join(orders, "ReportId").select(
        "patientId", F.col("PropId").alias("testId"), F.struct(
            F.coalesce(collected, "_visit").cast("date").alias("date"), F.col("ReportId").alias("reportId"),
            F.col("Value").alias("value"), or_empty("flag").alias("flag")).alias("result"))
    series = results.groupBy("patientId", "testId").agg(F.sort_array(F.collect_list("result")).alias("results"))
    names = itemdict.select(F.col("itemID").alias("testId"), F.col("itemName").alias("_name"))
    return series.join(small(names), "testId", "left").select("patientId", "testId", or_empty("_name").alias("testName"), "results")


def report_details(labdata: DataFrame, enc: DataFrame, itemdict: DataFrame, details: DataFrame,
                   ranges: DataFrame) -> DataFrame:
    """Per live report on a live encounter, one element per live test of
    its panel, resulted or not, with value, flag and reference range, in
    display order.  Built from the narrow order and encounter columns, not
    from the assembled order rows."""
    orders = live(labdata, "deleteFlag").join(
        live(enc, "deleteFlag").select(F.col("encounterID").alias("EncounterId"), F.col("date").alias("_encDate")),
        "EncounterId", "inner").select(
        F.col("ReportId").alias("_report"), F.col("ItemId").alias("_panelId"), "EncounterId", "_encDate",
        F.col("Type").alias("_type"), F.col("collDate").alias("_collDate"), F.col("collTime").alias("_collTime"),
        F.col("status").alias("_status"), F.col("Notes").alias("_notes"))
    tests = live(itemdict, "deleteFlag").filter(F.col("parentID") > 0).select(
        F.col("parentID").alias("_panelId"), F.col("itemID").alias("_test"), F.col("itemName").alias("_testName"),
        F.col("displayIndex").alias("_di"))
    per_test = orders.join(small(tests), "_panelId", "inner")
    values = details.groupBy(F.col("ReportId").alias("_report"), F.col("PropId").alias("_test")).agg(
        F.min("Value").alias("_value"), F.min("flag").alias("_flag"))
    rng = ranges.groupBy(F.col("reportid").alias("_report"), F.col("itemid").alias("_test")).agg(
        F.min("range").alias("_range"))
    rows = per_test.join(values, ["_report", "_test"], "left").join(rng, ["_report", "_test"], "left")
    coll_time = time_of_day("_collTime")
    element = F.struct(
        F.date_format("_encDate", "yyyy-MM-dd").alias("date"),
        F.coalesce(F.col("_status"), F.lit(0)).alias("Status"),
        F.col("EncounterId").alias("encounterId"),
        F.coalesce(F.col("_type"), F.lit(0)).alias("type"),
        or_empty("_value").alias("Result"),
        F.when(coll_time.isNull() | (coll_time == "00:00:00"), F.lit("")).otherwise(coll_time).alias("collTime"),
        F.col("_report").alias("id"),
        or_empty("_notes").alias("Notes"),
        F.struct(F.struct(
            F.col("_test").alias("itemId"), or_empty("_testName").alias("itemName"),
            or_empty("_flag").alias("flag"), or_empty("_range").alias("range"),
            or_empty("_value").alias("value")).alias("property")).alias("properties"),
        day_or_sentinel("_collDate", F.lit("")).alias("collDate"))
    return nest_array(rows, ["_report", "EncounterId"], element, [F.col("_di"), F.col("_test")],
                      "LabDataDetailJSONArray")


def lab_reports(orders: DataFrame, labdata: DataFrame, enc: DataFrame, itemdict: DataFrame,
                details: DataFrame, ranges: DataFrame) -> DataFrame:
    """Lab orders with result, result date and the per-test detail array."""
    per_report = report_details(labdata, enc, itemdict, details, ranges).withColumn(
        "_enc", F.col("EncounterId").cast("string")).drop("EncounterId")
    with_details = orders.join(per_report, (orders["_report"] == per_report["_report"])
                               & (orders["encounterId"] == per_report["_enc"]), "left").drop(per_report["_report"])
    return _public(with_details.select(
        "*", or_empty("_result").alias("result"),
        F.coalesce(F.date_format("_resultDate", "yyyy-MM-dd"), F.lit("")).alias("ResultDate")))


def lab_order_rows(orders: DataFrame) -> DataFrame:
    return _public(orders)
