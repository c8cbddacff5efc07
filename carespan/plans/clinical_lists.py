"""Flat clinical lists: allergies, immunizations, pharmacies, transcriptions,
patient documents and referrals.

Each is a scan of its own table with lookups into code tables, people and
facilities; per-patient lists carry an ``ordinal`` for display order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.functions.dates import age_text, completed_years, parse_us_date, us_date_text
from carespan.functions.flags import zero_as_blank
from carespan.functions.numbers import whole_number
from carespan.functions.text import or_empty
from carespan.operators.filters import live
from carespan.operators.joins import lookup_roles, lookup_spread, small
from carespan.operators.ranking import display_order, ordinal_within

DEFAULT_AS_OF = dt.date(2026, 4, 8)


def _name_comma(last: str, first: str, sep: str = ", ") -> Column:
    """``last + sep + first``; NULL when either part is NULL."""
    return F.concat(F.col(last), F.lit(sep), F.col(first))


def _people(users: DataFrame, key: str, prefix: str) -> DataFrame:
    return users.select(F.col("uid").alias(key), F.col("ulname").alias(f"{prefix}_l"),
                        F.col("ufname").alias(f"{prefix}_f"), F.col("uminitial").alias(f"{prefix}_m"))


def allergy_lists(allergies: DataFrame, types: DataFrame, criticality: DataFrame) -> DataFrame:
    """Allergies per patient with type and criticality labels, in display
    order then item; a blank type code reads as 0."""
    t = types.groupBy(F.col("id").alias("allergytype")).agg(F.min("type").alias("_type"))
    c = criticality.groupBy(F.col("id").alias("criticality")).agg(F.min("TYPE").alias("_crit"))
    rows = display_order(allergies, "patientID", "displayIndex", ["itemID", "allergy", "drug", "onsetdate"])
    rows = rows.join(small(t), "allergytype", "left").join(small(c), "criticality", "left")
    type_code = F.coalesce(F.when(F.rtrim("type") != "", F.rtrim("type")), F.lit("0"))
    return rows.select(
        F.col("patientID").alias("patientId"), "ordinal",
        or_empty("_type").alias("AllergyType"),
        F.coalesce(F.col("SMDamConceptID"), F.lit(0)).alias("SMDamConceptID"),
        type_code.try_cast("int").alias("Type"),
        or_empty("allergy").alias("allergyDesc"), or_empty("_crit").alias("criticality"),
        or_empty("drug").alias("drug"), or_empty("ndc_code").alias("ndc_code"),
        or_empty("onsetdate").alias("onsetdate"),
        F.coalesce(F.col("itemID"), F.lit(0)).cast("string").alias("rxId"),
        or_empty("status").alias("status"))


def immunization_lists(immunizations: DataFrame, itemdict: DataFrame) -> DataFrame:
    """Live doses per patient, newest first then id; a NULL vaccine name
    falls back to the live dictionary item (only for a positive item id)."""
    items = live(itemdict, "deleteFlag").select(F.col("itemID").alias("_item"), F.col("itemName").alias("_iname"))
    rows = ordinal_within(live(immunizations, "deleteFlag"), "patientId", F.col("givenDate"),
                          [F.col("ImmunizationId")], descending=True)
    rows = (rows
            .withColumn("_item", F.when(F.col("ItemId") > 0, F.col("ItemId")))
            .join(small(items), "_item", "left"))
    name = F.coalesce("vaccinename", "_iname", F.lit(""))
    return rows.select(
        "patientId", "ordinal", name.alias("Name"),
        F.coalesce(F.date_format("givenDate", "MM/dd/yyyy"), F.lit("")).alias("givenDate"),
        F.col("immstatus").alias("ImmStatus"), F.col("ImmunizationId").cast("string").alias("ImmunizationId"),
        F.coalesce(F.col("GivenById"), F.lit(0)).cast("string").alias("givenById"),
        F.coalesce("DoseNumber", F.lit("0")).alias("DoseNumber"), name.alias("ImmInjName"))


def pharmacy_directory(pharmacy: DataFrame) -> DataFrame:
    """Live pharmacies with defaults and a numeric pharmacy number."""
    rows = live(pharmacy, "delFlag")
    text = {"pharmacyname": "Name", "pharmacyaddress": "Addr1", "pharmacyaddress2": "Addr2",
            "pharmacycity": "City", "pharmacystate": "State", "pharmacyzip": "Zip", "pharmacyphone": "Tel",
            "pharmacyfax": "Fax", "pharmacyemail": "EMail"}
    return rows.select(
        F.col("pmcid").alias("Id"), *[or_empty(c).alias(a) for c, a in text.items()],
        whole_number(F.trim("NCPDPID")).alias("NCPDPID"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("MailOrderPharmacy", "EPrescribeEnabled", "EPCSEnabled")])


def transcriptions(transcriptions_: DataFrame, enc: DataFrame, users: DataFrame) -> DataFrame:
    """Live transcriptions on live encounters with patient, assignee,
    reviewer and provider names and 12-hour times."""
    visits = live(enc, "deleteFlag").select(F.col("encounterID").alias("encounterid"), "patientID",
                                            "doctorID", "date", "startTime")
    rows = live(transcriptions_, "deleteflag").join(visits, "encounterid", "inner")
    rows = lookup_roles(rows, users, "uid", {"patientID": "pt", "assignedtoid": "as", "reviewedbyid": "rv",
                                             "doctorID": "dr"}, ["ulname", "ufname"])
    clock = F.date_format("startTime", "h:mm a")
    return rows.select(
        F.col("encounterid").cast("string").alias("encounterId"),
        _name_comma("pt_ulname", "pt_ufname", ",").alias("name"),
        F.col("patientID").cast("string").alias("patientId"),
        F.coalesce(clock, F.lit("")).alias("time"),
        F.coalesce(F.concat(F.date_format("date", "MM/dd/yyyy"), F.lit(" "), clock), F.lit("")).alias("datetime"),
        F.coalesce(_name_comma("as_ulname", "as_ufname"), F.lit("")).alias("assignedto"),
        F.coalesce(_name_comma("rv_ulname", "rv_ufname"), F.lit("")).alias("reviewedby"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("string").alias(a)
          for c, a in (("status", "status"), ("readstatus", "transReadStatus"), ("TYPE", "transType"))],
        F.col("transcriptionid").cast("string").alias("transId"),
        F.coalesce(_name_comma("dr_ulname", "dr_ufname"), F.lit("")).alias("doctorInitial"))


def document_index(document: DataFrame, folders: DataFrame, users: DataFrame) -> DataFrame:
    """Live document metadata per patient, the folder found through the
    document type, newest scan first (then file name)."""
    live_folders = live(folders, "DelFlag").groupBy(F.col("ID").alias("doc_Type")).agg(
        F.min(F.struct("CatID", "FacilityName", "Name")).alias("_f"))
    people = users.select(F.col("uid").alias("PatientId"), "ulname", "ufname", "dob")
    rows = ordinal_within(live(document, "delFlag"), "PatientId", F.col("scanDate"),
                          [F.col("fileName"), F.col("customName")], descending=True)
    rows = rows.join(small(live_folders), "doc_Type", "left")
    rows = rows.join(people, "PatientId", "left")
    return rows.select(
        F.col("PatientId").alias("patientId"), "ordinal",
        F.concat(or_empty("ulname"), F.lit(","), or_empty("ufname")).alias("PatientName"),
        F.coalesce(us_date_text(parse_us_date("dob")), F.lit("")).alias("dob"),
        F.col("doc_Type").cast("string").alias("doc_Type"),
        or_empty("_f.CatID").alias("CatId"),
        F.coalesce(F.col("encId"), F.lit(0)).cast("string").alias("encId"),
        or_empty("fileName").alias("fileName"), or_empty("customName").alias("customName"),
        F.coalesce(F.date_format("scanDate", "yyyy-MM-dd HH:mm:ss"), F.lit("")).alias("ScannedDate"),
        or_empty("ScannedBy").alias("ScannedBy"), or_empty("Description").alias("Description"),
        F.coalesce(F.col("Review"), F.lit(0)).alias("Review"),
        or_empty(F.rtrim("ReviewerName")).alias("ReviewerName"),
        zero_as_blank("refType").alias("refType"),
        F.coalesce(F.col("FacilityId"), F.lit(0)).alias("FacilityId"),
        or_empty("_f.FacilityName").alias("FacilityName"),
        or_empty("_f.Name").alias("documentFolder"))


def referrals(referral: DataFrame, users: DataFrame, facilities: DataFrame, statuses: DataFrame,
              specialities: DataFrame, insurers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Live referrals with from and to providers (stored names as fallback),
    facilities, speciality, status id, insurer, patient block and visit counts."""
    rows = live(referral, "deleteFlag")
    rows = lookup_spread(rows, users.select(F.col("uid").alias("patientID"), "ulname", "ufname", "dob",
                                            "umobileno", "sex"), "patientID")
    rows = lookup_spread(rows, _people(users, "refFrom", "fr"), "refFrom")
    rows = lookup_spread(rows, _people(users, "RefTo", "to"), "RefTo")
    st = statuses.groupBy("status").agg(F.min("id").alias("_statusId"))
    rows = rows.join(small(st), "status", "left")
    payers = insurers.groupBy("insId").agg(F.min("insuranceName").alias("_insurer"))
    rows = rows.join(small(payers), "insId", "left")
    fac = live(facilities, "DeleteFlag")
    rows = rows.join(small(fac.select(F.col("Id").alias("fromfacility"), F.col("Name").alias("_from"))),
                     "fromfacility", "left")
    rows = rows.join(small(fac.select(F.col("Id").alias("ToFacility"), F.col("Name").alias("_to"))),
                     "ToFacility", "left")
    spec = live(specialities, "deleteFlag").groupBy(F.col("Id").alias("speciality")).agg(
        F.min("Speciality").alias("_spec"))
    rows = rows.join(small(spec), "speciality", "left")

    def full(prefix: str, stored: str) -> Column:
        name = F.concat(F.col(f"{prefix}_l"), F.lit(", "), F.col(f"{prefix}_f"),
                        F.when(or_empty(f"{prefix}_m") != "", F.concat(F.lit(", "), F.col(f"{prefix}_m")))
                         .otherwise(F.lit("")))
        return F.coalesce(name, F.col(stored), F.lit(""))

    birth = parse_us_date("dob")
    appt = F.when(F.col("apptDate").isNull() | (F.year("apptDate") == 1901), F.lit("")).otherwise(
        F.date_format("apptDate", "MM/dd/yyyy"))
    return rows.select(
        F.col("ReferralId").cast("string").alias("referralId"),
        F.col("patientID").cast("string").alias("patientId"),
        F.coalesce(F.col("_statusId").cast("string"), F.lit("")).alias("requestStatus"),
        F.coalesce(F.date_format("date", "MM/dd/yyyy"), F.lit("")).alias("date"),
        or_empty("reason").alias("reason"),
        appt.alias("ApptDate"),
        F.coalesce(F.date_format("modifiedDate", "MMM-dd hh:mm a"), F.lit("")).alias("updateTime"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("string").alias(c) for c in ("visitsAllowed", "visitsUsed", "priority")],
        full("fr", "refFromName").alias("refFromFullName"),
        full("to", "refToName").alias("refToFullName"),
        F.coalesce(F.concat(F.col("ulname"), F.lit(","), F.col("ufname")), F.lit("")).alias("ptFullName"),
        F.coalesce(us_date_text(birth), F.lit("")).alias("dob"),
        or_empty("umobileno").alias("mobile"),
        age_text(completed_years(birth, as_of)).alias("age"),
        F.coalesce(F.upper(F.substring("sex", 1, 1)), F.lit("")).alias("gender"),
        or_empty("_from").alias("FromFacility"), or_empty("_to").alias("ToFacility"),
        or_empty("_spec").alias("refToSpeciality"),
        or_empty("_insurer").alias("insuranceName"),
        F.coalesce(F.col("RefTo"), F.lit(0)).cast("string").alias("refTo"))
