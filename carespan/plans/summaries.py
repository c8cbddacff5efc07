"""Encounter summaries and the visit board.

Both attach to each encounter its latest child rows (phone ticket, status
log entry) and the patient's primary policy.  "Latest" and "primary" are
aggregates over packed ordering keys, computed once per encounter or patient
and joined back, so no encounter's children are sorted in one task and
childless encounters stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.functions.dates import age_text, completed_years, parse_us_date, time_of_day, us_date_text
from carespan.functions.text import or_empty
from carespan.operators.filters import live
from carespan.operators.joins import is_small, latest_child, lookup_spread, lookups_spread, small
from carespan.operators.ranking import best_per_group

DEFAULT_AS_OF = dt.date(2026, 4, 8)


def primary_policy(insurancedetail: DataFrame, insurers: DataFrame | None = None) -> DataFrame:
    """Per patient id the live policy with sequence number 1 (lowest id when
    several claim it) and its insurer's name when an insurer table is given.
    Then only policies of known insurers count."""
    cand = live(insurancedetail, "DeleteFlag", null_is_live=False).filter(F.col("SeqNo") == 1)
    if insurers is not None:
        names = insurers.groupBy(F.col("insId").alias("insid")).agg(F.min("insuranceName").alias("insuranceName"))
        cand = cand.join(small(names), "insid")
        first = F.min(F.struct("Id", "insid", "insuranceName")).alias("_p")
        return cand.groupBy("pid").agg(first).select(
            "pid", F.col("_p.Id").alias("primaryPolicyId"), "_p.insid", "_p.insuranceName")
    best = cand.groupBy("pid").agg(F.min(F.struct("Id", "insid")).alias("_p")).select(
        "pid", F.col("_p.Id").alias("primaryPolicyId"), F.col("_p.insid").alias("insid"))
    return best.withColumn("insuranceName", F.lit(None).cast("string"))


def latest_ticket(tickets: DataFrame) -> DataFrame:
    """The live phone ticket with the highest id per encounter."""
    return best_per_group(live(tickets, "teldeleteflag"), ["encounterId"], [F.col("TicketID")],
                          ["TicketID", "uid", "Caller", "message", "actiontaken", "priority",
                           "assignedTo", "virtualflag", "pmcid"])


def staff_names(users: DataFrame, ids: DataFrame, doctors: DataFrame | None = None) -> DataFrame:
    """Names of the users in ``ids``, a table of ``uid`` with providers and other staff.

    They are few, and some have a large share of all encounters, so the names
    are broadcast, unless the directory ``doctors`` (else ``users``) is large."""
    names = users.select("uid", "ulname", "ufname", "uminitial")
    if not is_small(names if doctors is None else doctors.select("doctorID")):
        return names
    return F.broadcast(names.join(F.broadcast(ids.distinct()), "uid", "left_semi"))


def encounter_summaries(enc: DataFrame, patients: DataFrame, users: DataFrame, facilities: DataFrame,
                        insurancedetail: DataFrame, tickets: DataFrame | None = None,
                        pharmacies: DataFrame | None = None, insurers: DataFrame | None = None,
                        as_of: dt.date = DEFAULT_AS_OF, doctors: DataFrame | None = None) -> DataFrame:
    """Live encounters with the latest phone ticket, primary insurer,
    pharmacy (the ticket's, else the patient's), patient contact and age at
    ``as_of``.  Without a ticket,
    pharmacy or insurer table the related fields take their fallbacks.
    ``doctors`` only tells how many providers there are.

    Encounters are by far the most rows.  They are shuffled twice, to their
    tickets and to all data of their patient, and carry only the columns shown.
    Both times the other side, with its nearly unique keys, is hashed, so
    encounters are never sorted, which would spill."""
    rows = live(enc, "deleteFlag").select(
        "encounterID", "patientID", "doctorID", "facilityId", "date", "startTime", "VisitType", "encType", "reason",
        "generalNotes")
    staff_ids = rows.select(F.col("doctorID").alias("uid"))
    if tickets is not None:
        staff_ids = staff_ids.union(tickets.select("uid"))
    staff = staff_names(users, staff_ids, doctors)
    if pharmacies is not None:
        ph = small(live(pharmacies, "delFlag").groupBy("pmcid").agg(F.min("pharmacyname").alias("_pharmacy")))

    def with_pharmacy(df: DataFrame) -> DataFrame:
        if pharmacies is None:
            return df.withColumn("_pharmacy", F.lit(None).cast("string"))
        return lookup_spread(df, ph, "pmcid")

    ticket_cols = ["TicketID", "uid", "Caller", "message", "actiontaken", "priority", "assignedTo", "virtualflag"]
    if tickets is not None:
        handler = staff.select("uid", F.concat(F.col("ulname"), F.lit(", "), F.col("ufname")).alias("_tuser"))
        handled = with_pharmacy(lookup_spread(latest_ticket(tickets), handler, "uid")).select(
            F.col("encounterId").alias("encounterID"), *ticket_cols, "_tuser", F.col("pmcid").alias("_ticketPmcid"),
            F.col("_pharmacy").alias("_ticketPharmacy"))
        rows = rows.join(handled.hint("shuffle_hash"), "encounterID", "left")
    else:
        rows = rows.select("*", *[F.lit(None).alias(c) for c in (*ticket_cols, "_tuser", "_ticketPmcid",
                                                                 "_ticketPharmacy")])
    person = users.select(F.col("uid").alias("patientID"), "ulname", "ufname", "dob", "sex", "umobileno",
                          "upPhone", "uemail")
    account = with_pharmacy(patients.select(F.col("pid").alias("patientID"), "insname", F.col("pmcId").alias("pmcid")))
    policy = primary_policy(insurancedetail, insurers).select(
        F.col("pid").alias("patientID"), F.col("insuranceName").alias("_insurer"))
    rows = lookups_spread(rows, [side.hint("shuffle_hash") for side in (person, account, policy)], "patientID")
    doc = staff.select(F.col("uid").alias("doctorID"), F.col("ulname").alias("_dl"),
                       F.col("ufname").alias("_df"), F.col("uminitial").alias("_dm"))
    rows = rows.join(doc, "doctorID", "left")
    names = live(facilities, "DeleteFlag").select(F.col("Id").alias("facilityId"), F.col("Name").alias("_fac"))
    rows = rows.join(small(names), "facilityId", "left")
    of_ticket = F.col("_ticketPmcid") > 0
    rows = rows.withColumns({
        "pmcid": F.when(of_ticket, F.col("_ticketPmcid")).otherwise(F.col("pmcid")),
        "_pharmacy": F.when(of_ticket, F.col("_ticketPharmacy")).otherwise(F.col("_pharmacy"))})
    birth = parse_us_date("dob")
    years = completed_years(birth, as_of)
    doctor_name = F.concat(F.col("_dl"), F.lit(", "), F.col("_df"))
    return rows.select(
        F.col("encounterID").alias("encounterId"),
        F.col("patientID").alias("patientId"),
        F.concat_ws("", F.col("ulname"), F.lit(", "), F.col("ufname")).alias("name"),
        us_date_text(birth).alias("dob"),
        F.lower(or_empty("sex")).alias("sex"),
        age_text(years).alias("age"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        time_of_day(F.coalesce("startTime", "date")).alias("time"),
        or_empty("VisitType").alias("visitType"),
        F.coalesce(F.col("encType"), F.lit(0)).cast("string").alias("encType"),
        or_empty("reason").alias("reason"),
        F.coalesce(doctor_name, F.lit("")).alias("doctorName"),
        or_empty("assignedTo").alias("assignedTo"),
        F.coalesce(F.col("TicketID"), F.lit(0)).cast("string").alias("ticketId"),
        or_empty("_fac").alias("facilityName"),
        F.coalesce(F.nullif("umobileno", F.lit("")), F.nullif("upPhone", F.lit("")), F.lit("")).alias("phone"),
        or_empty("uemail").alias("email"),
        F.coalesce("_insurer", F.nullif("insname", F.lit("")), F.lit("")).alias("primaryInsurance"),
        or_empty("_pharmacy").alias("pharmacyName"),
        F.coalesce(F.col("uid"), F.lit(0)).cast("string").alias("uid"),
        or_empty("_tuser").alias("userFullName"),
        F.coalesce(F.concat(doctor_name, F.when(or_empty("_dm") != "", F.concat(F.lit(" "), F.col("_dm")))
                            .otherwise(F.lit(""))), F.lit("")).alias("providerName"),
        or_empty("Caller").alias("caller"),
        or_empty("message").alias("message"),
        F.coalesce(F.nullif("actiontaken", F.lit("")), F.col("generalNotes"), F.lit("")).alias("notes"),
        F.coalesce(F.col("priority"), F.lit(0)).cast("string").alias("priority"),
        F.coalesce(F.col("virtualflag"), F.lit(0)).cast("string").alias("virtualFlag"),
        F.coalesce(F.col("pmcid"), F.lit(0)).cast("string").alias("pharmacyId"))


DOCUMENT_SECTIONS = {
    "patient": ["patientId", "name", "dob", "sex", "age"],
    "encounter": ["date", "time", "visitType", "encType", "reason", "doctorName", "assignedTo", "ticketId",
                  "facilityName"],
    "contact": ["phone", "email"],
    "insurance": ["primaryInsurance"],
    "pharmacy": ["pharmacyName"],
    "responseSummary": ["uid", "userFullName", "providerName", "ticketId", "caller", "message", "notes",
                        "priority", "virtualFlag", "assignedTo", "pharmacyId"],
}


def encounter_documents(summaries: DataFrame) -> DataFrame:
    """One document per encounter summary, its fields grouped in six sections."""
    shown = {"pharmacyName": "name"}
    sections = [F.struct(*[F.col(c).cast("string").alias(shown.get(c, c)) for c in fields]).alias(section)
                for section, fields in DOCUMENT_SECTIONS.items()]
    return summaries.select(F.col("encounterId").cast("string").alias("encounterId"), *sections)


def office_visit_board(enc: DataFrame, patients: DataFrame, users: DataFrame, doctors: DataFrame,
                       facilities: DataFrame, utc_times: DataFrame | None = None,
                       status_log: DataFrame | None = None, visit_codes: DataFrame | None = None,
                       claim_insurers: DataFrame | None = None, insurers: DataFrame | None = None,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Visit board row per encounter (deleted ones included): local and UTC
    check-in times, latest status-log time, telemedicine flag joined on the
    encounter type, patient and provider.  Optional tables that are absent
    leave their fields at their defaults ('' or '0').  The insurer is the
    one the encounter's claim lists at display index 1."""
    rows = enc
    person = users.select(F.col("uid").alias("patientID"), "ulname", "ufname", "preferredname", "sex", "dob")
    account = patients.select(F.col("pid").alias("patientID"), F.lit(True).alias("_patient"))
    rows = lookup_spread(rows, account.join(person, "patientID", "full"), "patientID")
    doc = users.select(F.col("uid").alias("doctorID"), F.col("ulname").alias("_dl"), F.col("ufname").alias("_df"),
                       F.col("uminitial").alias("_dm"))
    codes = doctors.select("doctorID", F.col("providerCode").alias("_code"))
    rows = rows.join(doc.join(codes, "doctorID", "full"), "doctorID", "left")
    zones = live(facilities, "DeleteFlag").select(F.col("Id").alias("facilityId"), F.col("TimeZoneCode").alias("_tz"))
    rows = rows.join(small(zones), "facilityId", "left")
    utc_cols = ["UTCTimeOut", "UTCArrTime", "UTCDepTime", "UTCTimeIn"]
    if utc_times is not None:
        utc = utc_times.groupBy("encounterID").agg(*[F.max(c).alias(c) for c in utc_cols])
        rows = rows.join(utc, "encounterID", "left")
    else:
        rows = rows.select("*", *[F.lit(None).cast("timestamp_ntz").alias(c) for c in utc_cols])
    if status_log is not None:
        # The latest entry by local log time, then UTC time.
        rows = latest_child(rows, status_log.withColumnRenamed("encId", "encounterID"), "encounterID",
                            [F.col("logDate"), F.col("UTClogDate")], ["UTClogDate"])
    else:
        rows = rows.withColumn("UTClogDate", F.lit(None).cast("timestamp_ntz"))
    if visit_codes is not None:
        tele = visit_codes.groupBy(F.col("CodeId").alias("encType")).agg(F.max("telemedVisit").alias("_tele"))
        rows = rows.join(small(tele), "encType", "left")
    else:
        rows = rows.withColumn("_tele", F.lit(None).cast("int"))
    if claim_insurers is not None and insurers is not None:
        # The claim's insurer at display index 1; the lowest insurer id when
        # an encounter lists several there.
        first = claim_insurers.filter(F.col("displayIndex") == 1).groupBy(
            F.col("encId").alias("encounterID")).agg(F.min("insId").alias("insId"))
        names = insurers.groupBy("insId").agg(F.min("insuranceName").alias("_insName"))
        rows = rows.join(first.join(names, "insId", "left").drop("insId"), "encounterID", "left")
    else:
        rows = rows.withColumn("_insName", F.lit(None).cast("string"))
    stamp = "MM/dd/yyyy HH:mm:ss"
    birth = parse_us_date("dob")
    doctor = F.concat(F.col("_dl"), F.lit(", "), F.col("_df"),
                      F.when(or_empty("_dm") != "", F.concat(F.lit(" "), F.col("_dm"))).otherwise(F.lit("")))
    return rows.select(
        F.col("encounterID").cast("string").alias("encounterId"),
        F.col("patientID").cast("string").alias("patientId"),
        F.coalesce(F.col("_tele"), F.lit(0)).cast("string").alias("telemedVisit"),
        or_empty("_insName").alias("insName"),
        F.date_format("date", "yyyy-MM-dd").alias("encDate"),
        F.coalesce(F.col("encLock"), F.lit(0)).cast("string").alias("encLock"),
        or_empty("STATUS").alias("status"),
        or_empty("VisitType").alias("visitType"),
        F.coalesce(F.concat(F.col("ulname"), F.lit(", "), F.col("ufname")), F.lit("")).alias("name"),
        or_empty("preferredname").alias("preferredName"),
        or_empty("reason").alias("reason"),
        F.coalesce(time_of_day("startTime"), F.lit("")).alias("time"),
        or_empty("roomNo").alias("room"),
        F.lower(or_empty("sex")).alias("sex"),
        or_empty("_code").alias("providercode"),
        us_date_text(birth).alias("dob"),
        age_text(completed_years(birth, as_of)).alias("age"),
        F.coalesce(time_of_day("arrivedTime"), F.lit("00:00:00")).alias("arrivedTime"),
        F.col("doctorID").cast("string").alias("doctorId"),
        F.coalesce(doctor, F.lit("")).alias("doctorName"),
        *[F.coalesce(F.date_format(c, stamp), F.lit("")).alias(c) for c in utc_cols],
        or_empty("_tz").alias("facilityTimeZone"),
        F.coalesce(F.date_format("UTClogDate", stamp), F.lit("")).alias("UTClogDate"),
        F.coalesce(time_of_day("depTime"), F.lit("00:00:00")).alias("depTime"),
        F.coalesce(F.col("facilityId"), F.lit(0)).cast("string").alias("facilityId"),
        F.coalesce(F.col("ResourceId"), F.lit(0)).cast("string").alias("ResourceId"),
        F.col("encounterID").cast("string").alias("appointmentId"))
