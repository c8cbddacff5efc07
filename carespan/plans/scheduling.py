"""Provider schedules, bookings and slot availability.

A provider's schedule is a chain of effective-dated sets
(``workinghourssets``), weekday blocks of a set (``workhours``) and one
bookable slot rule per block and visit type (``visittyperules``; its ``SetId``
points at the block's ``Id``).  Bookings are encounters.  The jobs expand the
rules into dated slots for a date range, count bookings on the same grid and
match the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespan.functions.codes import not_cancelled
from carespan.functions.dates import (
    date_and_time,
    parse_us_date,
    sunday_first_weekday,
    time_of_day,
    us_date_text,
)
from carespan.functions.names import joined_name
from carespan.functions.text import code_key, or_empty
from carespan.operators.calendar import date_spine, expand_weekly
from carespan.operators.filters import day_range, effective_during, live
from carespan.operators.joins import lookup_spread, small
from carespan.operators.ranking import page

# Default search window of the slot jobs: 184 days, inclusive.
DEFAULT_START = dt.date(2026, 4, 8)
DEFAULT_END = dt.date(2026, 10, 8)
PAGE_SIZE = 100

SLOT_KEY = ["doctorId", "slotDate", "startTime", "visitKey"]


def _minutes(hhmmss: F.Column) -> F.Column:
    return F.substring(hhmmss, 1, 2).cast("int") * 60 + F.substring(hhmmss, 4, 2).cast("int")


def expand_schedule(spark: SparkSession, sets: DataFrame, blocks: DataFrame, rules: DataFrame,
                    start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Every live slot rule once per matching date of the range.

    Sets must have DeleteFlag exactly 0 and overlap the range; a rule yields
    a row for each date whose weekday equals its block's weekday and that
    lies inside its set's dates.  A rule is one slot, never cut shorter.
    Rows equal in every column appear once: of rules that differ only in
    their dates, each yields the days that earlier ones leave open.

    The rules are few next to the dated rows, so they are spread over all
    shuffle partitions by provider and start time before they are expanded.
    """
    live_sets = effective_during(live(sets, "DeleteFlag", null_is_live=False),
                                 "StartDate", "EndDate", start, end)
    chain = (rules.select(F.col("SetId").alias("blockId"), F.trim("VisitTypeId").alias("visitTypeId"),
                          time_of_day("StartTime").alias("startTime"), time_of_day("EndTime").alias("endTime"),
                          "TotalVisits")
             .join(blocks.select(F.col("Id").alias("blockId"), "SetId", "Weekday",
                                 F.coalesce("facilityId", F.lit(0)).alias("schedFacilityId")), "blockId", "inner")
             .join(live_sets.select("SetId", F.col("UserId").alias("doctorId"), "StartDate", "EndDate"),
                   "SetId", "inner"))
    # A plain count of partitions is kept as it is; by their size they would be merged.
    spread = chain.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doctorId", "startTime")
    slot = ["doctorId", "visitTypeId", "startTime", "endTime", "TotalVisits", "schedFacilityId"]
    earlier = (Window.partitionBy(*slot, "Weekday").orderBy("StartDate")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.max(F.coalesce("EndDate", F.lit(end))).over(earlier)
    apart = spread.withColumn("_from", F.greatest("StartDate", F.date_add(covered, 1)))
    dated = expand_weekly(apart, date_spine(spark, start, end), "Weekday", "_from", "EndDate")
    return dated.select("doctorId", F.col("day").alias("slotDate"), "visitTypeId", "startTime", "endTime",
                        "TotalVisits", "schedFacilityId")


def booking_groups(enc: DataFrame, start: dt.date = DEFAULT_START,
                   end: dt.date = DEFAULT_END) -> DataFrame:
    """Live, uncancelled bookings per provider, day, start time and visit type.

    The visit type is compared trimmed and case-blind with NULL equal to '';
    the group shows its smallest trimmed spelling.  The first booking is the
    lowest encounter id.  Everything is one aggregate with map-side combining.
    """
    bookings = (enc.filter((F.col("deleteFlag") == 0) & day_range("date", start, end)
                           & not_cancelled("STATUS"))
                .select(F.col("doctorID").alias("doctorId"),
                        F.to_date("date").alias("bookDate"),
                        time_of_day("startTime").alias("startTime"),
                        code_key("VisitType").alias("visitKey"),
                        F.coalesce(F.trim("VisitType"), F.lit("")).alias("visitForm"),
                        "encounterID", "patientID", "facilityId"))
    grouped = bookings.groupBy("doctorId", "bookDate", "startTime", "visitKey").agg(
        F.min("visitForm").alias("visitTypeId"),
        F.count(F.lit(1)).alias("bookedCount"),
        F.min(F.struct("encounterID", "patientID", "facilityId")).alias("first"))
    return grouped.select(
        "doctorId", "bookDate", "startTime", "visitKey", "visitTypeId", "bookedCount",
        F.col("first.encounterID").alias("firstEncounterId"),
        F.col("first.patientID").alias("firstPatientId"),
        F.coalesce(F.col("first.facilityId"), F.lit(0)).alias("firstFacilityId"))


BOOKING_COLUMNS = ["doctorId", "bookDate", "startTime", "visitTypeId", "bookedCount",
                   "firstEncounterId", "firstPatientId", "firstFacilityId"]


def booking_counts(enc: DataFrame, start: dt.date = DEFAULT_START,
                   end: dt.date = DEFAULT_END) -> DataFrame:
    return booking_groups(enc, start, end).select(*BOOKING_COLUMNS)


def _slot_keys(slots: DataFrame) -> DataFrame:
    return slots.withColumn("visitKey", code_key("visitTypeId"))


def _booking_keys(groups: DataFrame) -> DataFrame:
    return groups.withColumnRenamed("bookDate", "slotDate")


SLOT_COLUMNS = ["doctorId", "doctorName", "slotDate", "start", "end", "visitTypeId", "facilityId",
                "facilityName", "TotalVisits", "bookedCount", "totalVisit", "free", "slotStatus",
                "nWeekDay", "size", "encounterId", "patId"]


def slot_availability(slots: DataFrame, groups: DataFrame, doctors: DataFrame,
                      facilities: DataFrame) -> DataFrame:
    """Dated slots with their booking group, remaining capacity and status.

    A slot matches the group with the same provider, date, start time and
    case-blind visit type (NULL equal to '').  Slots sharing that key share
    the group.  The booking's facility beats the schedule's; zero means unset.
    """
    matched = _slot_keys(slots).join(
        _booking_keys(groups).drop("visitTypeId"), SLOT_KEY, "left")
    booked = F.coalesce("bookedCount", F.lit(0)).cast("long")
    facility = (F.when(F.coalesce("firstFacilityId", F.lit(0)) != 0, F.col("firstFacilityId"))
                 .when(F.col("schedFacilityId") != 0, F.col("schedFacilityId")))
    enriched = matched.select(
        "*", booked.alias("booked"), facility.alias("facilityKey"))
    names = live(facilities, "DeleteFlag", null_is_live=False).select(
        F.col("Id").alias("facilityKey"), F.col("Name").alias("facilityName"))
    docs = doctors.select(F.col("doctorID").alias("doctorId"), F.col("PrintName").alias("doctorName"))
    joined = (enriched.join(small(names), "facilityKey", "left")
                      .join(docs, "doctorId", "left"))
    status = (F.when(F.col("booked") == 0, F.lit("FREE"))
               .when(F.col("booked") < F.col("TotalVisits"), F.lit("PARTIAL"))
               .otherwise(F.lit("BOOKED")))
    return joined.select(
        "doctorId",
        F.coalesce("doctorName", F.lit("")).alias("doctorName"),
        "slotDate",
        date_and_time("slotDate", "startTime").alias("start"),
        date_and_time("slotDate", "endTime").alias("end"),
        F.coalesce("visitTypeId", F.lit("")).alias("visitTypeId"),
        F.col("facilityKey").cast("string").alias("facilityId"),
        F.coalesce("facilityName", F.lit("")).alias("facilityName"),
        "TotalVisits",
        F.col("booked").alias("bookedCount"),
        (F.col("TotalVisits") - F.col("booked")).alias("totalVisit"),
        F.when(F.col("booked") == 0, 1).otherwise(0).alias("free"),
        status.alias("slotStatus"),
        sunday_first_weekday("slotDate").alias("nWeekDay"),
        (_minutes(F.col("endTime")) - _minutes(F.col("startTime"))).alias("size"),
        F.when(F.col("firstEncounterId").isNotNull(),
               F.concat(F.lit("ENC-"), F.col("firstEncounterId").cast("string")))
         .otherwise(F.lit("")).alias("encounterId"),
        F.coalesce(F.col("firstPatientId").cast("string"), F.lit("")).alias("patId"),
    )


def slot_booking_details(slots: DataFrame, groups: DataFrame, enc: DataFrame, users: DataFrame,
                         start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Every booked slot with the patient, contact data, reason and status of
    the first booking of its group.

    The encounter and the patient are looked up once per booking group, before
    the groups are matched to slots, which may share one.  ``start`` and
    ``end`` are the range of the slots and groups.
    """
    visit = enc.where(day_range("date", start, end)).select(
        F.col("encounterID").alias("firstEncounterId"), "reason", F.col("STATUS").alias("status"), "generalNotes",
        F.when(F.col("newPt") == 1, F.lit("Y")).otherwise(F.lit("N")).alias("newPt"),
        F.coalesce("ResourceId", "doctorID").alias("resources"))
    person = users.select(
        F.col("uid").alias("firstPatientId"), joined_name("ulname", "ufname", "uminitial", "suffix").alias("patName"),
        us_date_text(parse_us_date("dob")).alias("dob"), F.col("uemail").alias("email"),
        F.col("umobileno").alias("cellphoneNo"), "upPhone")
    bookings = lookup_spread(groups.join(visit, "firstEncounterId"), person, "firstPatientId")
    matched = _slot_keys(slots).join(_booking_keys(bookings).drop("visitTypeId"), SLOT_KEY)
    return matched.select(
        "doctorId", "slotDate", date_and_time("slotDate", "startTime").alias("start"),
        or_empty("visitTypeId").alias("visitTypeId"), "bookedCount",
        F.concat(F.lit("ENC-"), F.col("firstEncounterId").cast("string")).alias("encounterId"),
        F.col("firstPatientId").alias("patId"),
        *[or_empty(c).alias(c) for c in ("patName", "dob", "email", "cellphoneNo", "upPhone", "reason", "status",
                                         "generalNotes")],
        "newPt", "resources")


PAGE_COLUMNS = ["doctorId", "pageRank", "slotDate", "start", "end", "visitTypeId", "facilityId",
                "TotalVisits", "bookedCount", "totalVisit", "free", "slotStatus", "encounterId",
                "patId"]


def slot_search_page(availability: DataFrame, page_size: int = PAGE_SIZE, offset: int = 0) -> DataFrame:
    """The first page of every provider's slot search.

    Order within a provider: date, start, case-blind visit type, end,
    capacity, facility (NULL first), then the remaining columns.  The per
    provider limit runs as a group limit before the shuffle, so a provider
    with a very long schedule sends only one page per map task.
    """
    order = [F.col("slotDate"), F.col("start"), F.lower("visitTypeId"), F.col("end").asc_nulls_first(),
             F.col("TotalVisits").asc_nulls_first(), F.col("facilityId").asc_nulls_first(),
             F.col("visitTypeId"), F.col("bookedCount"), F.col("slotStatus"),
             F.col("encounterId"), F.col("patId")]
    ranked = page(availability, order, offset, page_size, per="doctorId", name="pageRank")
    return ranked.select(*PAGE_COLUMNS)


def provider_utilization(availability: DataFrame) -> DataFrame:
    """Daily slot supply and demand per provider."""
    return availability.groupBy("doctorId", "slotDate").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum(F.coalesce("TotalVisits", F.lit(0))).cast("long").alias("capacity"),
        F.sum("bookedCount").cast("long").alias("booked"),
        F.count_if(F.col("slotStatus") == "FREE").alias("freeSlots"),
        F.count_if(F.col("slotStatus") == "PARTIAL").alias("partialSlots"),
        F.count_if(F.col("slotStatus") == "BOOKED").alias("fullSlots"))


def unmatched_bookings(groups: DataFrame, slots: DataFrame) -> DataFrame:
    """Booking groups that no slot matches (off-grid times, unscheduled days,
    unknown visit types).  A NULL start time never matches."""
    keys = _slot_keys(slots).select(*SLOT_KEY).distinct()
    return (_booking_keys(groups).join(keys, SLOT_KEY, "left_anti")
            .select("doctorId", F.col("slotDate").alias("bookDate"), "startTime", "visitTypeId",
                    "bookedCount", "firstEncounterId"))


def slot_rule_collisions(slots: DataFrame) -> DataFrame:
    """Slot rows sharing provider, date, start time and case-blind visit
    type, which therefore share one booking group.

    Sets of the few values in a group are counted, as several distinct counts
    would copy every slot row for each of them."""
    grouped = _slot_keys(slots).groupBy(*SLOT_KEY).agg(
        F.min(F.coalesce("visitTypeId", F.lit(""))).alias("visitTypeId"),
        F.count(F.lit(1)).alias("slotRows"),
        F.size(F.collect_set("endTime")).cast("long").alias("distinctEnds"),
        F.size(F.collect_set("schedFacilityId")).cast("long").alias("distinctFacilities"))
    return (grouped.filter(F.col("slotRows") > 1)
            .select("doctorId", "slotDate", "startTime", "visitTypeId", "slotRows", "distinctEnds",
                    "distinctFacilities"))


def facility_day_load(enc: DataFrame, facilities: DataFrame) -> DataFrame:
    """Live, uncancelled visits per facility and day over the whole history,
    with distinct patients (unset 0 excluded) and providers."""
    visits = (enc.filter((F.col("deleteFlag") == 0) & F.col("date").isNotNull()
                         & not_cancelled("STATUS"))
              .select(F.coalesce("facilityId", F.lit(0)).alias("facilityId"),
                      F.to_date("date").alias("visitDate"), "patientID", "doctorID"))
    load = visits.groupBy("facilityId", "visitDate").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct(F.when(F.col("patientID") != 0, F.col("patientID"))).alias("patients"),
        F.countDistinct("doctorID").alias("providers"))
    names = live(facilities, "DeleteFlag", null_is_live=False).select(
        F.col("Id").alias("facilityId"), F.col("Name").alias("facilityName"))
    return (load.join(small(names), "facilityId", "left")
            .select("facilityId", "visitDate", F.coalesce("facilityName", F.lit("")).alias("facilityName"),
                    "visits", "patients", "providers"))


def no_show_rates(enc: DataFrame) -> DataFrame:
    """Appointment outcomes per provider and month over live encounters:
    appointments with a status, no-shows (NS), cancellations (any status
    starting with CAN, case-blind), reschedules (R/S), arrivals (ARR or
    CHK) and the no-show share.  Statuses are compared trimmed and
    case-blind.  One aggregate with map-side combining per (provider, month).
    """
    status = F.upper(F.trim("STATUS"))
    rows = live(enc, "deleteFlag").filter(F.col("date").isNotNull() & F.col("STATUS").isNotNull())
    grouped = rows.groupBy(F.col("doctorID").alias("doctorId"),
                           F.trunc(F.to_date("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(status == "NS").alias("noShows"),
        F.count_if(status.startswith("CAN")).alias("cancelled"),
        F.count_if(status == "R/S").alias("rescheduled"),
        F.count_if(status.isin("ARR", "CHK")).alias("arrived"))
    return grouped.withColumn("noShowRate", F.round(F.col("noShows") / F.col("appointments"), 4))
