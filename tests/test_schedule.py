"""Expansion of weekly slot rules: rules that overlap, and how the work is
spread.  All values are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from carespan.plans import scheduling
from carespan.sources.schemas import SOURCE_SCHEMAS

NINE, TEN = dt.datetime(1900, 1, 1, 9), dt.datetime(1900, 1, 1, 10)
START, END = dt.date(2026, 6, 1), dt.date(2026, 6, 30)  # Mondays: 1, 8, 15, 22 and 29


def table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def expand(spark, sets, end_times=(TEN,)):
    """Slots of sets (provider, first day, last day) that share one Monday rule."""
    sets = [{"SetId": i, "UserId": user, "DeleteFlag": 0, "StartDate": first, "EndDate": last}
            for i, (user, first, last) in enumerate(sets)]
    blocks = [{"Id": s["SetId"], "SetId": s["SetId"], "facilityId": 1, "Weekday": 1} for s in sets]
    rules = [{"SetId": s["SetId"], "VisitTypeId": "FU", "StartTime": NINE, "EndTime": until, "TotalVisits": 1}
             for s in sets for until in end_times]
    return scheduling.expand_schedule(spark, table(spark, "workinghourssets", sets), table(spark, "workhours", blocks),
                                      table(spark, "visittyperules", rules), START, END)


def test_overlapping_sets_yield_each_day_once(spark):
    def day(number):
        return dt.date(2026, 6, number)

    slots = expand(spark, [
        (1, day(1), day(20)), (1, day(5), day(9)), (1, day(8), day(22)), (1, day(8), day(22)),
        (2, day(1), day(2)), (2, day(20), None), (2, day(25), day(30)),
        (3, day(9), day(3)), (3, day(7), day(9))])
    found = sorted((r.doctorId, r.slotDate.day) for r in slots.collect())
    assert found == [(1, 1), (1, 8), (1, 15), (1, 22), (2, 1), (2, 22), (2, 29), (3, 8)]


def test_few_rules_are_expanded_in_many_tasks(spark):
    slots = expand(spark, [(user, START, None) for user in range(1, 201)], (TEN, NINE))
    tasks = slots.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 2000
    collisions = scheduling.slot_rule_collisions(slots)
    assert collisions.groupBy("slotRows", "distinctEnds", "distinctFacilities").count().collect() == [(2, 2, 1, 1000)]
    assert collisions.groupBy(F.spark_partition_id()).count().count() > 4
