"""Waiting times of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespan.operators.filters import live


def visit_wait_times(enc: DataFrame, utc_times: DataFrame) -> DataFrame:
    """Minutes from arrival to room per facility and month of arrival.

    Counts live encounters with both times in order.  The median and the 90th
    percentile are the smallest waits that as many visits do not exceed; they
    are exact and come from counts per wait, so a busy facility is never sorted
    visit by visit.
    """
    visits = live(enc, "deleteFlag").select("encounterID", F.coalesce("facilityId", F.lit(0)).alias("facilityId"))
    times = utc_times.where("UTCTimeIn >= UTCArrTime").select(
        "encounterID", F.date_format("UTCArrTime", "yyyy-MM").alias("month"),
        F.timestamp_diff("MICROSECOND", F.col("UTCArrTime"), F.col("UTCTimeIn")).alias("wait"))
    group = ["facilityId", "month"]
    counts = times.join(visits, "encounterID").groupBy(*group, "wait").agg(F.count(F.lit(1)).alias("n"))
    reach = F.sum("n").over(Window.partitionBy(*group).orderBy("wait"))
    total = F.sum("n").over(Window.partitionBy(*group))
    minutes = F.col("wait") / 60_000_000
    ranked = counts.select(*group, "n", minutes.alias("wait"), reach.alias("reach"), total.alias("total"))

    def percentile(share: int):
        return F.min(F.when(F.col("reach") * 100 >= F.col("total") * share, F.col("wait")))

    return ranked.groupBy(*group).agg(
        F.sum("n").alias("visits"), (F.sum(F.col("wait") * F.col("n")) / F.sum("n")).alias("meanWait"),
        percentile(50).alias("medianWait"), percentile(90).alias("p90Wait"))
