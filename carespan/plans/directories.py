"""Directory jobs: practitioners, locations and lab panel members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespan.functions.names import directory_name
from carespan.functions.numbers import unsigned_whole_number
from carespan.functions.text import fold_key, has_text, or_empty
from carespan.operators.filters import live, require_nonblank
from carespan.operators.joins import small
from carespan.operators.ranking import display_order


def practitioner_directory(doctors: DataFrame, users: DataFrame) -> DataFrame:
    """Active providers with a print name and provider code whose person
    record is live or missing."""
    active = require_nonblank(live(doctors, "inactive"), ["PrintName", "providerCode"])
    people = users.select(
        F.col("uid").alias("doctorID"), F.lit(True).alias("_person"), "delFlag", "ulname", "ufname",
        "uminitial", "suffix", "degreeCredentials", "sex", "LANGUAGE", "uname",
        "primaryservicelocation")
    joined = active.join(people, "doctorID", "left").filter(
        F.col("_person").isNull() | (F.coalesce(F.col("delFlag"), F.lit(0)) == 0))
    return joined.select(
        F.col("doctorID").alias("id"),
        F.coalesce(directory_name("ulname", "ufname", "uminitial"), F.col("PrintName")).alias("fullname"),
        or_empty("sex").alias("sex"),
        or_empty("LANGUAGE").alias("languages"),
        or_empty("providerCode").alias("providerCode"),
        F.lit(0).alias("inactive"),
        F.coalesce(F.col("providerStatus"), F.lit(0)).alias("status"),
        or_empty("uname").alias("userName"),
        F.coalesce(F.col("primaryservicelocation"), F.lit(0)).alias("primarylocation"),
        or_empty("PrintName").alias("dbprintname"),
        unsigned_whole_number("NPI").alias("NPI"),
        F.coalesce(F.col("regp2pnpi"), F.lit(0)).alias("P2PNPI"),
        F.when(has_text("suffix"), F.col("suffix"))
         .otherwise(or_empty("degreeCredentials")).alias("Credentials"),
        or_empty("speciality").alias("Specialty"))


def location_directory(facilities: DataFrame) -> DataFrame:
    """Live facilities with a one-line street address, in name order.

    The facility list is a fixed-size table, so one ordered window over it
    is cheap.
    """
    rows = live(facilities, "DeleteFlag", null_is_live=False)
    address = F.trim(F.concat(
        or_empty("AddressLine1"),
        F.when(has_text("AddressLine2"), F.concat(F.lit(" "), F.col("AddressLine2"))).otherwise(F.lit(""))))
    order = Window.orderBy(fold_key("Name").asc_nulls_first(), F.col("Id"))
    return rows.select(
        F.col("Id").alias("id"), F.col("Name").alias("name"), address.alias("address"),
        F.col("City").alias("city"), F.col("State").alias("state"), F.col("Zip").alias("zip"),
        F.col("POS").alias("pos"), F.row_number().over(order).alias("ordinal"))


def panel_members(itemdict: DataFrame) -> DataFrame:
    """Each lab panel's live member tests in display order (one level)."""
    members = live(itemdict, "deleteFlag").filter(F.col("parentID") > 0).select(
        F.col("parentID").alias("panelId"), F.col("itemID").alias("itemId"), "itemName",
        "displayIndex")
    panels = itemdict.select(F.col("itemID").alias("panelId"), F.col("itemName").alias("panelName"))
    joined = members.join(small(panels), "panelId", "left")
    return display_order(joined, "panelId", "displayIndex", ["itemId"]).select(
        "panelId", "itemId", "itemName", "displayIndex", "panelName", "ordinal")
