"""The first diagnosis of an encounter and its code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.functions.text import fold_key, has_text
from carespan.operators.filters import live
from carespan.operators.joins import small


def item_codes(itemdict: DataFrame, codes: DataFrame) -> DataFrame:
    """Name and code of every diagnosis item, resolved once per item.

    The code table's row of the item's own id comes first, then its row of the
    same name (the one with the lowest id), then the dictionary's name.
    """
    own = codes.select("itemId", F.col("itemName").alias("_ownName"), F.col("code").alias("_ownCode"))
    by_name = (codes.where(F.col("itemName").isNotNull()).groupBy(fold_key("itemName").alias("_key"))
               .agg(F.min(F.struct("itemId", "itemName", "code")).alias("_named")))
    items = itemdict.select(F.col("itemID").alias("itemId"), "itemName", fold_key("itemName").alias("_key"))
    named = items.join(small(by_name), "_key", "left").drop("_key")
    return named.join(own, "itemId", "full").select(
        "itemId", F.coalesce("_ownName", "_named.itemName", "itemName").alias("_name"),
        F.coalesce("_ownCode", "_named.code").alias("_code"))


def encounter_diagnosis_codes(diagnosis: DataFrame, itemdict: DataFrame, codes: DataFrame,
                              code_map: DataFrame) -> DataFrame:
    """First diagnosis of every diagnosed encounter, with name and code.

    The code comes from the code table, by id or by name, else from the latest
    live code recorded for this encounter and item.
    """
    order = F.struct(F.coalesce("displayIndex", F.lit(9999)).alias("index"), "SlNo", "ItemId")
    first = (diagnosis.groupBy(F.col("EncounterId").alias("encounterId")).agg(F.min(order).alias("_first"))
             .select("encounterId", F.col("_first.ItemId").alias("itemId")))
    recorded = (live(code_map, "deleteFlag").where(has_text("diagnosisCode"))
                .groupBy("encounterId", F.col("diagnosisItemId").alias("itemId"))
                .agg(F.max(F.struct("Id", "diagnosisCode")).alias("_recorded")))
    rows = first.join(small(item_codes(itemdict, codes)), "itemId", "left").join(
        recorded, ["encounterId", "itemId"], "left")
    return rows.select("encounterId", "itemId", F.coalesce("_name", F.lit("")).alias("dxName"),
                       F.coalesce("_code", "_recorded.diagnosisCode", F.lit("")).alias("dxCode"))
