"""Ordinals of an owner that holds most rows are complete and in order."""

import pytest
from pyspark.sql import functions as F

from carespan.operators.ranking import ordinal_within


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_owner_keeps_every_row(spark, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        row = F.col("id")
        rows = spark.range(600_000).select(
            F.when(row % 5 < 4, 0).when(row % 5000 != 4, row % 1000).alias("owner"),
            F.when(row % 7 > 0, row % 97).alias("k"), F.xxhash64(row).alias("v"), row.alias("other"))
        numbered = ordinal_within(rows, "owner", F.col("k"), [F.col("v")], descending=True)
        per_owner = numbered.groupBy("owner").agg(
            F.count("*").alias("n"), F.countDistinct("ordinal").alias("distinct"), F.max("ordinal").alias("top"))
        assert per_owner.where("n <> distinct or n <> top").count() == 0
        assert numbered.agg(F.countDistinct("other")).first()[0] == 600_000
        some = numbered.where("owner = 9 or owner is null").orderBy("owner", "ordinal").collect()
        assert [r["v"] for r in some] == [r["v"] for r in sorted(
            some, key=lambda r: (r["owner"] or 0, r["k"] is None, -(r["k"] or 0), r["v"]))]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_one_value_of_a_large_owner_is_numbered_in_many_tasks(spark, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows are few
    try:
        row = F.col("id")
        rows = spark.range(600_000).select(
            F.lit(7).alias("owner"), F.lit(1).alias("k"), F.when(row % 50 > 0, F.xxhash64(row) % 1_000_000).alias("v"), row.alias("other"))
        numbered = ordinal_within(rows, "owner", F.col("k"), [F.col("v"), F.col("other")])
        tasks = numbered.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 2 and max(r["count"] for r in tasks) < 400_000
        # The next row in order has the next number.
        found = numbered.toPandas().sort_values("ordinal")
        assert found["ordinal"].tolist() == list(range(1, 600_001))
        keys = list(zip(found["v"].notna(), found["v"].fillna(0), found["other"]))
        assert keys == sorted(keys)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
