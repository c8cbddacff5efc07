"""Session settings that the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job is written for.  Adaptive execution re-plans joins from
# runtime sizes (a small side becomes a broadcast only once its real size is
# known), coalesces small shuffle partitions and splits skewed join
# partitions, which matters because a few providers and one facility carry a
# large share of all encounters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "carespan", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    Jobs that must cut lineage or keep streaming state write there, never to
    a machine-local folder.  The location comes from ``spark.checkpoint.dir``;
    the job fails when the cluster names none.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared scratch folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
