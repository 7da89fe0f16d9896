"""Spark settings the plans in this library are designed around.

`configure(builder)` applies them to a `SparkSession.Builder` without overriding
anything the caller set explicitly afterwards. Sizes are for large clusters: adaptive
execution coalesces small shuffle partitions back down, so the high initial partition
count costs little on small inputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    # Dates and export times are interpreted in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small partitions, split skewed join partitions,
    # switch a sort-merge join to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Broadcast only sides Spark has measured as small.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Scan splits sized for executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2048",
}


def configure(builder: SparkSession.Builder, overrides: dict | None = None) -> SparkSession.Builder:
    """Applies the cluster settings (and `overrides`) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
