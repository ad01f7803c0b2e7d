"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for the batch jobs: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "dockwise", master: str | None = None) -> SparkSession:
    """A session with the recommended settings (cluster settings still win where given)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Uses ``spark.checkpoint.dir`` as configured for the cluster, else the
    folder set on the SparkContext; raises if neither is set, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return "/".join([root.rstrip("/"), *parts])
