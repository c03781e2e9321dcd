"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "cadastra",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    On a cluster ``master`` stays ``None`` so the submit configuration wins.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``, the folder the cluster names for this.
    Only in local mode, when the setting is absent (a laptop or a test), is a
    fresh local folder created and registered; a cluster without the setting
    is an error, since a machine-local folder would not survive a lost executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder of the cluster")
        d = tempfile.mkdtemp(prefix="cadastra-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def output_root(spark: SparkSession) -> str:
    """Root of the job outputs: ``spark.cadastra.outputRoot`` or a folder under the checkpoint dir."""
    d = spark.conf.get("spark.cadastra.outputRoot", None)
    if d:
        return d.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cadastra-out"
