"""Versioned outputs: every write goes to a new folder, readers take the newest committed one.

A run never deletes or overwrites the previous run's output, so a job that
fails half-way leaves the last good version readable (Spark writes
``_SUCCESS`` only when a job commits). Works on any Hadoop file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from .session import output_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


class OutputStore:
    """Named outputs under one root folder, each kept as committed versions."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version(self, name: str) -> str:
        stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        return f"{self.folder(name)}/v={stamp}"

    def latest(self, name: str) -> str | None:
        v = _versions(self.spark, self.folder(name))
        return v[-1] if v else None

    def write_parquet(self, name: str, df: DataFrame) -> str:
        path = self.new_version(name)
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_csv(self, name: str, df: DataFrame, null_value: str = "") -> str:
        """CSV with a header; ``null_value`` is how a missing value is written.

        One file per partition, never funnelled through a single task. A sorted
        input (the numbered exports) is written as part files in sort order, so
        reading the parts by name gives the rows in order.
        """
        path = self.new_version(name)
        (df.write.mode("errorifexists").option("header", True)
            .option("nullValue", null_value).option("emptyValue", '""').option("escape", '"').csv(path))
        return path

    def read_parquet(self, name: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no committed output named {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def read_all(self, name: str) -> DataFrame | None:
        """All committed versions of ``name`` together, for outputs that each run adds to; None before the first."""
        paths = _versions(self.spark, self.folder(name))
        return self.spark.read.parquet(*paths) if paths else None

    def save_and_reload(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back (cuts lineage)."""
        path = self.write_parquet(name, df)
        return self.spark.read.parquet(path)
