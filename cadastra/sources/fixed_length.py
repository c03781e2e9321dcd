"""Fixed-length record files (no separators) to a ``(rec_id, file_name, rec)`` DataFrame.

Files are split by record length across tasks (Hadoop's fixed-length input
format), so one large extract is read in parallel. The bytes go straight into
the DataFrame; no record passes through Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Files under ``path`` (a file, a folder or a glob), by name; metadata only."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.globStatus(p) or []:
        if st.isDirectory():
            out += [s.getPath().toString() for s in fs.listStatus(st.getPath())
                    if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
        else:
            out.append(st.getPath().toString())
    return sorted(out)


def read_fixed_length(spark: SparkSession, path: str, record_length: int) -> DataFrame:
    """Records of ``record_length`` bytes from every file under ``path``.

    ``rec_id`` is unique and stable for the same files (partition index and
    position), so a recomputed partition gets the same ids.
    """
    files = list_files(spark, path)
    if not files:
        raise FileNotFoundError(path)
    context, binary = spark.sparkContext._jsc.sc(), spark.sparkContext._jvm.org.apache.spark.sql.Encoders.BINARY()
    parts = []
    for f in files:
        records = spark._jsparkSession.createDataset(context.binaryRecords(f, record_length, context.hadoopConfiguration()), binary)
        parts.append(DataFrame(records.toDF(), spark).select(F.col("value").alias("rec"), F.lit(f.rsplit("/", 1)[-1]).alias("file_name")))
    df = reduce(DataFrame.unionAll, parts)
    return df.select(F.monotonically_increasing_id().alias("rec_id"), "file_name", "rec")
