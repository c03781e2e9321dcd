"""Streaming jobs over the warehouse load log.

Both jobs read the log with Structured Streaming, keep their progress in a
checkpoint under the shared folder, and write their result through
``foreachBatch`` with idempotent, batch-numbered commits, so a stopped job
resumes where it left off and a replayed micro-batch is not applied twice.

* ``stream_latest_refresh``: latest production load per table, maintained as
  a streaming aggregation with no watermark (a late row can still win), upserted
  by key into a result table.
* ``stream_incremental_load``: every distinct log row appended once to a
  history table, merged by ``log_id``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.predicates import not_in_set
from ..plans.catalog import HISTORY_PROJECT, PRODUCTION_LOAD_DB
from ..sinks import OutputStore

REFRESH_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("db_nm", T.StringType()),
    T.StructField("schema_nm", T.StringType()), T.StructField("project_nm", T.StringType()),
    T.StructField("table_nm", T.StringType()), T.StructField("ts_refresh", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()), T.StructField("rows_loaded", T.LongType()),
])
LATEST_KEY = ["db_nm", "schema_nm", "table_nm"]


def _tag(source: str) -> str:
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def _attempt_dir(store: OutputStore, name: str, batch_id: int) -> str:
    """A fresh folder for one attempt at a micro-batch; a failed attempt's folder is simply ignored."""
    return f"{store.folder(name)}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"


def _committed_batches(spark: SparkSession, store: OutputStore, name: str) -> dict[int, str]:
    """Micro-batch id -> folder of its first committed attempt (one with ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store.folder(name))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    out: dict[int, str] = {}
    for st in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        p = st.getPath()
        n = p.getName()
        if st.isDirectory() and n.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.setdefault(int(n[6:18]), p.toString())
    return out


def read_log_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The log as a stream of Parquet files.

    ``source`` is a folder that receives new log files, or a single file, which
    is then watched as the only matching name in its folder. Files are taken
    oldest first.
    """
    r = spark.readStream.schema(REFRESH_LOG_SCHEMA).option("latestFirst", "false")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(source)


def latest_refresh_stream(log: DataFrame) -> DataFrame:
    """Streaming aggregation: per table the load with the greatest time, a missing time counting as latest."""
    r = log.filter((F.col("db_nm") == PRODUCTION_LOAD_DB) & not_in_set(F.col("project_nm"), [HISTORY_PROJECT]))
    order = F.struct(F.col("ts_refresh").isNull().alias("o0"), F.col("ts_refresh").alias("o1"),
                     F.col("log_id").alias("o2"))
    best = r.groupBy(*LATEST_KEY).agg(F.max_by(F.struct("project_nm", "ts_refresh"), order).alias("_b"))
    return best.select(*LATEST_KEY, F.col("_b.project_nm").alias("project_nm"),
                       F.concat(F.lit("VW_"), F.col("table_nm")).alias("fdw_name"),
                       F.col("_b.ts_refresh").alias("last_update"))


def _read_batches(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def stream_latest_refresh(spark: SparkSession, source: str, store: OutputStore | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Run the latest-refresh stream over everything available and return the upserted result table."""
    store = store or OutputStore(spark)
    name = f"refresh_latest_{_tag(source)}"
    ckpt = f"{store.root}/_streams/{name}"
    result_schema = T.StructType([
        T.StructField("db_nm", T.StringType()), T.StructField("schema_nm", T.StringType()),
        T.StructField("table_nm", T.StringType()), T.StructField("project_nm", T.StringType()),
        T.StructField("fdw_name", T.StringType()), T.StructField("last_update", T.TimestampType())])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        done = _committed_batches(spark, store, name)
        if batch_id in done:
            return
        earlier = [done[b] for b in sorted(done) if b < batch_id]
        current = _read_batches(spark, earlier[-1:], result_schema)
        names = result_schema.fieldNames()
        values = F.struct(*(n for n in names if n not in LATEST_KEY))
        # each row of the batch replaces its key's row; the batch is read once
        both = (current.select(*LATEST_KEY, values.alias("v"), F.lit(False).alias("new"))
                .union(batch.select(*LATEST_KEY, values.alias("v"), F.lit(True).alias("new"))))
        merged = both.groupBy(*LATEST_KEY).agg(F.max_by("v", "new").alias("v")).select(*LATEST_KEY, "v.*").select(*names)
        merged.write.mode("errorifexists").parquet(_attempt_dir(store, name, batch_id))

    q = (latest_refresh_stream(read_log_stream(spark, source, max_files))
         .writeStream.outputMode("update").option("checkpointLocation", ckpt)
         .foreachBatch(upsert).trigger(availableNow=True).start())
    q.awaitTermination()
    done = _committed_batches(spark, store, name)
    return _read_batches(spark, [done[max(done)]] if done else [], result_schema)


def stream_incremental_load(spark: SparkSession, source: str, store: OutputStore | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Append new log rows to the history table once each (merge by ``log_id``); return the table."""
    store = store or OutputStore(spark)
    name = f"refresh_history_{_tag(source)}"
    ckpt = f"{store.root}/_streams/{name}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = _committed_batches(spark, store, name)
        if batch_id in done:
            return
        earlier = [done[b] for b in sorted(done) if b < batch_id]
        rows = batch.dropDuplicates(["log_id"]).persist()
        try:
            low, high = rows.agg(F.min("log_id"), F.max("log_id")).first()
            # the history is written in order of its ids, so the scan skips what lies outside this batch's range
            seen = _read_batches(spark, earlier, REFRESH_LOG_SCHEMA).select("log_id").where(F.col("log_id").between(low, high))
            new = rows.join(seen, "log_id", "left_anti")
            new.select(*REFRESH_LOG_SCHEMA.fieldNames()).sort("log_id").write.mode("errorifexists").parquet(
                _attempt_dir(store, name, batch_id))
        finally:
            rows.unpersist()

    q = (read_log_stream(spark, source, max_files).writeStream.option("checkpointLocation", ckpt)
         .foreachBatch(merge).trigger(availableNow=True).start())
    q.awaitTermination()
    done = _committed_batches(spark, store, name)
    return _read_batches(spark, [done[b] for b in sorted(done)], REFRESH_LOG_SCHEMA)
