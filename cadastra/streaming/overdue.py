"""Warehouse tables that go without a production load for too long, watched while the load log streams in.

What is kept between micro-batches is small: for each table its runs, the spans
of time in which one load followed the other within the limit. A load inside a
run changes nothing; one outside extends a run, joins two or starts a new one.
So rows may come as late as they like, and the log is never read again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.predicates import not_in_set
from ..plans.catalog import HISTORY_PROJECT, PRODUCTION_LOAD_DB
from ..sinks import OutputStore
from .refresh_log import _attempt_dir, _committed_batches, _read_batches, _tag, read_log_stream

TABLE = ["schema_nm", "table_nm"]
#: One row per run: first and last load, and the micro-batch that reported the silence after it, if any did.
RUNS = "schema_nm string, table_nm string, first_load timestamp, last_load timestamp, reported_in bigint"
LIMIT = timedelta(days=7)


def load_runs(log: DataFrame, limit: timedelta) -> DataFrame:
    """Production loads of ``log``, those of one table and one span as long as ``limit`` put together.

    They are less than the limit apart, so they are of one run. This is an aggregation
    with a partial step, which reduces a busy table before the shuffle.
    """
    loads = log.where((F.col("db_nm") == PRODUCTION_LOAD_DB) & not_in_set(F.col("project_nm"), [HISTORY_PROJECT]) & F.col("ts_refresh").isNotNull())
    span = F.floor(F.unix_micros("ts_refresh") / F.lit(limit // timedelta(microseconds=1)))
    return (loads.groupBy(*TABLE, span.alias("span")).agg(F.min("ts_refresh").alias("first_load"), F.max("ts_refresh").alias("last_load"))
            .select(*TABLE, "first_load", "last_load", F.lit(None).cast("bigint").alias("reported_in")))


def joined_runs(runs: DataFrame, limit: timedelta) -> DataFrame:
    """Runs of a table that overlap or lie within ``limit`` of each other, made one."""
    along = W.partitionBy(*TABLE).orderBy("first_load", "last_load")
    before = F.max("last_load").over(along.rowsBetween(W.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_load") > before + F.lit(limit), F.lit(True))
    numbered = runs.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(along.rowsBetween(W.unboundedPreceding, 0)))
    # a report holds as long as its run still ends with the same load
    return numbered.groupBy(*TABLE, "run").agg(
        F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"),
        F.max_by("reported_in", F.struct("last_load", F.col("reported_in").isNotNull())).alias("reported_in")).drop("run")


def silences(runs: DataFrame, limit: timedelta) -> DataFrame:
    """Adds ``next_load``, and ``overdue``: whether the silence after the run is longer than ``limit``.

    Between two runs it always is. After a table's last run it lasts up to the newest load of all tables.
    """
    newest = F.lit(runs.agg(F.max("last_load")).first()[0]).cast("timestamp")
    following = runs.withColumn("next_load", F.lead("first_load").over(W.partitionBy(*TABLE).orderBy("first_load")))
    return following.withColumn("overdue", F.coalesce("next_load", newest) > F.col("last_load") + F.lit(limit))


def watch_loads(spark: SparkSession, source: str, limit: timedelta = LIMIT, store: OutputStore | None = None, max_files: int | None = None) -> DataFrame:
    """Run the watch over everything that has arrived at ``source``; returns all silences longer than ``limit``.

    One row per table and silence: ``last_load`` before it and ``next_load`` after it,
    null if there is none yet. Each micro-batch writes the runs together with what it
    reports (:func:`new_reports`) in one commit, so a stopped watch goes on without
    losing or repeating a report.
    """
    store = store or OutputStore(spark)
    name = watch_name(source, limit)

    def follow(batch: DataFrame, batch_id: int) -> None:
        done = _committed_batches(spark, store, name)
        if batch_id in done:
            return
        earlier = [done[b] for b in sorted(done) if b < batch_id]
        runs = joined_runs(_read_batches(spark, earlier[-1:], RUNS).unionByName(load_runs(batch, limit)), limit).persist()
        try:
            now = F.coalesce("reported_in", F.when(F.col("overdue"), F.lit(batch_id)))
            silences(runs, limit).select(*TABLE, "first_load", "last_load", now.cast("bigint").alias("reported_in")).write.mode("errorifexists").parquet(
                _attempt_dir(store, name, batch_id))
        finally:
            runs.unpersist()

    (read_log_stream(spark, source, max_files).writeStream.option("checkpointLocation", f"{store.root}/_streams/{name}")
     .foreachBatch(follow).trigger(availableNow=True).start().awaitTermination())
    done = _committed_batches(spark, store, name)
    return silences(_read_batches(spark, [done[max(done)]] if done else [], RUNS), limit).where("overdue").select(*TABLE, "last_load", "next_load")


def watch_name(source: str, limit: timedelta) -> str:
    return f"overdue_loads_{_tag(f'{source} {limit}')}"


def new_reports(spark: SparkSession, store: OutputStore, source: str, batch_id: int, limit: timedelta = LIMIT) -> DataFrame:
    """Tables that micro-batch ``batch_id`` found overdue and no earlier one had reported, with their last load."""
    name = watch_name(source, limit)
    done = _committed_batches(spark, store, name)
    return _read_batches(spark, [done[batch_id]] if batch_id in done else [], RUNS).where(F.col("reported_in") == batch_id).select(*TABLE, "last_load")
