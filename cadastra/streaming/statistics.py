"""Load statistics of the warehouse, kept up to date from one day to the next.

Each run adds the days that have arrived since the last one. It reads those
days' rows and a small stored summary: exact counts and bounds, a HyperLogLog
sketch of the tables seen, and a KLL sketch of the rows loaded. Both sketches
can be merged, so nothing older is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sinks import OutputStore

#: Sketch sizes: distinct counts within about 1% (2^14 registers), ranks within about 0.3%.
REGISTERS, LEVEL = 14, 1000
TOTALS = ["loads_to_date", "first_refresh", "last_refresh", "seen", "sizes"]


def day_summaries(log: DataFrame) -> DataFrame:
    """One row per UTC day of arrival: exact counts and bounds, and the day's sketches. A row that the log repeats counts once."""
    rows = log.dropDuplicates(["log_id"]).withColumn("day", F.to_date("logged_at"))
    table = F.to_json(F.struct("db_nm", "schema_nm", "table_nm"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("loads"), F.min("ts_refresh").alias("first_refresh"), F.max("ts_refresh").alias("last_refresh"),
        F.hll_sketch_agg(table, REGISTERS).alias("seen"), F.kll_sketch_agg_bigint("rows_loaded", LEVEL).alias("sizes"))


def add_days(days: DataFrame, before: DataFrame | None) -> DataFrame:
    """Statistics to date for each of ``days``, continued from ``before``: the last stored row, or None at the start.

    Days are few and their summaries small, so one task runs through them in order.
    """
    upto = W.orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow)
    steps = days.withColumn("loads_to_date", F.col("loads"))
    if before is not None:
        steps = steps.unionByName(before.withColumn("loads", F.lit(None).cast("bigint")))
    return steps.select(
        "day", "loads", F.sum("loads_to_date").over(upto).alias("loads_to_date"), F.min("first_refresh").over(upto).alias("first_refresh"),
        F.max("last_refresh").over(upto).alias("last_refresh"), F.hll_union_agg("seen").over(upto).alias("seen"),
        F.kll_merge_agg_bigint("sizes").over(upto).alias("sizes")).where("loads is not null")


def readable(stored: DataFrame) -> DataFrame:
    """The statistics without their sketches."""
    median = F.when(F.kll_sketch_get_n_bigint("sizes") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(0.5)))
    return stored.select("day", "loads", "loads_to_date", "first_refresh", "last_refresh", F.hll_sketch_estimate("seen").alias("tables"), median.cast("double").alias("median_rows"))


def update_statistics(spark: SparkSession, log: DataFrame, store: OutputStore, name: str = "refresh_statistics") -> DataFrame:
    """Add the days of ``log`` that are later than the last stored one, and return the statistics of all days.

    Each run writes its days as one more version of ``name``; stored days never
    change. Rows that arrive for a stored day are not looked at: a day is added when it is over.
    """
    stored = store.read_all(name)
    last = stored.orderBy(F.col("day").desc()).limit(1).select("day", *TOTALS) if stored is not None else None
    newest = last.first() if last is not None else None
    new = log.where(F.to_date("logged_at") > F.lit(newest.day)) if newest else log
    store.write_parquet(name, add_days(day_summaries(new), last if newest else None))
    return readable(store.read_all(name))
