"""Joins by time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str, span: str = "day") -> DataFrame:
    """Adds ``name``: the latest ``time`` of the events with the same ``keys`` that isn't later than the row's own.

    An event at the same instant counts. The result is NULL where there is none
    or the row has no ``time``; keys compare exactly and a missing key matches nothing.

    Both sides meet within one ``span`` of time (a unit of ``date_trunc``) and
    key, so a key with very many rows is dealt over as many groups as it has spans.
    The latest event of the spans before comes from one row per key and span.
    """
    complete = reduce(Column.__and__, (F.col(c).isNotNull() for c in (*keys, time)))
    part = F.date_trunc(span, F.col(time)).alias("_span")
    known = rows.where(complete).select(*keys, time, part, F.struct(*(c for c in rows.columns if c not in (*keys, time))).alias("_row"))
    marks = events.where(complete).select(*keys, time, part, F.lit(None).cast(known.schema["_row"].dataType).alias("_row"))
    # shuffled once: the rows and the summary of the spans read the same columns
    both = known.unionAll(marks).repartition(*keys, "_span")
    last = F.max(F.when(F.col("_row").isNull(), F.col(time)))
    # a range frame takes in the events at the same instant
    upto = Window.partitionBy(*keys, "_span").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy(*keys, "_span").agg(last.alias("_last"), F.count("_row").alias("_rows"))
    carried = spans.withColumn("_carried", F.max("_last").over(earlier)).where("_rows > 0 and _carried is not null").select(*keys, "_span", "_carried")
    found = both.withColumn("_within", last.over(upto)).where("_row is not null").join(carried, [*keys, "_span"], "left")
    return (found.select(*keys, time, "_row.*", F.coalesce("_within", "_carried").alias(name)).select(*rows.columns, name)
            .unionAll(rows.where(~complete).select("*", F.lit(None).cast("timestamp").alias(name))))
