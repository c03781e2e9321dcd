"""Fields that moved or changed meaning from one extract file to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources.layout import Layout
from .records import PARCEL, file_date, rec

#: A sketch of this size gives ranks within about 0.3%; each distribution is then read at STEPS quantiles.
LEVEL, STEPS = 1000, 250
#: Groups of tasks whose sketches are merged first, so that no task gets those of all records of a day.
SPREAD = 64


def field_sketches(records: DataFrame, layout: Layout) -> DataFrame:
    """Per numeric field and file date: number of records, and a quantile sketch of the values that are not null."""
    fields = [f for f in layout.fields if f.kind != "char"]
    dated = records.select("rec", layout.prepare(rec()).alias("_lat"), file_date(F.col("file_name")).alias("file_date"),
                           (F.spark_partition_id() % SPREAD).alias("part")).where("file_date is not null")
    values = dated.selectExpr("file_date", "part", *[
        f"CASE WHEN octet_length(rec) >= {f.pos + f.width - 1} THEN CAST({layout.field_sql(f.name)} AS DOUBLE) END AS `{f.name}`" for f in fields])
    # all fields of a record at once: no row for each of its fields
    parts = values.groupBy("file_date", "part").agg(
        F.count(F.lit(1)).alias("records"), *[F.kll_sketch_agg_double(f"`{f.name}`", LEVEL).alias(f.name) for f in fields])
    rows = F.array(*[F.struct(F.lit(f.name).alias("field"), F.col(f"`{f.name}`").alias("sketch")) for f in fields])
    return (parts.select("file_date", "records", F.inline(rows)).groupBy("field", "file_date")
            .agg(F.sum("records").alias("records"), F.kll_merge_agg_double("sketch").alias("sketch")))


def extract_field_drift(records: DataFrame, layout: Layout = PARCEL) -> DataFrame:
    """How far each numeric field's values are distributed otherwise than in the file date before.

    All records are read by the current ``layout``, so a field that stood elsewhere
    shows as a jump. ``distance`` is the largest difference between the two
    dates' shares of records with a value up to some number, nulls counting as
    smaller than every number. It may be off by about 0.01; ``records`` and
    ``nulls`` are exact. A field that reaches beyond a record's end is null.
    """
    known = F.kll_sketch_get_n_double("sketch")
    ranks = F.array(*[F.lit((i + 1) / STEPS) for i in range(STEPS)])
    steps = (field_sketches(records, layout).withColumn("nulls", F.col("records") - known)
             .withColumn("values", F.when(known > 0, F.kll_sketch_get_quantile_double("sketch", ranks)).otherwise(F.array().cast("array<double>")))
             .drop("sketch").withColumn("next_date", F.lead("file_date").over(W.partitionBy("field").orderBy("file_date"))))
    missing = F.col("nulls") / F.col("records")
    # every date's distribution counts for itself, and against the date behind it
    sides = steps.select("field", "values", missing.alias("missing"), F.explode(F.array(
        F.struct(F.col("file_date").alias("at"), F.lit(1).alias("sign"), "records", "nulls"),
        F.struct(F.col("next_date").alias("at"), F.lit(-1).alias("sign"), F.lit(None).cast("bigint").alias("records"), F.lit(None).cast("bigint").alias("nulls")),
    )).alias("side")).select("field", "side.*", "values", "missing").where("at is not null")
    first = F.array(F.struct(F.lit(float("-inf")).alias("x"), (F.col("sign") * F.col("missing")).alias("share")))
    others = F.transform("values", lambda x: F.struct(x.alias("x"), (F.col("sign") * (1 - F.col("missing")) / STEPS).alias("share")))
    jumps = sides.select("field", "at", "sign", "records", "nulls", F.inline(F.concat(first, others)))
    upto = W.partitionBy("field", "at").orderBy("x").rowsBetween(W.unboundedPreceding, 0)
    at_each = jumps.groupBy("field", "at", "x").agg(F.sum("share").alias("share"), F.min("sign").alias("sign"), F.max("records").alias("records"), F.max("nulls").alias("nulls"))
    return (at_each.withColumn("gap", F.abs(F.sum("share").over(upto))).groupBy("field", F.col("at").alias("file_date"))
            .agg(F.max("records").alias("records"), F.max("nulls").alias("nulls"), F.least(F.lit(1.0), F.max("gap")).alias("distance"), F.min("sign").alias("sign"))
            .where("sign < 0").drop("sign"))
