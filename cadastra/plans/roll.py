"""Totals of the assessment roll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.layout import Layout
from .records import CONDO, CONDO_SNAPSHOTS, PARCEL, SNAPSHOTS, rec

AMOUNTS = {"assessed": "AVT", "exempt": "EXT", "taxable": "TXBL"}
TOTAL = "ALL"


def roll_totals(records: DataFrame, layout: Layout, population: str, snapshots: list[str], left_out_class: str | None) -> DataFrame:
    """Totals of one extract by snapshot, borough and tax class, with ``ALL`` rows for the subtotals.

    A parcel counts once, by its latest record (greatest ``rec_id``). Records of tax
    class 3 or of the building class ``left_out_class`` don't belong to the file
    and are left out. Records are summed by borough and class first, so the
    subtotals are made from those few rows.
    """
    blank = lambda name: F.coalesce(F.trim(layout.decode(rec(), name)), F.lit(""))
    own = [(i, a, f"{s}{field}") for i, s in enumerate(snapshots) for a, field in AMOUNTS.items()]
    read = records.select("rec_id", layout.decode(rec(), "PID", "bigint").alias("pid"), F.struct(
        blank("BORO").alias("boro"), blank("TC").alias("tc"), blank("BC").alias("bc"),
        *[layout.decode(rec(), name).alias(f"{a}{i}") for i, a, name in own]).alias("r"))
    latest = read.where("pid is not null").groupBy("pid").agg(F.max_by("r", "rec_id").alias("r")).select("r.*")
    belongs = (F.col("tc") != "3") & (F.col("bc") != F.lit(left_out_class) if left_out_class else F.lit(True))
    names = [f"{a}{i}" for i, a, _ in own]
    sums = (latest.where(belongs).groupBy("boro", F.substring("tc", 1, 1).alias("tax_class"))
            .agg(F.count(F.lit(1)).alias("properties"), *[F.sum(n).alias(n) for n in names]))
    total = lambda c: F.when(F.grouping(c) == 1, TOTAL).otherwise(F.col(c)).alias(f"{c}_")
    cube = sums.cube("boro", "tax_class").agg(total("boro"), total("tax_class"), F.sum("properties").alias("properties"), *[F.sum(n).alias(n) for n in names])
    amount = lambda n: F.coalesce(F.col(n), F.lit(0)).cast("decimal(21,0)")
    rows = F.array(*[F.struct(F.lit(label).alias("snapshot"), *[amount(f"{a}{i}").alias(a) for a in AMOUNTS]) for i, label in enumerate(SNAPSHOTS)])
    # an empty extract has no totals, though a cube gives a grand total for it
    return (cube.where("properties > 0").select("boro_", "tax_class_", "properties", F.inline(rows))
            .select(F.lit(population).alias("population"), "snapshot", F.col("boro_").alias("boro"), F.col("tax_class_").alias("tax_class"), "properties", *AMOUNTS))


def assessment_roll_totals(parcel_records: DataFrame, condo_records: DataFrame) -> DataFrame:
    """Properties and assessed, exempt and taxable totals of both extracts, last and this year, tentative and final."""
    return (roll_totals(parcel_records, PARCEL, "parcel", SNAPSHOTS, "R0")
            .unionByName(roll_totals(condo_records, CONDO, "condo", CONDO_SNAPSHOTS, None)))
