"""Values followed through archived extracts, whose layouts changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import records as R
from .records import file_date

#: Fields whose values are followed as periods.
PERIOD_FIELDS = ["fmv", "land_value", "bc", "tc"]

#: First date of files that hold the total market value where older parcel files hold the land value.
TOTAL_VALUE_FROM = "2011-11-02"


def market_values(records: DataFrame, population: str, land_at: int) -> DataFrame:
    """Market value, land value, building class and tax class of each property in each file; a resent record replaces the one before.

    ``land_at`` is the position of the packed land value.
    """
    code = lambda at: F.nullif(F.trim(R.text(R.field_bytes(F.col("rec"), at, 2))), F.lit(""))
    number = lambda at: R.zoned(R.field_bytes(F.col("rec"), at, 11), 11).cast("decimal(11,0)")
    date = file_date(F.col("file_name"))
    early = (date < F.lit(TOTAL_VALUE_FROM).cast("date")) & F.lit(population == "parcel")
    land = R.packed(R.field_bytes(F.col("rec"), land_at, 6), 6)
    values = F.struct(F.when(early, number(423) + number(434)).otherwise(number(423)).cast("decimal(12,0)").alias("fmv"),
                      F.when(early, number(423)).otherwise(land).cast("decimal(11,0)").alias("land_value"),
                      code(81).alias("bc"), code(375).alias("tc"))
    return (records.select(F.lit(population).alias("population"), number(1).cast("bigint").alias("pid"), date.alias("file_date"), "rec_id", values.alias("v"))
            .where("pid is not null and file_date is not null")
            .groupBy("population", "pid", "file_date").agg(F.max_by("v", "rec_id").alias("v")).select("population", "pid", "file_date", "v.*"))


def archived_values(parcels: DataFrame, condos: DataFrame) -> DataFrame:
    """:func:`market_values` of both populations."""
    return market_values(parcels, "parcel", 2268).union(market_values(condos, "condo", 1383))


def market_value_history(parcels: DataFrame, condos: DataFrame) -> DataFrame:
    """Market value of each parcel and condo by file date, and its change since the property's file before."""
    before = F.lag("fmv").over(Window.partitionBy("population", "pid").orderBy("file_date"))
    return archived_values(parcels, condos).drop("bc", "tc").withColumn("change", (F.col("fmv") - before).cast("decimal(13,0)"))


def property_value_periods(parcels: DataFrame, condos: DataFrame) -> DataFrame:
    """From when to when each property kept each value of ``PERIOD_FIELDS``.

    A period is a longest run of a property's files with the same value, a
    missing value being one of its own. ``valid_to`` is the first date of the
    next period, NULL for the last. ``files`` counts the files of the run, ``missing``
    the population's files between its first and last that don't hold the property;
    such a gap ends no period.
    """
    values = archived_values(parcels, condos)
    own = ["population", "pid"]
    # one row per file date, so numbering them meets few rows
    dates = values.select("population", "file_date").distinct().withColumn("nth", F.row_number().over(Window.partitionBy("population").orderBy("file_date")))
    along = Window.partitionBy(*own).orderBy("file_date")
    begins = lambda f: (~F.col(f).eqNullSafe(F.lag(f).over(along)) | (F.row_number().over(along) == 1)).cast("int")
    # the number of the run that each value belongs to, then one row per field
    numbered = (values.join(dates, ["population", "file_date"]).select("*", *(begins(f).alias(f"{f}_new") for f in PERIOD_FIELDS))
                .select("*", *(F.sum(f"{f}_new").over(along).alias(f"{f}_run") for f in PERIOD_FIELDS)))
    runs = numbered.select(*own, "file_date", "nth", F.inline(F.array(*(
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"), F.col(f"{f}_run").alias("run")) for f in PERIOD_FIELDS))))
    found = runs.groupBy(*own, "field", "run").agg(
        F.min("file_date").alias("valid_from"), F.first("value").alias("value"), F.count(F.lit(1)).alias("files"),
        (F.max("nth") - F.min("nth") + 1 - F.count(F.lit(1))).cast("bigint").alias("missing"))
    following = F.lead("valid_from").over(Window.partitionBy(*own, "field").orderBy("run"))
    return found.select(*own, "field", "valid_from", following.alias("valid_to"), "value", "files", "missing")
