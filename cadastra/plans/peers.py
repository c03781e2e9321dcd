"""Market values compared with those of similar parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .records import PARCEL, rec


def value_peer_comparison(records: DataFrame) -> DataFrame:
    """Market value per square foot of each parcel, beside the median of the parcels with its borough and building class.

    Of several records of a parcel the latest counts. A parcel without a value
    keeps its row and shows its peers' median. The median is exact: equal
    values are counted before they are shuffled, and a group's median comes from
    its different values and their counts.
    """
    d = PARCEL.decode
    fields = F.struct(F.trim(d(rec(), "BORO")).alias("boro"), F.trim(d(rec(), "BC")).alias("bc"), d(rec(), "FMV").cast("double").alias("fmv"), d(rec(), "GROSQFT").cast("double").alias("sqft"))
    parcels = (records.select(d(rec(), "PID", "bigint").alias("pid"), "rec_id", fields.alias("f")).where("pid is not null")
               .groupBy("pid").agg(F.max_by("f", "rec_id").alias("f"))
               .select("pid", "f.boro", "f.bc", F.when(F.col("f.sqft") != 0, F.col("f.fmv") / F.col("f.sqft")).alias("value_sqft")))
    peers = parcels.groupBy(F.col("boro").alias("_boro"), F.col("bc").alias("_bc")).agg(
        F.count("value_sqft").alias("peers"), F.median("value_sqft").alias("peer_median"))
    joined = parcels.join(peers, F.col("boro").eqNullSafe(F.col("_boro")) & F.col("bc").eqNullSafe(F.col("_bc")), "left")
    return joined.select("pid", "boro", "bc", "value_sqft", F.coalesce("peers", F.lit(0)).cast("bigint").alias("peers"), "peer_median",
                         F.when(F.col("peer_median") != 0, F.col("value_sqft") / F.col("peer_median")).alias("ratio"))
