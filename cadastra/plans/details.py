"""Long detail rows behind the extract's per-parcel fields.

Sub-area lines (floor area per use code), outbuilding lines (garage units)
and land lines are rolled up per parcel the way the extract states them, and
compared with the extract's own fields.

Skew: one complex holds about a tenth of all sub-area lines. Each roll-up
first groups by a wider key (or relies on partial aggregation) so that the
hot parcel is reduced inside every map task before the shuffle on ``pid``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_upper
from .records import PARCEL, parcel_ids

# use codes of the sub-area lines, in the order of the extract's floor-area fields
SUBAREA_CODES = ["CRA", "OFF", "RET", "GAR", "STO", "FAC", "OTH", "FBM", "1ST", "2ND", "UPF", "PAF",
                 "UFA", "HTL", "FDN", "LOF", "NRS", "SBD", "UCA", "WHS", "CLT"]
# extract field that states each use code's floor area
SUBAREA_FIELDS = {"CRA": "COMRESSQFT", "OFF": "OFFSQFT", "RET": "RETSQFT", "GAR": "GARSQFT", "STO": "STOSQFT",
                  "FAC": "FACSQFT", "OTH": "OTHSQFT", "FBM": "BSMSFLA", "1ST": "F1SFLA", "2ND": "F2SFLA",
                  "UPF": "UPPSFLA", "PAF": "ATTSFLA", "UFA": "UNFAREA", "HTL": "HTLSF", "FDN": "FDNSF",
                  "LOF": "LOFTSF", "NRS": "NONRESSF", "SBD": "SGNBDSF", "UCA": "UCASF", "WHS": "WAREHSESF",
                  "CLT": "CELLTWRSF"}
# garage fields of the extract: (outbuilding code, type) summed into each
GARAGE_FIELDS = {"GARSF1": ("FGR", "A"), "GARSF2": ("FGR", "BI"), "GARSF3": ("FGR", "B"),
                 "GARSF4": ("FCG", "A"), "GARSF5": ("FGR", "M")}
HOTEL_CODE = "HTL"
LINE_KEY = ["pid", "sub_code", "gross_area", "unit_type", "units"]


def normalized_subareas(subareas: DataFrame) -> DataFrame:
    return subareas.withColumn("sub_code", strip_upper(F.col("sub_code")))


def distinct_lines(subareas: DataFrame) -> DataFrame:
    """Sub-area lines with re-sent copies counted once (equal pid, code, area, unit type, units)."""
    return normalized_subareas(subareas).select(*LINE_KEY).distinct()


def subarea_area_pivot(subareas: DataFrame) -> DataFrame:
    """Gross area per parcel for each use code, one ``area_<code>`` column each; 0 when absent."""
    lines = distinct_lines(subareas)
    aggs = [F.coalesce(F.sum(F.when(F.col("sub_code") == c, F.col("gross_area"))), F.lit(0)).cast("bigint")
            .alias(f"area_{c.lower()}") for c in SUBAREA_CODES]
    return lines.groupBy("pid").agg(*aggs)


def subarea_current_lines(subareas: DataFrame) -> DataFrame:
    """One row per group of re-sent copies: the latest ``updated_at``, ties by larger ``area_id``."""
    s = normalized_subareas(subareas)
    cur = s.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct("area_id", "updated_at"), F.struct("updated_at", "area_id")).alias("_b"),
        F.count(F.lit(1)).alias("copies"))
    return cur.select(F.col("_b.area_id").alias("area_id"), "pid", "sub_code", "gross_area", "unit_type", "units",
                      F.col("_b.updated_at").alias("updated_at"), "copies")


def subarea_resend_summary(subareas: DataFrame) -> DataFrame:
    """Per parcel with re-sent sub-area lines: how many lines were re-sent and how far apart the copies came.

    Copies are grouped as in ``subarea_current_lines``. ``resent_lines`` counts
    copy groups of two or more, ``extra_copies`` the rows beyond the first of
    each group, ``max_copies`` the largest group; the gap of a group is the time
    from its first to its last copy (NULL when no copy has a time), summarised
    per parcel as the smallest and largest gap in seconds; ``last_resend_at`` is
    the latest copy time among re-sent groups. Both steps are aggregations with
    a partial step before the shuffle, so a parcel holding a large share of the
    lines is reduced in every map task.
    """
    groups = normalized_subareas(subareas).groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"))
    resent = groups.filter(F.col("copies") > 1).withColumn(
        "gap", F.unix_micros(F.col("last_at")) - F.unix_micros(F.col("first_at")))
    per_pid = resent.groupBy("pid").agg(
        F.count(F.lit(1)).alias("resent_lines"), F.sum(F.col("copies") - 1).alias("extra_copies"),
        F.max("copies").alias("max_copies"), F.min("gap").alias("_min_gap"), F.max("gap").alias("_max_gap"),
        F.max("last_at").alias("last_resend_at"))
    secs = [(F.col(f"_{m}_gap").cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)").alias(f"{m}_gap_seconds")
            for m in ("min", "max")]
    return per_pid.select("pid", "resent_lines", "extra_copies", "max_copies", *secs, "last_resend_at")


def garage_units_pivot(outbuildings: DataFrame) -> DataFrame:
    """Garage units per parcel in the extract's five garage fields (0 without lines)."""
    code = strip_upper(F.col("ob_code"))
    typ = strip_upper(F.col("ob_type"))
    aggs = [F.sum(F.when((code == c) & (typ == t), F.coalesce(F.col("units"), F.lit(0))).otherwise(0))
            .cast("bigint").alias(f.lower()) for f, (c, t) in GARAGE_FIELDS.items()]
    return outbuildings.groupBy("pid").agg(*aggs)


def top3_land_lines(land_lines: DataFrame) -> DataFrame:
    """First three land lines per parcel (by line number) as type/size/price columns."""
    lt = strip_upper(F.col("lot_type"))
    w = Window.partitionBy("pid").orderBy(F.col("line_no").asc_nulls_last(), lt.asc_nulls_last(),
                                          F.col("land_size").asc_nulls_last(), F.col("unit_price").asc_nulls_last())
    ranked = land_lines.withColumn("_lt", lt).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 3)
    top = ranked.groupBy("pid").agg(*[
        F.max(F.when(F.col("_rn") == i, F.col(src))).alias(f"{dst}{i}")
        for i in (1, 2, 3) for src, dst in (("_lt", "ltyp"), ("land_size", "lsize"), ("unit_price", "lprice"))])
    counts = land_lines.groupBy("pid").agg(F.count(F.lit(1)).alias("lines"))
    return top.join(counts, "pid").select(
        "pid", "ltyp1", "lsize1", "lprice1", "ltyp2", "lsize2", "lprice2", "ltyp3", "lsize3", "lprice3", "lines")


def hotel_keys_rooms(subareas: DataFrame) -> DataFrame:
    """Hotel keys and rooms per parcel: the largest K and R line; area summed over hotel lines."""
    h = distinct_lines(subareas).filter(F.col("sub_code") == HOTEL_CODE)
    ut = strip_upper(F.col("unit_type"))
    return h.groupBy("pid").agg(
        F.max(F.when(ut == "K", F.col("units"))).alias("htl_keys"),
        F.max(F.when(ut == "R", F.col("units"))).alias("htl_rooms"),
        F.sum("gross_area").alias("htl_area"))


def _unpivot(df: DataFrame, keep: list[str], label: str, items: list[tuple[str, Column, Column]],
             names: tuple[str, str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias(label), s.alias(names[0]), c.alias(names[1])) for n, s, c in items])
    return df.select(*keep, F.inline(arr))


def subarea_extract_reconcile(records: DataFrame, subareas: DataFrame) -> DataFrame:
    """(record, code) pairs where the extract's floor-area field is missing or differs from the lines."""
    rec = F.col("rec")
    r = records.select("rec_id", PARCEL.decode(rec, "PID", "bigint").alias("pid"),
                       *[PARCEL.decode(rec, f, "bigint").alias(f"s_{c}") for c, f in SUBAREA_FIELDS.items()])
    piv = subarea_area_pivot(subareas)
    j = r.join(piv, "pid", "left")
    items = [(c, F.col(f"s_{c}"), F.coalesce(F.col(f"area_{c.lower()}"), F.lit(0)).cast("bigint"))
             for c in SUBAREA_CODES]
    long = _unpivot(j, ["rec_id", "pid"], "code", items, ("stated", "computed"))
    return long.filter(F.col("stated").isNull() | (F.col("stated") != F.col("computed")))


def garage_extract_reconcile(records: DataFrame, outbuildings: DataFrame) -> DataFrame:
    rec = F.col("rec")
    r = records.select("rec_id", PARCEL.decode(rec, "PID", "bigint").alias("pid"),
                       *[PARCEL.decode(rec, f, "bigint").alias(f"s_{f}") for f in GARAGE_FIELDS])
    j = r.join(garage_units_pivot(outbuildings), "pid", "left")
    items = [(f, F.col(f"s_{f}"), F.coalesce(F.col(f.lower()), F.lit(0)).cast("bigint")) for f in GARAGE_FIELDS]
    long = _unpivot(j, ["rec_id", "pid"], "field", items, ("stated", "computed"))
    return long.filter(F.col("stated").isNull() | (F.col("stated") != F.col("computed")))


def land_line_extract_reconcile(records: DataFrame, land_lines: DataFrame) -> DataFrame:
    """(record, slot) pairs where no land line of that number agrees on type, size and price."""
    rec = F.col("rec")

    def ltyp(i: int) -> Column:
        t = F.trim(PARCEL.decode(rec, f"LTYP{i}"))
        return F.when(t != "", t)

    slots = F.array(*[F.struct(F.lit(i).alias("slot"), ltyp(i).alias("stated_type"),
                               PARCEL.decode(rec, f"LSIZE{i}", "bigint").alias("stated_size"),
                               PARCEL.decode(rec, f"LPRICE{i}", "decimal(11,2)").alias("stated_price"))
                      for i in (1, 2, 3)])
    r = records.select("rec_id", PARCEL.decode(rec, "PID", "bigint").alias("pid"), F.inline(slots))
    lines = land_lines.select(F.col("pid").alias("_pid"), F.col("line_no"),
                              strip_upper(F.col("lot_type")).alias("line_type"),
                              F.col("land_size").alias("line_size"), F.col("unit_price").alias("line_price"))
    j = r.join(lines, (r["pid"] == lines["_pid"]) & (r["slot"] == lines["line_no"]), "left")
    agree = (F.col("line_no").isNotNull() & F.col("stated_type").eqNullSafe(F.col("line_type"))
             & F.col("stated_size").eqNullSafe(F.col("line_size"))
             & F.col("stated_price").eqNullSafe(F.col("line_price")))
    g = j.groupBy("rec_id", "slot").agg(
        F.first("pid").alias("pid"), F.first("stated_type").alias("stated_type"),
        F.first("stated_size").alias("stated_size"), F.first("stated_price").alias("stated_price"),
        F.max(agree).alias("_agree"),
        F.min(F.when(F.col("line_no").isNotNull(), F.struct("line_type", "line_size", "line_price"))).alias("_l"))
    no_line_ok = F.col("_l").isNull() & F.col("stated_type").isNull() & F.col("stated_size").isNull() \
        & F.col("stated_price").isNull()
    bad = g.filter(~F.col("_agree") & ~no_line_ok)
    return bad.select("rec_id", "slot", "stated_type", F.col("_l.line_type").alias("line_type"),
                      "stated_size", F.col("_l.line_size").alias("line_size"),
                      "stated_price", F.col("_l.line_price").alias("line_price"))


def hotel_extract_reconcile(records: DataFrame, subareas: DataFrame) -> DataFrame:
    rec = F.col("rec")
    r = records.select("rec_id", PARCEL.decode(rec, "PID", "bigint").alias("pid"),
                       PARCEL.decode(rec, "HTLKEY", "bigint").alias("stated_keys"),
                       PARCEL.decode(rec, "HTLROOM", "bigint").alias("stated_rooms"))
    h = hotel_keys_rooms(subareas)
    j = r.join(h, "pid", "left").select(
        "rec_id", "pid", "stated_keys", F.coalesce(F.col("htl_keys").cast("bigint"), F.lit(0)).alias("keys"),
        "stated_rooms", F.coalesce(F.col("htl_rooms").cast("bigint"), F.lit(0)).alias("rooms"))
    bad = (F.col("stated_keys").isNull() | F.col("stated_rooms").isNull()
           | (F.col("stated_keys") != F.col("keys")) | (F.col("stated_rooms") != F.col("rooms")))
    return j.filter(bad)


def subarea_orphans(records: DataFrame, subareas: DataFrame, outbuildings: DataFrame,
                    land_lines: DataFrame) -> DataFrame:
    """Detail lines whose parcel has no extract record, counted per (source, pid)."""
    ids = parcel_ids(records)
    parts = []
    for name, df in (("subareas", subareas), ("outbuildings", outbuildings), ("land_lines", land_lines)):
        per_pid = df.groupBy("pid").agg(F.count(F.lit(1)).alias("lines"))
        parts.append(per_pid.join(ids, "pid", "left_anti").select(F.lit(name).alias("source"), "pid", "lines"))
    return reduce(DataFrame.unionByName, parts)


def parcel_area_by_boro(records: DataFrame, subareas: DataFrame) -> DataFrame:
    """Total gross area and parcel count per (borough, use code), from the current sub-area lines."""
    rec = F.col("rec")
    boro = (records.select(PARCEL.decode(rec, "PID", "bigint").alias("pid"), PARCEL.decode(rec, "BORO").alias("boro"))
            .filter(F.col("pid").isNotNull()).groupBy("pid").agg(F.min("boro").alias("boro")))
    cur = subarea_current_lines(subareas).filter(F.col("sub_code").isin(SUBAREA_CODES))
    per_parcel = cur.groupBy("pid", F.col("sub_code").alias("code")).agg(F.sum("gross_area").alias("area"))
    j = per_parcel.join(boro, "pid", "left")
    return j.groupBy("boro", "code").agg(F.coalesce(F.sum("area"), F.lit(0)).cast("bigint").alias("area"),
                                         F.count(F.lit(1)).alias("parcels"))
