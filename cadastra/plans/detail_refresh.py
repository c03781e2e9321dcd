"""Extract records with their detail fields filled from today's detail lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.records import field_bytes, text_bytes
from ..sources.layout import Field
from .details import GARAGE_FIELDS, SUBAREA_FIELDS, garage_units_pivot, hotel_keys_rooms, subarea_area_pivot
from .records import PARCEL, rec

#: Extract field and the column of the parcel's roll-up that it gets its value from.
SOURCES = {**{field: f"area_{code.lower()}" for code, field in SUBAREA_FIELDS.items()}, **{f: f.lower() for f in GARAGE_FIELDS},
           "HTLKEY": "htl_keys", "HTLROOM": "htl_rooms"}


def fits(f: Field) -> str:
    """Whether the new value ``v_<field>`` has room in the field; digit fields hold no sign."""
    digits = f.width if f.kind == "zoned" else 2 * f.width - 1
    return f"v_{f.name} BETWEEN {0 if f.kind == 'zoned' else 1 - 10 ** digits} AND {10 ** digits - 1}"


def new_digits(f: Field) -> Column:
    """The field's new content as digit text, or as hex text for a packed field; blanks where the value doesn't fit."""
    if f.kind == "zoned":
        return F.expr(f"CASE WHEN {fits(f)} THEN lpad(v_{f.name}, {f.width}, '0') ELSE '{' ' * f.width}' END")
    n = 2 * f.width - 1
    return F.expr(f"CASE WHEN {fits(f)} THEN concat(lpad(abs(v_{f.name}), {n}, '0'), if(v_{f.name} < 0, 'D', 'C')) ELSE '{'40' * f.width}' END")


def refresh_details(records: DataFrame, subareas: DataFrame, outbuildings: DataFrame) -> DataFrame:
    """Non-condo records with new floor areas, garage and hotel units; every other byte stays.

    A parcel without lines gets 0; a value that doesn't fit its field is written as
    blanks. Records of another length or without a parcel id stay as they are.
    ``changed`` counts the fields whose value is another than before. The three
    roll-ups and the records share one partitioning, so the records move once.
    """
    fields = sorted((PARCEL[name] for name in SOURCES), key=lambda f: f.pos)
    lines = subarea_area_pivot(subareas).join(garage_units_pivot(outbuildings), "pid", "full").join(hotel_keys_rooms(subareas).drop("htl_area"), "pid", "full")
    known = records.select("rec_id", "file_name", PARCEL.decode(rec(), "PID", "bigint").alias("pid"), "rec").join(lines, "pid", "left")
    keep = ["rec_id", "file_name", "pid", "rec"]
    values = known.select(*keep, PARCEL.prepare(rec()).alias("_lat"), *[F.coalesce(F.col(SOURCES[f.name]), F.lit(0)).cast("bigint").alias(f"v_{f.name}") for f in fields])
    # the new fields of a kind are turned into bytes together, then cut apart
    kinds = {kind: [f for f in fields if f.kind == kind] for kind in ("zoned", "packed")}
    differs = " + ".join(f"int(NOT (({PARCEL.field_sql(f.name)}) <=> CASE WHEN {fits(f)} THEN v_{f.name} END))" for f in fields)
    made = values.select(*keep, text_bytes(F.concat(*map(new_digits, kinds["zoned"])), sum(f.width for f in kinds["zoned"])).alias("zoned"),
                         F.unhex(F.concat(*map(new_digits, kinds["packed"]))).alias("packed"), F.expr(differs).alias("changed"))
    parts, at, used = [], 1, dict.fromkeys(kinds, 1)
    for f in fields:
        if f.pos > at:
            parts.append(field_bytes(rec(), at, f.pos - at))
        parts.append(field_bytes(F.col(f.kind), used[f.kind], f.width))
        at, used[f.kind] = f.pos + f.width, used[f.kind] + f.width
    parts.append(field_bytes(rec(), at, PARCEL.length - at + 1))
    whole = F.col("pid").isNotNull() & (F.octet_length("rec") == PARCEL.length)
    return made.select("rec_id", "file_name", "pid", F.when(whole, F.concat(*parts)).otherwise(rec()).alias("rec"),
                       F.when(whole, F.col("changed")).otherwise(0).alias("changed"))
