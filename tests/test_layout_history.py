"""Records read by the layout of their file's date, cut records and packed fields, on records made up for the tests."""

import datetime as dt

from cadastra.plans.records import PARCEL, packed_field_profile

SCHEMA = "rec_id bigint, file_name string, rec binary"


def record(length, **fields):
    """A blank record with text at the given positions (``at423="..."``); bytes are taken as they are."""
    rec = bytearray(" ".encode("cp037") * length)
    for at, value in fields.items():
        at, value = int(at[2:]) - 1, value if isinstance(value, bytes) else value.encode("cp037")
        rec[at:at + len(value)] = value
    return bytes(rec)


def by_id(df):
    return {r.rec_id: r for r in df.collect()}


def test_packed_fields_beyond_a_cut_record_are_invalid(spark):
    whole = record(PARCEL.length, at2268=bytes.fromhex("00000000030C"))
    rows = packed_field_profile(spark.createDataFrame([(1, "EXT", whole), (2, "EXT", whole[:2270])], SCHEMA)).collect()
    got = {r.field: (r.valid, r.blank, r.invalid) for r in rows}
    assert got["FMVB"] == (0, 2, 0)
    assert got["FMVL"] == (1, 0, 1)
    assert got["REGRVAL"] == (0, 1, 1)
