"""Extract records written from typed values."""

from decimal import Decimal

from pyspark.sql import functions as F

from cadastra import queries as Q
from cadastra.functions import records as R
from cadastra.plans.records import CONDO, decode_all, encode_all, field_round_trip
from cadastra.sources.layout import Layout

from . import bruteforce as B
from .test_records import FOLDERS, check


def written(value, width, kind, scale):
    """Plain version of a field's bytes."""
    if value is None:
        return b"\x40" * width
    if kind == "char":
        return value.ljust(width).encode("cp037")
    if kind == "packed":
        return bytes.fromhex(f"{abs(value):0{2 * width - 1}d}" + ("D" if value < 0 else "C"))
    return f"{int(Decimal(value).scaleb(scale)):0{width}d}".encode("cp037")


@FOLDERS
def test_extract_round_trip(spark, folder):
    records = [r["rec"] for r in B.rows(folder, "parcel_records")]
    want = []
    for name, (_, width, kind, scale) in B.PARCEL.items():
        counts = {"same": 0, "rewritten": 0, "lost": 0}
        for rec in records:
            own = B.raw(rec or b"", B.PARCEL, name)
            value = B.field(rec, B.PARCEL, name) if len(own) == width else None
            if own == written(value, width, kind, scale):
                counts["same"] += 1
            else:
                counts["lost" if value is None else "rewritten"] += 1
        want.append((name, *counts.values()))
    check(Q.extract_round_trip(spark, folder).drop("format"), want, ["field", "same", "rewritten", "lost"])


def test_written_condo_records_hold_the_same_values(spark, sf0001):
    values = decode_all(spark.read.parquet(f"{sf0001}/condo_records.parquet"), CONDO)
    anew = encode_all(values, CONDO)
    assert anew.where(F.length("rec") == CONDO.length).count() == values.count() > 0
    assert sorted(map(str, decode_all(anew, CONDO).collect())) == sorted(map(str, values.collect()))


def test_values_that_do_not_fit(spark):
    layout = Layout.from_rows("small", [("T", "$CHAR3."), ("Z", "4.2"), ("P", "PD2.")])
    rows = [(1, "é\0", Decimal("1.5"), -12), (2, None, None, None), (3, "long", Decimal(1), 1), (4, "€", Decimal(1), 1),
            (5, "a", Decimal(-1), 1), (6, "a", Decimal(100), 1), (7, "a", Decimal(1), 1000)]
    made = encode_all(spark.createDataFrame(rows, "id int, T string, Z decimal(6,2), P int"), layout, ("id",))
    got = {r.id: r.rec and bytes(r.rec) for r in made.collect()}
    assert got == {1: "é\0 0150".encode(R.EBCDIC_US) + b"\x01\x2d", 2: b"\x40" * 9, **dict.fromkeys(range(3, 8))}
    cut = spark.createDataFrame([(got[1],), (got[1][:8],), (None,), ("abc 1.5".encode(R.EBCDIC_US) + b"\x01\x2f",)], "rec binary")
    assert [tuple(r) for r in field_round_trip(cut, layout).collect()] == [
        ("T", "$CHAR3.", 3, 0, 1), ("Z", "4.2", 2, 1, 1), ("P", "PD2.", 1, 1, 2)]
