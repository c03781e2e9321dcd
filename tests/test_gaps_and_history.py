"""Documentation gaps, column crosswalk, market values over time and published files, on hand-made rows."""

import datetime as dt

from cadastra import queries as Q
from cadastra.operators.lookup import shrink_range
from cadastra.plans.archive import market_value_history
from cadastra.plans.crosswalk import crosswalk_column_match
from cadastra.plans.dictionary import documentation_gaps
from cadastra.sinks import OutputStore

COLUMNS = "source_system string, table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int"


def test_documentation_gaps(spark):
    cols = spark.createDataFrame([("PROD", "c", "S", "T", n, i) for i, n in enumerate(["B", "A", "C", "D"])] + [("PROD", "c", "S", "U", "A", 1)], COLUMNS)
    notes = spark.createDataFrame([("s ", "t", "a", "x"), ("S", "T", "A", "y"), ("S", "T", "B", " \n"), ("S", "T", "C", None), ("S", "U", "A", "z"), (None, "T", "D", "w")],
                                  "owner string, table_name string, column_name string, description string")
    got = {r.table_name: (r.cols, r.described, r.missing) for r in documentation_gaps(cols, notes).collect()}
    assert got == {"T": (4, 1, "B, C, D"), "U": (1, 1, None)}


def test_crosswalk_column_match(spark):
    rows = [("EDW", "VW_CAMA_LAND", "A"), ("EDW", "VW_CAMA_LAND", "B"), ("EDW", "VW_CAMA_LAND_HIST", "DATE_KEY"), ("EDW", "VW_PTS_X", "A"),
            ("EDW", "VW_CAMA_PARCEL_EXTENSIONS", "P"), ("PROD", "LAND", "B"), ("PROD", "LAND", "C"), ("PROD", "PARCEL_EXTENSION", "P")]
    cols = spark.createDataFrame([(s, "c", "REAL_PROP", t, c, 1) for s, t, c in rows] + [("PROD", "c", "real_prop", "X", "A", 1)], COLUMNS)
    got = {tuple(r) for r in crosswalk_column_match(cols).collect()}
    assert got == {("VW_CAMA_LAND", "LAND", "A", True, False), ("VW_CAMA_LAND", "LAND", "B", True, True), ("VW_CAMA_LAND", "LAND", "C", False, True),
                   ("VW_CAMA_LAND_HIST", "LAND", "DATE_KEY", True, False), ("VW_CAMA_LAND_HIST", "LAND", "B", False, True),
                   ("VW_CAMA_LAND_HIST", "LAND", "C", False, True), ("VW_CAMA_PARCEL_EXTENSIONS", "PARCEL_EXTENSION", "P", True, True)}


def record(land_at, pid, first, second, land):
    rec = bytearray(" ".encode("cp037") * 2491)
    for at, value in ((1, pid), (423, first), (434, second)):
        if value is not None:
            rec[at - 1:at + 10] = f"{value:011d}".encode("cp037")
    rec[land_at - 1:land_at + 5] = bytes.fromhex(f"{land:011d}C")
    return rec


def test_market_values_follow_the_layouts(spark):
    parcels = [(1, "EXT.D110616", record(2268, 7, 100, 50, 0)), (2, "EXT.D111102", record(2268, 7, 180, 0, 120)), (3, "EXT.D111102.RESEND", record(2268, 7, 200, 0, 130)),
               (4, "EXT.D120504", record(2268, 7, None, 0, 140)), (5, "EXT.D130101", record(2268, 7, 210, 0, 140)), (6, "EXT.D110616", record(2268, 8, 5, None, 0)),
               (7, "EXT", record(2268, 9, 1, 1, 1)), (8, "EXT.D130101", record(2268, None, 1, 1, 1))]
    condos = [(1, "CONDO.D110526", record(1383, 7, 30, 9, 10))]
    schema = "rec_id bigint, file_name string, rec binary"
    out = market_value_history(spark.createDataFrame(parcels, schema), spark.createDataFrame(condos, schema))
    got = {(r.population, r.pid, r.file_date): tuple(None if x is None else int(x) for x in r[3:]) for r in out.collect()}
    day = dt.date
    assert got == {("parcel", 7, day(2011, 6, 16)): (150, 100, None), ("parcel", 7, day(2011, 11, 2)): (200, 130, 50), ("parcel", 7, day(2012, 5, 4)): (None, 140, None),
                   ("parcel", 7, day(2013, 1, 1)): (210, 140, None), ("parcel", 8, day(2011, 6, 16)): (None, 5, None), ("condo", 7, day(2011, 5, 26)): (30, 10, None)}
    assert [t for _, t in out.dtypes] == ["string", "bigint", "date", "decimal(12,0)", "decimal(11,0)", "decimal(13,0)"]


def test_published_order_and_single_file(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(r.table_name, r.description is None, r.description or "") for r in Q.prod_column_dictionary(spark, sf0001).collect()]
        numbered = Q.row_numbered_export(spark, sf0001).count()
        path = OutputStore(spark).latest("crosswalk_export")
        lines = spark.read.text(path)
        assert len(lines.inputFiles()) == 1
        assert lines.where("value like 'row_num,%'").count() == 1
        assert [int(r.row_num) for r in spark.read.option("header", True).csv(path).collect()] == list(range(1, numbered + 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows == sorted(rows, key=lambda r: (r[0].encode(), r[1], r[2].encode()))


def test_shrink_range_of_times(spark):
    bounds = spark.createDataFrame([("t", "2024-01-05 00:00:00", "2024-02-01 00:00:00"), ("n", "1", "9")], "column string, min_value string, max_value string")
    got = {r.column: r for r in shrink_range(bounds, {"t": (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 20)), "n": (3, 20)}).collect()}
    assert (got["t"].low_time, got["t"].high_time, got["t"].low) == (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 20), None)
    assert (got["n"].low, got["n"].high, got["n"].low_time) == (3.0, 9.0, None)
