"""Operators and expressions on small hand-made rows (made up for the tests), NULL and tie cases included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadastra.functions import predicates as P
from cadastra.functions import records as R
from cadastra.functions import text as X
from cadastra.operators import lookup as L
from cadastra.operators import relational as O


def test_not_in_set_keeps_missing(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    got = sorted(r.x or "-" for r in df.filter(P.not_in_set(F.col("x"), ["a"])).collect())
    assert got == ["-", "b"]
    assert df.filter(P.in_set(F.col("x"), ["a"])).count() == 1


def test_regex_match_null_is_false(spark):
    df = spark.createDataFrame([("T_2021",), ("T",), (None,)], "x string")
    assert df.filter(P.not_matches(F.col("x"), "_20[0-9]{2}$")).count() == 2
    assert df.filter(P.matches(F.col("x"), "_20[0-9]{2}$")).count() == 1


def test_latest_by_order_missing_time_wins(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("a", t1, 1, "p1"), ("a", t2, 2, "p2"), ("a", None, 3, "p3"),
            ("b", t1, 4, "q1"), ("b", t2, 5, "q2"), ("b", t2, 6, "q3")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, v string")
    out = O.latest_by_order(df, ["k"], [F.col("ts").isNull(), F.col("ts"), F.col("id")], ["v", "ts"])
    got = {r.k: (r.v, r.ts) for r in out.collect()}
    assert got == {"a": ("p3", None), "b": ("q3", t2)}


def test_first_per_group_with_window(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", None), ("b", 5)], "k string, o int")
    out = O.first_per_group(df, ["k"], [F.col("o").asc_nulls_last()])
    assert sorted((r.k, r.o) for r in out.collect()) == [("a", 1), ("b", 5)]


def test_ordered_list(spark):
    df = spark.createDataFrame([("t", 3, "C"), ("t", 1, "A"), ("t", 2, None), ("t", 2, "B"), ("u", 1, None)],
                               "t string, o int, v string")
    got = {r.t: r.l for r in df.groupBy("t").agg(O.ordered_list("v", "o").alias("l")).collect()}
    assert got == {"t": "A, B, C", "u": None}


def test_null_safe_join_matches_missing_keys(spark):
    a = spark.createDataFrame([(1, "x"), (None, "y")], "k int, a string")
    b = spark.createDataFrame([(None, "n"), (1, "one")], "k int, b string")
    got = sorted((r.a, r.b) for r in O.null_safe_join(a, b, ["k"]).collect())
    assert got == [("x", "one"), ("y", "n")]


def test_natural_full_join(spark):
    a = spark.createDataFrame([("t", None, "a1"), ("u", "c", "a2")], "t string, c string, a string")
    b = spark.createDataFrame([("t", None, "b1"), ("v", "c", "b2")], "t string, c string, b string")
    out = O.natural_full_join(a, b)
    assert out.columns == ["t", "c", "a", "b"]
    got = {tuple(r) for r in out.collect()}
    assert got == {("t", None, "a1", "b1"), ("u", "c", "a2", None), ("v", "c", None, "b2")}


def test_keyed_update_overwrites_with_null_and_checks(spark):
    target = spark.createDataFrame([("a", "p", "k"), ("b", "q", "l"), ("a", "p", "k")], "n string, p string, k string")
    upd = spark.createDataFrame([("a", None, "new")], "n string, p string, k string")
    got = sorted(tuple(r) for r in O.keyed_update(target, upd, "n").collect())
    assert got == [("a", None, "new"), ("a", None, "new"), ("b", "q", "l")]
    with pytest.raises(O.KeyedUpdateError):
        O.keyed_update(target, upd.unionByName(upd.withColumn("k", F.lit("other"))), "n")
    with pytest.raises(O.KeyedUpdateError):
        O.keyed_update(target, spark.createDataFrame([("zz", None, None)], "n string, p string, k string"), "n")


def test_with_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 2000, numPartitions=7).select((F.col("id") * 7919 % 2000).alias("v"))
    out = O.with_row_number(df, [F.col("v").asc()], "rn").collect()
    assert sorted(r.rn for r in out) == list(range(1, 2001))
    assert all(r.rn == r.v + 1 for r in out)


def test_duplicate_keys_groups_missing(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (3, 4), (3, 4), (3, 4)], "a int, b int")
    got = sorted((r.a, r.b, r.n) for r in O.duplicate_keys(df, ["a", "b"]).collect())
    assert got == [(1, None, 2), (3, 4, 3)]


def test_smart_and_regex_search(spark):
    df = spark.createDataFrame([("Unit VALUE",), ("value of units",), ("unit",), (None,), ("ÜNIT value",)],
                               "d string")
    assert L.column_search(df, "d", "unit value").count() == 2
    assert L.column_search(df, "d", "ünit").count() == 1
    assert L.column_search(df, "d", "").count() == 5
    assert L.column_search(df, "d", "  ").count() == 5
    assert L.column_search(df, "d", "^unit$", regex=True).count() == 1


def test_highlight_longer_term_wins_and_keeps_case(spark):
    df = spark.createDataFrame([("Unit units UNITS value",)], "d string")
    got = df.select(X.highlight(F.col("d"), "unit units value").alias("h")).first().h
    assert got == "<mark>Unit</mark> <mark>units</mark> <mark>UNITS</mark> <mark>value</mark>"


def test_truncate_and_base64(spark):
    df = spark.createDataFrame([("ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠ",), ("short",), (None,)], "s string")
    got = [r.t for r in df.select(X.truncate_display(F.col("s"), 15).alias("t")).collect()]
    assert got == ["ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟ...", "short", None]
    b = df.select(X.base64_text(F.col("s")).alias("b")).collect()[1].b
    assert b == "c2hvcnQ="


def test_prefix_before_underscore(spark):
    df = spark.createDataFrame([("PAR_PID",), ("_X",), ("NOUNDER",), (None,)], "c string")
    got = [r.p for r in df.select(X.prefix_before_underscore(F.col("c")).alias("p")).collect()]
    assert got == ["PAR", "", None, None]


def test_range_set_and_logical_filters(spark):
    df = spark.createDataFrame([(1.0, "a", True), (float("nan"), "b", False), (None, None, None), (5.0, "c", True)],
                               "x double, s string, f boolean")
    assert L.range_filter(df, "x", 1, 5).count() == 2
    assert L.in_set_filter(df, "s", []).count() == 4
    assert L.in_set_filter(df, "s", ["a", "zz"]).count() == 1
    assert L.logical_filter(df, "f", ["true", "na"]).count() == 3
    assert L.logical_filter(df, "f", []).count() == 4


def ebcdic(s: str) -> bytes:
    return s.encode("cp037")


def test_zoned_and_text_decoding(spark):
    rows = [(bytearray(ebcdic(" 0012345 ")),), (bytearray(ebcdic("   12.5  ")),), (bytearray(ebcdic("         ")),),
            (bytearray(ebcdic("  -12    ")),), (bytearray(ebcdic("1 2      ")),), (bytearray(ebcdic("1.2.3    ")),)]
    df = spark.createDataFrame(rows, "b binary")
    out = df.select(R.zoned(F.col("b"), 9, 0).alias("i"), R.zoned(F.col("b"), 9, 2).alias("d"),
                    R.text(F.col("b")).alias("t")).collect()
    assert [r.i for r in out] == [12345, None, None, None, None, None]
    assert [r.d for r in out] == [Decimal("123.45"), Decimal("12.50"), None, None, None, None]
    assert out[0].t == " 0012345 "


def test_packed_decoding(spark):
    rows = [bytes.fromhex("00012345678C"), bytes.fromhex("00000000012D"), bytes.fromhex("00000000000F"),
            bytes.fromhex("404040404040"), bytes.fromhex("0000000A000C"), bytes.fromhex("000000000001")]
    df = spark.createDataFrame([(bytearray(r),) for r in rows], "b binary")
    out = df.select(R.packed(F.col("b"), 6).alias("v"), R.is_blank(F.col("b"), 6).alias("blank")).collect()
    assert [r.v for r in out] == [Decimal(12345678), Decimal(-12), Decimal(0), None, None, None]
    assert [r.blank for r in out] == [False, False, False, True, False, False]


def test_strict_dates(spark):
    df = spark.createDataFrame([("04/24/2025",), ("00/00/0000",), ("13/45/2024",), ("2024-05-01",), ("02/30/2024",),
                                ("          ",), (" 02/29/2024 ",)], "s string")
    got = [r.d for r in df.select(R.strict_date(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2025, 4, 24), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_display_formats(spark):
    from cadastra.functions import display as D

    df = spark.createDataFrame([(1234.567,), (-5.0,), (None,), (0.125,)], "x double")
    r = df.select(D.format_currency(F.col("x")).alias("c"), D.format_round(F.col("x"), 1).alias("r"),
                  D.format_significant(F.col("x"), 2).alias("s"), D.format_percent(F.col("x"), 1).alias("p"),
                  D.with_affix(F.col("x"), "~", " sf").alias("a")).collect()
    assert [x.c for x in r] == ["$1,234.57", "-$5.00", None, "$0.13"]
    assert [x.r for x in r] == ["1,234.6", "-5.0", None, "0.1"]
    assert [x.s for x in r] == [1200.0, -5.0, None, 0.13]
    assert [x.p for x in r] == ["123,456.7%", "-500.0%", None, "12.5%"]
    assert r[1].a == "~-5.0 sf"


def test_shrink_range_keeps_selection_inside_bounds(spark):
    bounds = spark.createDataFrame([("a", "0", "100"), ("b", "10", "20"), ("c", "5", "6")],
                                   "column string, min_value string, max_value string")
    got = {r.column: (r.low, r.high) for r in L.shrink_range(bounds, {"a": (20, 150), "b": (12, 15)}).collect()}
    assert got == {"a": (20.0, 100.0), "b": (12.0, 15.0), "c": (5.0, 6.0)}


def test_merged_column_dictionary_priorities(spark):
    from cadastra.plans.dictionary import merged_column_dictionary

    # made-up catalog rows and notes for the test
    cols = spark.createDataFrame(
        [("EDW", "C", "S", "VW_PTS_A", "X", 1, "varchar", None, None),
         ("EDW", "C", "S", "VW_PTS_A", "Y", 2, "int", None, None),
         ("EDW", "C", "S", "VW_PTS_A", "Z", 3, "int", None, None),
         ("EDW", "C", "S", "VW_PTS_A", "W", 4, "int", None, None),
         ("PROD", "C", "S", "VW_PTS_A", "X", 1, "int", None, None)],
        "source_system string, table_catalog string, table_schema string, table_name string, column_name string, "
        "ordinal_position int, data_type string, char_max_length int, numeric_precision int")
    notes = spark.createDataFrame(
        [(1, "USRFIELD", "S", "VW_PTS_A", "X", "d", "User label"),
         (2, "PARDAT", "S", "VW_PTS_A", "X", "d", "Sheet label"),
         (3, "MANUAL", "S", "VW_PTS_A", "X", "Another note", "m"),
         (4, "PARDAT", "S", "VW_PTS_A", "Y", "d", "Sheet only"),
         (5, "LAYOUT", "S", "VW_PTS_A", "Z", "Layout text", "l"),
         (6, "MANUAL", "s", "VW_PTS_A", "W", "Other owner", "m")],
        "note_id long, note_source string, owner string, table_name string, column_name string, "
        "description string, field_label string")
    got = {r.column_name: (r.description, r.source) for r in merged_column_dictionary(cols, notes).collect()}
    assert got == {"X": ("Another note", "manual"), "Y": ("Sheet only", "user_field"),
                   "Z": ("Layout text", "layout"), "W": (None, None)}


def test_subarea_resend_summary_edge_rows(spark):
    from cadastra.plans.details import subarea_resend_summary
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [
        (1, 10, " off ", 100, "A", 1, t0),
        (2, 10, "OFF", 100, "A", 1, t0 + dt.timedelta(seconds=90, microseconds=5)),  # copy after blank/case strip
        (3, 10, "OFF", 100, "A", 1, None),                                         # third copy, no time
        (4, 10, "RET", None, None, None, None),                                    # copies with NULL keys ...
        (5, 10, "RET", None, None, None, None),                                    # ... and no times
        (6, 10, "GAR", 50, "A", 2, t0),                                            # single line
        (7, 11, "STO", 20, "B", 1, t0),                                            # parcel without copies
    ]
    df = spark.createDataFrame(rows, "area_id long, pid long, sub_code string, gross_area long, unit_type string, "
                                     "units int, updated_at timestamp")
    got = [tuple(r) for r in subarea_resend_summary(df).collect()]
    assert got == [(10, 2, 3, 3, Decimal("90.000005"), Decimal("90.000005"), t0 + dt.timedelta(seconds=90, microseconds=5))]


def test_zoned_field_profile_edge_rows(spark):
    from cadastra.plans.records import zoned_field_profile
    from cadastra.sources.layout import Layout

    lay = Layout.from_rows("t", [("A", "5."), ("B", "6.2"), ("C", "$CHAR3."), ("P", "PD2.")])
    # made-up records: numbers, zero, blanks, malformed digits, a written point and a record cut short
    recs = [ebcdic(" 0012  12.5abc") + bytes.fromhex("012C"),
            ebcdic("00000      abc") + bytes.fromhex("000C"),
            ebcdic("1 2  1.2.3 abc") + bytes.fromhex("4040"),
            ebcdic("12 ")]
    df = spark.createDataFrame([(bytearray(r),) for r in recs], "rec binary")
    got = [tuple(r) for r in zoned_field_profile(df, lay).collect()]
    assert got == [("A", 3, 1, 0, 1), ("B", 1, 0, 2, 1)]
