"""Periods of unchanged values, loads compared by time, and inferred history keys, on hand-made and random rows."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException

from cadastra import queries as Q
from cadastra.operators.temporal import latest_before
from cadastra.plans.archive import archived_values, property_value_periods
from cadastra.plans.crosswalk import crosswalk_base, history_key_inference, warehouse_crosswalk
from cadastra.plans.loads import test_load_baseline as load_baseline

from .test_gaps_and_history import record

RECORDS = "rec_id bigint, file_name string, rec binary"
HISTORY = "fdw_name string, last_update date, cama_name string, cols bigint, prefix string, primary_keys string, db string, fdw_column_names string, hist_name string"


def day(text):
    return dt.date.fromisoformat(text)


def test_periods_of_hand_made_files(spark):
    values = {"130101": 5, "140101": 5, "150101": 7, "170101": 5, "180101": None}
    parcels = [(i, f"EXT.D{d}", record(2268, 7, v, 0, 3)) for i, (d, v) in enumerate(values.items())]
    parcels += [(9, "EXT.D160101", record(2268, 8, 1, 0, 1)), (10, "EXT.D150101.RESEND", record(2268, 7, 5, 0, 3)), (11, "EXT", record(2268, 7, 1, 0, 1))]
    out = property_value_periods(spark.createDataFrame(parcels, RECORDS), spark.createDataFrame([], RECORDS))
    got = {(r.pid, r.field, r.valid_from): tuple(r)[4:] for r in out.collect()}
    # the record sent again makes 2015 equal its neighbours; the file of 2016 lacks the parcel
    assert got == {(7, "fmv", day("2013-01-01")): (day("2018-01-01"), "5", 4, 1), (7, "fmv", day("2018-01-01")): (None, None, 1, 0),
                   (7, "land_value", day("2013-01-01")): (None, "3", 5, 1), (7, "bc", day("2013-01-01")): (None, None, 5, 1), (7, "tc", day("2013-01-01")): (None, None, 5, 1),
                   **{(8, f, day("2016-01-01")): (None, v, 1, 0) for f, v in (("fmv", "1"), ("land_value", "1"), ("bc", None), ("tc", None))}}


def test_periods_of_the_archive(spark, sf0001):
    tables = [spark.read.parquet(f"{sf0001}/{n}_archive.parquet") for n in ("parcel", "condo")]
    rows = sorted(archived_values(*tables).collect(), key=lambda r: (r.population, r.pid, r.file_date))
    dates = {p: sorted({r.file_date for r in rows if r.population == p}) for p in ("parcel", "condo")}
    want = []
    for field in ("fmv", "land_value", "bc", "tc"):
        last = None
        for r in rows:
            value = None if r[field] is None else str(r[field])
            if last and last[:2] == [r.population, r.pid] and last[5] == value:
                last[6] += 1
            else:
                if last and last[:2] == [r.population, r.pid]:
                    last[4] = r.file_date
                last = [r.population, r.pid, field, r.file_date, None, value, 1, None]
                want.append(last)
            last[7] = len([d for d in dates[r.population] if last[3] <= d <= r.file_date]) - last[6]
    got = Q.property_value_periods(spark, sf0001)
    assert got.columns == ["population", "pid", "field", "valid_from", "valid_to", "value", "files", "missing"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want)))


@pytest.mark.parametrize("span", ["hour", "year"])
def test_latest_before_equals_a_plain_search(spark, span):
    rng = random.Random(12)
    start = dt.datetime(2024, 2, 28, 22)
    when = lambda: None if rng.random() < 0.1 else start + dt.timedelta(minutes=30 * rng.randint(0, 12))
    rows = [(i, rng.choice(["a", "b", "c", None]), when()) for i in range(120)]
    events = [(rng.choice(["a", "b", None]), when()) for _ in range(40)]
    got = latest_before(spark.createDataFrame(rows, "id int, k string, at timestamp"), spark.createDataFrame(events, "k string, at timestamp"), ["k"], "at", "last", span)
    assert got.columns == ["id", "k", "at", "last"]
    assert {r.id: r.last for r in got.collect()} == {
        i: max((t for key, t in events if k is not None and key == k and t and at and t <= at), default=None) for i, k, at in rows}


def test_latest_before_shuffles_its_input_once(spark, tmp_path):
    at = [dt.datetime(2024, 3, day, 12) for day in (1, 2, 3)]
    frames = []
    for name, times in (("rows", at), ("events", at[:1] * 2)):
        spark.createDataFrame([(t.day, "a", t) for t in times], "id int, k string, at timestamp").write.parquet(f"{tmp_path}/{name}")
        frames.append(spark.read.parquet(f"{tmp_path}/{name}"))
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = latest_before(*frames, ["k"], "at", "last")
        assert sorted(found.collect()) == [(t.day, "a", t, at[0]) for t in at]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # the input, one row for each key and span, and the same again for the join
    assert plan.count("- Exchange ") == 3 and plan.count("ReusedExchange") == 1


def test_a_repeated_load_counts_once(spark):
    at = dt.datetime(2024, 3, 2, 12)
    log = [(1, "EDWDEV", "S", None, "T", at), (2, "EDWQA", "S", None, "T", None), (3, "EDWPRD", "S", None, "T", at - dt.timedelta(days=1)), (4, "EDWDEV", "S", "P", "U", at)]
    got = load_baseline(spark.createDataFrame(log * 3, "log_id bigint, db_nm string, schema_nm string, project_nm string, table_nm string, ts_refresh timestamp"))
    assert sorted((r.log_id, r.prod_refresh, r.lag_seconds) for r in got.collect()) == [(1, log[2][-1], 86400), (2, None, None), (4, None, None)]


def test_history_keys_of_views_without_a_date(spark):
    rows = [("VW_CAMA_LAND", day("2024-01-01"), "LAND", 2, "LN", "PID", "CAMA", "PID, SIZE", "LAND"),
            ("VW_CAMA_LAND_HIST", day("2024-01-02"), None, 3, None, None, "CAMA", "PID, SIZE, DATE_KEY", "LAND"),
            ("VW_CAMA_LAND_HIST", None, None, 3, None, None, "CAMA", "PID, SIZE, DATE_KEY", "LAND")]
    assert [tuple(r) for r in history_key_inference(spark.createDataFrame(rows, HISTORY)).collect()] == [("VW_CAMA_LAND_HIST", None, None, "LN", "PID, DATE_KEY", "CAMA")]
    dated = [r for r in rows if r[1]] + [(*rows[1][:1], day("2024-03-01"), *rows[1][2:])]
    assert history_key_inference(spark.createDataFrame(dated, HISTORY)).first().last_update == day("2024-03-01")


def test_conflicting_history_keys_fail(spark):
    current = ("VW_CAMA_LAND", None, "LAND", 2, "LN", "PID", "CAMA", "PID, SIZE", "LAND")
    old = ("VW_CAMA_LAND_HIST", None, None, 3, None, None, "CAMA", "PID, SIZE, DATE_KEY", "LAND")
    rows = spark.createDataFrame([current, (*current[:4], "LN", "PID, SIZE", *current[6:]), old], HISTORY)
    with pytest.raises(PySparkException, match="different history values"):
        history_key_inference(rows).collect()
    with pytest.raises(ValueError, match="more than once"):
        warehouse_crosswalk(rows)


def test_crosswalk_of_hand_made_catalogs(spark):
    warehouse = spark.createDataFrame([("VW_CAMA_LAND", 2, "PID, SIZE"), ("VW_CAMA_LAND_HIST", 3, "PID, SIZE, DATE_KEY"), ("VW_CAMA_PARCEL_EXTENSIONS", 1, "PID"), ("VW_PTS_BILL", 4, "A, B, C, D"),
                                       ("VW_PDM_DW_CAMA_X", 1, "A"), ("VW_OTHER", 1, "A"), ("CAMA_SALEHIST_HIST", 1, "A")], "table_name string, columns bigint, column_names string")
    production = spark.createDataFrame([("REAL_PROP", "LAND", "LN", "PID"), ("REAL_PROP", "PARCEL_EXTENSION", "PX", None), ("OTHER", "VW_OTHER", "O", "A")],
                                       "table_schema string, table_name string, prefix string, primary_keys string")
    refresh = spark.createDataFrame([("VW_CAMA_LAND", dt.datetime(2024, 5, 1, 23)), ("VW_PTS_BILL", None), ("VW_PTS_BILL", dt.datetime(2024, 6, 1))], "fdw_name string, last_update timestamp")
    got = warehouse_crosswalk(crosswalk_base(warehouse, production, refresh)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [
        ("VW_CAMA_LAND", day("2024-05-01"), "LAND", 2, "LN", "PID", "CAMA"), ("VW_CAMA_LAND_HIST", None, None, 3, "LN", "PID, DATE_KEY", "CAMA"),
        ("VW_CAMA_PARCEL_EXTENSIONS", None, "PARCEL_EXTENSION", 1, "PX", None, "CAMA"), ("VW_PTS_BILL", None, None, 4, None, None, "PTS"),
        ("VW_PTS_BILL", day("2024-06-01"), None, 4, None, None, "PTS"), ("VW_PDM_DW_CAMA_X", None, None, 1, None, None, "CAMA"), ("VW_OTHER", None, None, 1, None, None, None)]))
