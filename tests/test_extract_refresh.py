"""Roll totals, field drift, refreshed records and the watch for overdue loads against plain versions."""

import datetime as dt
import glob
import random
import re
from collections import defaultdict

from cadastra import queries as Q
from cadastra.plans.detail_refresh import SOURCES, refresh_details
from cadastra.plans.details import GARAGE_FIELDS, SUBAREA_FIELDS
from cadastra.plans.drift import extract_field_drift
from cadastra.sinks import OutputStore
from cadastra.sources.extracts import write_record_files
from cadastra.streaming.overdue import new_reports, watch_loads
from cadastra.streaming.refresh_log import REFRESH_LOG_SCHEMA

from . import bruteforce as B
from .test_records import FOLDERS, check

RECORDS = "rec_id bigint, file_name string, rec binary"


@FOLDERS
def test_roll_totals(spark, folder):
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for population, layout, names in (("parcel", B.PARCEL, ("OLDT", "OLDF", "NEWT", "NEWF")), ("condo", B.CONDO, ("OT", "OF", "T", "F"))):
        latest = {B.field(r["rec"], layout, "PID"): r["rec"] for r in sorted(B.rows(folder, f"{population}_records"), key=lambda r: r["rec_id"])}
        for pid, rec in latest.items():
            boro, tc, bc = (B.field(rec, layout, n).strip(" ") for n in ("BORO", "TC", "BC"))
            if pid is None or tc == "3" or (population == "parcel" and bc == "R0"):
                continue
            for label, name in zip(("OLDT", "OLDF", "NEWT", "NEWF"), names):
                for key in {(b, t) for b in (boro, "ALL") for t in (tc[:1], "ALL")}:
                    own = totals[population, label, *key]
                    own[0] += 1
                    for i, part in enumerate(("AVT", "EXT", "TXBL"), 1):
                        own[i] += B.field(rec, layout, name + part) or 0
    check(Q.assessment_roll_totals(spark, folder), [(*k, *v) for k, v in totals.items()],
          ["population", "snapshot", "boro", "tax_class", "properties", "assessed", "exempt", "taxable"])


def shares(values):
    """Share of values up to each number, nulls smallest."""
    known = sorted(float(v) for v in values if v is not None)
    return lambda x: (len(values) - len(known) + sum(v <= x for v in known)) / len(values)


def test_field_drift(spark, sf0001):
    by_date = defaultdict(list)
    for r in B.rows(sf0001, "parcel_archive"):
        found = re.search(r"\.D(\d{6})", r["file_name"])
        if found:
            by_date[dt.datetime.strptime(found[1], "%y%m%d").date()].append(r["rec"])
    dates = sorted(by_date)
    got = {(r.field, r.file_date): r for r in Q.extract_field_drift(spark, sf0001).collect()}
    numeric = {n: o + w for n, (o, w, kind, _) in B.PARCEL.items() if kind != "char"}
    assert set(got) == {(n, d) for n in numeric for d in dates[1:]} and len(numeric) == 204
    for name, end in numeric.items():
        values = {d: [B.field(rec, B.PARCEL, name) if len(rec) >= end else None for rec in by_date[d]] for d in dates}
        for before, date in zip(dates, dates[1:]):
            a, b, row = shares(values[before]), shares(values[date]), got[name, date]
            points = {float(v) for d in (before, date) for v in values[d] if v is not None} | {float("-inf")}
            assert (row.records, row.nulls) == (len(values[date]), values[date].count(None))
            assert abs(row.distance - max(abs(a(x) - b(x)) for x in points)) <= 0.02, (name, date)


def test_field_drift_without_records(spark):
    assert extract_field_drift(spark.createDataFrame([], RECORDS)).collect() == []


def new_values(folder):
    """Plain version of the values that the detail fields get, by parcel."""
    lines = {(r["pid"], r["sub_code"].strip(" ").upper(), r["gross_area"], r["unit_type"], r["units"]) for r in B.rows(folder, "parcel_subareas")}
    out = defaultdict(lambda: dict.fromkeys(SOURCES, 0))
    largest = {}
    for pid, code, area, unit, units in lines:
        if code in SUBAREA_FIELDS:
            out[pid][SUBAREA_FIELDS[code]] += area or 0
        field = {"K": "HTLKEY", "R": "HTLROOM"}.get((unit or "").strip(" ").upper())
        if code == "HTL" and field and units is not None:
            largest[pid, field] = max(units, largest.get((pid, field), units))
    for (pid, field), units in largest.items():
        out[pid][field] = units
    for r in B.rows(folder, "parcel_outbuildings"):
        for field, kind in GARAGE_FIELDS.items():
            if (r["ob_code"].strip(" ").upper(), (r["ob_type"] or "").strip(" ").upper()) == kind:
                out[r["pid"]][field] += r["units"] or 0
    return out


def newest_files(spark):
    return max(glob.glob(OutputStore(spark).folder("parcel_extract_files") + "/v=*"))


@FOLDERS
def test_refreshed_records(spark, folder):
    values, want = new_values(folder), []
    rows = B.rows(folder, "parcel_records")
    for r in rows:
        rec, changed, pid = bytearray(r["rec"]), 0, B.field(r["rec"], B.PARCEL, "PID")
        if pid is not None and len(rec) == 2491:
            for field in SOURCES:
                at, width, kind, _ = B.PARCEL[field]
                value = values[pid][field]
                digits = width if kind == "zoned" else 2 * width - 1
                if len(str(abs(value))) > digits or (kind == "zoned" and value < 0):
                    own, value = b"\x40" * width, None
                elif kind == "zoned":
                    own = str(value).zfill(width).encode("cp037")
                else:
                    own = bytes.fromhex(str(abs(value)).zfill(digits) + ("D" if value < 0 else "C"))
                changed += B.field(r["rec"], B.PARCEL, field) != value
                rec[at:at + width] = own
        want.append((r["rec_id"], pid, bytes(rec), changed))
    got = Q.extract_detail_refresh(spark, folder)
    check(got, want, ["rec_id", "pid", "rec", "changed"])
    files = {p.rsplit("/", 1)[-1]: open(p, "rb").read() for p in glob.glob(newest_files(spark) + "/*") if "_attempts" not in p}
    new = {rec_id: rec for rec_id, _, rec, _ in want}
    expected = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r["rec_id"]):
        expected[r["file_name"]] += new[r["rec_id"]]
    assert files == expected


def test_values_without_room_and_second_refresh(spark, sf0001):
    rec = next(r["rec"] for r in B.rows(sf0001, "parcel_records") if B.field(r["rec"], B.PARCEL, "PID") is not None)
    pid = B.field(rec, B.PARCEL, "PID")
    records = spark.createDataFrame([(1, "a", rec), (2, "a", rec[:-1]), (3, "b", b"\x40" * 2491)], RECORDS)
    areas = spark.createDataFrame([(pid, "OFF", 10 ** 9, None, None), (pid, "RET", -5, None, None), (pid, "FDN", -7, None, None), (pid, "LOF", 10 ** 9, None, None)],
                                  "pid bigint, sub_code string, gross_area bigint, unit_type string, units int")
    none = spark.createDataFrame([], "pid bigint, ob_code string, ob_type string, units int")
    once = {r.rec_id: r for r in refresh_details(records, areas, none).collect()}
    read = lambda name: B.field(bytes(once[1].rec), B.PARCEL, name)
    assert [read(n) for n in ("OFFSQFT", "RETSQFT", "FDNSF", "LOFTSF", "GARSQFT")] == [None, None, -7, None, 0]
    assert [(bytes(once[i].rec), once[i].changed) for i in (2, 3)] == [(rec[:-1], 0), (b"\x40" * 2491, 0)]
    again = refresh_details(spark.createDataFrame([(i, r.file_name, r.rec) for i, r in once.items()], RECORDS), areas, none).collect()
    assert {r.rec_id: (r.rec, r.changed) for r in again} == {i: (r.rec, 0) for i, r in once.items()}


def test_record_files_of_an_empty_table(spark, tmp_path):
    assert write_record_files(spark.createDataFrame([], RECORDS), f"{tmp_path}/none") == []


def test_overdue_loads_are_reported_once(spark, tmp_path):
    """Files arrive one by one, between them the watch stops; rows come late, repeat or have no time."""
    rng, start, limit = random.Random(5), dt.datetime(2024, 1, 1), dt.timedelta(days=7)
    source, store = str(tmp_path / "log"), OutputStore(spark, str(tmp_path / "out"))
    seen, reported = set(), []
    for batch in range(4):
        rows = []
        for i in range(12):
            when = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randint(0, 20) + 15 * batch * (rng.random() < 0.7), microseconds=rng.randint(0, 1))
            rows.append((100 * batch + i, rng.choice(["EDWPRD", "EDWPRD", "EDWQA"]), "s", rng.choice([None, "P", "FDW_HIST"]), rng.choice("ab"), when, start, 1))
        spark.createDataFrame(rows + rows[:2], REFRESH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        seen |= {(r[4], r[5]) for r in rows if r[1] == "EDWPRD" and r[3] != "FDW_HIST" and r[5]}
        newest, want = max(t for _, t in seen), set()
        for table in "ab":
            times = sorted(t for name, t in seen if name == table)
            want |= {(table, t, after) for t, after in zip(times, [*times[1:], None]) if (after or newest) - t > limit}
        got = watch_loads(spark, source, limit, store).collect()
        assert {tuple(r)[1:] for r in got} == want and len(got) == len(want)
        new = {(r.table_nm, r.last_load) for r in new_reports(spark, store, source, batch, limit).collect()}
        assert new == {w[:2] for w in want} - set(reported) and not new & set(reported)
        reported += new
    assert reported
