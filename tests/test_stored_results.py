"""Results that are kept and added to (load statistics, word index), extract folders, and peers, against plain versions."""

import datetime as dt
import random
import statistics as S
import uuid

import pytest

from cadastra import queries as Q
from cadastra.operators import word_index
from cadastra.plans.peers import value_peer_comparison
from cadastra.sinks import OutputStore
from cadastra.sources.extracts import RECORD_LENGTHS, read_extract_files, read_extracts, record_length
from cadastra.streaming.refresh_log import REFRESH_LOG_SCHEMA
from cadastra.streaming.statistics import update_statistics


@pytest.fixture
def store(spark, tmp_path):
    return OutputStore(spark, str(tmp_path))


def test_statistics_continue_from_the_last_day(spark, store):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    rows = [(i, "EDWPRD", "s", None, f"T{rng.randint(0, 30)}", rng.choice([None, start + dt.timedelta(days=rng.randint(-3, 9))]), start + dt.timedelta(hours=rng.randint(0, 200)),
             None if i % 9 == 0 else rng.randint(0, 1000)) for i in range(400)]
    log = spark.createDataFrame(rows + rows[:50], REFRESH_LOG_SCHEMA)
    for days in (1, 4, 20):
        got = update_statistics(spark, log.where(f"logged_at < timestamp'2024-03-01' + interval {days} days"), store, "s").orderBy("day").collect()
    assert update_statistics(spark, log, store, "s").count() == len(got) == len({r[6].date() for r in rows})
    for r in got:
        upto = [x for x in rows if x[6].date() <= r.day]
        refreshed, sizes = [x[5] for x in upto if x[5]], [x[7] for x in upto if x[7] is not None]
        assert (r.loads, r.loads_to_date) == (sum(x[6].date() == r.day for x in rows), len(upto))
        assert (r.first_refresh, r.last_refresh) == (min(refreshed), max(refreshed))
        assert abs(r.tables - len({x[4] for x in upto})) <= 1
        assert min(sum(x <= r.median_rows for x in sizes), sum(x >= r.median_rows for x in sizes)) >= 0.48 * len(sizes)


def test_word_index_finds_what_a_scan_finds(spark, store):
    rng = random.Random(5)
    words = ["parcel", "PID", "id", "À VÉRIFIER", "a", "hearing\ndate", "", " x ", "x" * 3000]
    texts = [(i % 25, rng.choice([None, " ".join(rng.choices(words, k=rng.randint(1, 4)))])) for i in range(90)]
    queries = ["parcel pid", "ID", "À vérifier", "a", "hear date", "nowhere", "xxxx id"]
    for part in (texts[:40], texts[30:], texts[:5]):
        word_index.add_texts(store, "w", spark.createDataFrame(part, "key int, text string"))
    got = {(r.query, r.key) for r in word_index.search(spark, store, "w", queries).collect()}
    own = {k: [t.lower() for key, t in texts if key == k and t is not None] for k, _ in texts}
    assert got == {(q, k) for q in queries for k, ts in own.items() if all(any(term.lower() in t for t in ts) for term in q.split())}


def test_word_index_keeps_one_run_for_each_place(spark, store):
    texts = spark.createDataFrame([(1, "PARCEL"), (1, "parcel"), (2, "Parcel"), (3, ""), (4, None), (5, "id"), (5, "id")], "key int, text string")
    word_index.add_texts(store, "w", texts)
    runs = store.read_all("w_runs")
    assert sorted(r.run for r in runs.collect()) == ["arc", "cel", "d", "el", "id", "l", "par", "rce"]
    assert (store.read_all("w_texts").count(), store.read_all("w_keys").count()) == (3, 4)
    store.write_parquet("w_texts", store.read_all("w_texts"))  # texts that two runs added at once
    store.write_parquet("w_keys", store.read_all("w_keys"))
    got = word_index.texts_with(store, "w", ["EL", "l", "rce", "d", "arcel", "x"]).collect()
    assert sorted(map(tuple, got)) == [("EL", 1), ("EL", 2), ("arcel", 1), ("arcel", 2), ("d", 5), ("l", 1), ("l", 2), ("rce", 1), ("rce", 2)]


def test_catalog_search_equals_a_scan(spark, sf0001):
    columns, notes = (spark.read.parquet(f"{sf0001}/{n}.parquet").collect() for n in ("src_columns", "field_notes"))
    plain = lambda *names: tuple(n.strip(" ").upper() for n in names)
    described = {}
    for n in notes:
        described.setdefault(plain(n.owner, n.table_name, n.column_name), []).append(n.description)
    want = set()
    for c in columns:
        texts = [t.lower() for t in (c.table_name, c.column_name, *described.get(plain(c.table_schema, c.table_name, c.column_name), []))]
        want |= {(q, c.source_system, c.table_catalog, c.table_schema, c.table_name, c.column_name) for q in Q.CATALOG_SEARCHES if all(any(w.lower() in t for t in texts) for w in q.split())}
    got = list(map(tuple, Q.catalog_word_search(spark, sf0001).collect()))
    assert len(got) == len(want) and set(got) == want


def test_extract_folders(spark, tmp_path):
    assert [record_length(n, RECORD_LENGTHS["parcel"]) for n in ("EXT.D111101", "EXT.D111102", "EXT.D120504.RESEND", "EXT", "EXT.D999999")] == [2249, 2354, 2491, 2491, 2491]
    rng = random.Random(1)
    # made-up bytes; one file's last record is cut off
    files = {"EXT.D110616": (2249, 7, 0), "EXT.D190114": (2491, 3000, 0), "EXT.D120101": (2354, 5, 100), "EXT.D130101": (2491, 0, 0)}
    data = {n: rng.randbytes(length * count + rest) for n, (length, count, rest) in files.items()}
    for n, content in data.items():
        (tmp_path / n).write_bytes(content)
    got = {(r.file_name, r.record_no): (r.complete, bytes(r.rec)) for r in read_extract_files(spark, str(tmp_path), RECORD_LENGTHS["parcel"]).collect()}
    want = {(n, i + 1): (len(data[n]) - i * length >= length, data[n][i * length:(i + 1) * length])
            for n, (length, count, rest) in files.items() for i in range(count + bool(rest))}
    assert got == want


def test_fields_of_extract_files(spark, tmp_path):
    rec = bytearray(" ".encode("cp037") * 2205)
    for at, value in ((1, f"{1000000007:011d}"), (71, "      2024"), (81, "R4"), (573, "000000450")):
        rec[at - 1:at - 1 + len(value)] = value.encode("cp037")
    (tmp_path / "CONDO.D190114").write_bytes(bytes(rec) * 2 + bytes(rec[:90]))
    got = [tuple(r) for r in read_extracts(spark, {"condo": str(tmp_path)}).orderBy("record_no").collect()]
    assert got == [("condo", "CONDO.D190114", i, i < 3, 1000000007, 2024, "R4", 450 if i < 3 else None) for i in (1, 2, 3)]


def test_peers_of_the_extract(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/parcel_records.parquet")
    decoded = Q.parcel_extract_decode(spark, sf0001).select("rec_id", "PID", "BORO", "BC", "FMV", "GROSQFT").where("PID is not null").collect()
    latest = {}
    for r in sorted(decoded, key=lambda r: r.rec_id):
        latest[int(r.PID)] = (r.BORO.strip(" "), r.BC.strip(" "), float(r.FMV) / float(r.GROSQFT) if r.FMV is not None and r.GROSQFT else None)
    values = {}
    for boro, bc, v in latest.values():
        values.setdefault((boro, bc), []).extend([v] * (v is not None))
    got = {r.pid: r for r in value_peer_comparison(records).collect()}
    assert got.keys() == latest.keys()
    for pid, (boro, bc, v) in latest.items():
        own, r = values[boro, bc], got[pid]
        median = S.median(own) if own else None
        assert (r.boro, r.bc, r.value_sqft, r.peers) == (boro, bc, v, len(own)) and r.peer_median == pytest.approx(median)
        assert r.ratio == (pytest.approx(v / median) if v is not None and median else None)


def test_stored_results_do_not_meet(spark, sf0001):
    assert OutputStore(spark, f"/tmp/none-{uuid.uuid4().hex}").read_all("x") is None
    first, second = (Q.refresh_statistics_to_date(spark, sf0001).orderBy("day").collect() for _ in range(2))
    assert first and [r[:5] for r in first] == [r[:5] for r in second]
