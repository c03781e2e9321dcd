"""Jobs with write steps, streams and approximate results."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cadastra import queries as Q
from cadastra.plans import catalog as C
from cadastra.sinks import OutputStore
from cadastra.streaming import refresh_log as S

from .compare import canon_rows


def _split_log(src_dir: str, parts: int = 3) -> tuple[str, list[str]]:
    """The refresh log cut by arrival time into ``parts`` files, written to a new folder."""
    t = pq.read_table(os.path.join(src_dir, "refresh_log.parquet"))
    t = t.sort_by("logged_at")
    folder = tempfile.mkdtemp(prefix="cadastra-log-")
    step = (t.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        f = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        files.append(f)
    return folder, files


def test_stream_latest_resumes_and_counts_late_rows(spark, sf001):
    folder, files = _split_log(sf001, 3)
    staged = tempfile.mkdtemp(prefix="cadastra-stage-")
    store = OutputStore(spark, tempfile.mkdtemp(prefix="cadastra-out-"))
    # the stream sees the files one run at a time, last arrivals last
    for i, f in enumerate(files):
        os.rename(f, os.path.join(staged, os.path.basename(f)))
        got = S.stream_latest_refresh(spark, staged, store)
        batch = C.latest_refresh_per_table(spark.read.parquet(staged))
        assert canon_rows(got.drop("project_nm").collect()) == canon_rows(batch.drop("project_nm").collect()), i
    again = S.stream_latest_refresh(spark, staged, store)
    assert again.count() == got.count()
    assert again.select("db_nm", "schema_nm", "table_nm").distinct().count() == again.count()
    del folder


def test_stream_incremental_load_adds_each_row_once(spark, sf001):
    folder, files = _split_log(sf001, 2)
    staged = tempfile.mkdtemp(prefix="cadastra-stage-")
    store = OutputStore(spark, tempfile.mkdtemp(prefix="cadastra-out-"))
    for f in files:
        os.rename(f, os.path.join(staged, os.path.basename(f)))
        S.stream_incremental_load(spark, staged, store)
    hist = S.stream_incremental_load(spark, staged, store)
    src = spark.read.parquet(os.path.join(sf001, "refresh_log.parquet"))
    assert hist.count() == src.select("log_id").distinct().count()
    assert canon_rows(hist.collect()) == canon_rows(src.distinct().collect())
    del folder


def test_stream_over_a_single_file(spark, sf001):
    got = Q.refresh_log_stream_latest(spark, sf001)
    want = Q.latest_refresh_per_table(spark, sf001)
    assert canon_rows(got.drop("project_nm").collect()) == canon_rows(want.drop("project_nm").collect())


def test_catalog_refresh_counts_equal_each_job(spark, sf001):
    counts = {r["name"]: r["rows"] for r in Q.catalog_refresh_entry(spark, sf001).collect()}
    assert set(counts) == {"prod_table_catalog", "warehouse_table_catalog", "archive_table_catalog",
                           "all_tables_list", "published_table_list", "warehouse_crosswalk",
                           "prod_column_dictionary"}
    for name, n in counts.items():
        assert getattr(Q, name)(spark, sf001).count() == n, name


def test_row_numbered_export(spark, sf001):
    out = Q.row_numbered_export(spark, sf001)
    rows = out.orderBy("row_num").collect()
    assert [r.row_num for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.fdw_name, r.last_update is None, r.last_update) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1], k[2] or 0))
    assert out.columns[0] == "row_num"
    assert out.count() == Q.warehouse_crosswalk(spark, sf001).count()


def test_approx_filter_bounds_within_five_percent(spark, sf001):
    got = {r["column"]: r for r in Q.approx_filter_bounds(spark, sf001).collect()}
    df = spark.read.parquet(os.path.join(sf001, "parcel_subareas.parquet"))
    n = df.count()
    for c in df.columns:
        exact = df.select(F.count_distinct(c)).first()[0]
        assert abs(got[c]["distinct"] - exact) <= 0.05 * exact, c
        assert got[c]["rows"] == n
        assert got[c]["nulls"] == df.filter(F.col(c).isNull()).count()


def test_quarantine_outputs_written(spark, sf001):
    status = Q.extract_load_with_quarantine(spark, sf001)
    store = OutputStore(spark)
    typed = store.read_parquet("parcel_extract_typed")
    quarantined = store.read_parquet("parcel_extract_quarantine")
    assert typed.count() == status.filter("status = 'ok'").count()
    assert quarantined.count() == status.filter("status <> 'ok'").count()
    assert len(typed.columns) == 2 + 372
