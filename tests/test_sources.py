"""Readers: fixed-length record files, JDBC metadata (in-memory Derby), CSV hand-off files."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cadastra import queries as Q
from cadastra.plans import catalog as C
from cadastra.plans.records import PARCEL, parcel_value_fields
from cadastra.sinks import OutputStore
from cadastra.sources import csv_files, fixed_length, jdbc

from .compare import canon_rows


def test_fixed_length_files_round_trip(spark, sf0001):
    recs = pq.read_table(os.path.join(sf0001, "parcel_records.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="cadastra-extract-")
    half = len(recs) // 2
    for name, part in (("EXT.D250107", recs[:half]), ("EXT.D250121", recs[half:])):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"".join(r["rec"] for r in part))
    df = fixed_length.read_fixed_length(spark, folder, PARCEL.length)
    assert df.count() == len(recs)
    assert df.select("rec_id").distinct().count() == len(recs)
    assert sorted(bytes(r.rec) for r in df.collect()) == sorted(r["rec"] for r in recs)
    assert {r.file_name for r in df.select("file_name").distinct().collect()} == {"EXT.D250107", "EXT.D250121"}
    a = parcel_value_fields(df).drop("rec_id")
    b = parcel_value_fields(spark.read.parquet(os.path.join(sf0001, "parcel_records.parquet"))).drop("rec_id")
    assert canon_rows(a.collect()) == canon_rows(b.collect())


def test_jdbc_metadata_scan_with_derby(spark, sf0001):
    url = "jdbc:derby:memory:cadastra_meta;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    src = spark.read.parquet(os.path.join(sf0001, "src_columns.parquet")).filter(F.col("source_system") == "PROD")
    shaped = src.select(F.col("table_catalog").alias("TABLE_CATALOG"), F.col("table_schema").alias("TABLE_SCHEMA"),
                        F.col("table_name").alias("TABLE_NAME"), F.col("column_name").alias("COLUMN_NAME"),
                        F.col("ordinal_position").alias("ORDINAL_POSITION"), F.col("data_type").alias("DATA_TYPE"),
                        F.col("char_max_length").alias("CHARACTER_MAXIMUM_LENGTH"),
                        F.col("numeric_precision").alias("NUMERIC_PRECISION"))
    shaped.write.mode("overwrite").jdbc(url, "META_COLUMNS", properties=props)
    q = ('SELECT "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME", "ORDINAL_POSITION", "DATA_TYPE", '
         '"CHARACTER_MAXIMUM_LENGTH", "NUMERIC_PRECISION" FROM META_COLUMNS')
    got = jdbc.as_src_columns(jdbc.read_query(spark, url, q, props), "PROD")
    assert got.columns == src.columns
    assert canon_rows(got.collect()) == canon_rows(src.collect())
    a = C.column_count_by_table(got)
    b = C.column_count_by_table(src)
    assert canon_rows(a.collect()) == canon_rows(b.collect())


def test_oracle_owner_must_be_plain():
    import pytest

    with pytest.raises(ValueError):
        jdbc.oracle_columns(None, "jdbc:none", "x'; drop", "C", "ARCH")


def test_refresh_log_is_shaped_like_the_table(spark, sf0001):
    import pytest

    log = spark.read.parquet(os.path.join(sf0001, "refresh_log.parquet"))
    source = log.select(*(F.col(c).alias(c.upper()) for c in reversed(log.columns)))
    got = jdbc.as_refresh_log(source)
    assert got.dtypes == log.dtypes and canon_rows(got.collect()) == canon_rows(log.collect())
    short = jdbc.as_refresh_log(source.drop("LOG_ID", "LOGGED_AT", "ROWS_LOADED"))
    assert short.dtypes == log.dtypes and short.count() == log.count()
    with pytest.raises(ValueError):
        jdbc.refresh_log(None, "jdbc:none", "S", "V; drop")


def test_published_csv_round_trip(spark, sf001):
    published = Q.published_table_list(spark, sf001)
    store = OutputStore(spark)
    path = store.latest("published_table_list_csv")
    back = csv_files.read_csv(spark, path, published.schema, row_number_column="row_num")
    assert canon_rows(back.collect()) == canon_rows(published.collect())
    raw = spark.read.option("header", True).csv(path)
    assert raw.columns[0] == "row_num"
    assert sorted(int(r.row_num) for r in raw.collect()) == list(range(1, published.count() + 1))


def test_numbered_export_parts_are_in_row_order(spark, sf001):
    import csv
    import glob

    Q.published_table_list(spark, sf001)
    from urllib.parse import urlparse

    path = urlparse(OutputStore(spark).latest("published_table_list_csv")).path
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    nums = []
    for p in parts:
        with open(p, newline="") as fh:
            nums += [int(r["row_num"]) for r in csv.DictReader(fh)]
    assert nums == list(range(1, len(nums) + 1))
    assert len(nums) > 0


def test_numbered_export_over_many_parts(spark):
    import csv
    import glob
    from urllib.parse import urlparse

    from cadastra.operators.relational import with_row_number

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.range(0, 5000, numPartitions=8).select((F.col("id") * 7919 % 5000).alias("k"))
        path = urlparse(OutputStore(spark).write_csv("numbered_parts_check", with_row_number(df, [F.col("k")]))).path
    finally:
        spark.conf.set(key, before)
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert len(parts) > 1
    rows = []
    for p in parts:
        with open(p, newline="") as fh:
            rows += [(int(r["row_num"]), int(r["k"])) for r in csv.DictReader(fh)]
    assert rows == [(i + 1, i) for i in range(5000)]
