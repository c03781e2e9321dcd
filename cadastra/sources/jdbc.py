"""Metadata scans of the source databases over JDBC.

Each reader sends one catalog query to the database (filters written into the
query run there) and returns a DataFrame shaped like the metadata tables the
catalog jobs take: ``src_columns``, ``src_keys``, ``db_tables``,
``db_partitions`` and ``refresh_log``. Connection details (URL, user, driver)
come from the caller; nothing here names a server.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SQL Server: columns, primary-key columns, tables with their partitions, schemas
SQLSERVER_COLUMNS = (
    "SELECT TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, ORDINAL_POSITION, DATA_TYPE, "
    "CHARACTER_MAXIMUM_LENGTH, NUMERIC_PRECISION FROM INFORMATION_SCHEMA.COLUMNS")
SQLSERVER_PRIMARY_KEYS = (
    "SELECT k.TABLE_CATALOG, k.TABLE_SCHEMA, k.TABLE_NAME, k.COLUMN_NAME, k.ORDINAL_POSITION, k.CONSTRAINT_SCHEMA, "
    "k.CONSTRAINT_NAME FROM INFORMATION_SCHEMA.TABLE_CONSTRAINTS c INNER JOIN INFORMATION_SCHEMA.KEY_COLUMN_USAGE k "
    "ON k.CONSTRAINT_SCHEMA = c.CONSTRAINT_SCHEMA AND k.CONSTRAINT_NAME = c.CONSTRAINT_NAME "
    "WHERE c.CONSTRAINT_TYPE = 'PRIMARY KEY'")
SQLSERVER_TABLES = (
    "SELECT t.object_id, t.schema_id, s.name AS schema_name, t.name AS table_name, t.modify_date "
    "FROM sys.tables t INNER JOIN sys.schemas s ON s.schema_id = t.schema_id")
SQLSERVER_PARTITIONS = (
    "SELECT partition_id, object_id, index_id, partition_number, rows AS row_count FROM sys.partitions")
# Oracle: columns of one owner (schema); COLUMN_ID gives the column order
ORACLE_COLUMNS = (
    "SELECT OWNER, TABLE_NAME, COLUMN_NAME, DATA_TYPE, COLUMN_ID, DATA_LENGTH, DATA_PRECISION "
    "FROM ALL_TAB_COLUMNS WHERE OWNER = '{owner}'")
# Load log of a warehouse: a table or view of one schema, with one row per load
REFRESH_LOG = "SELECT * FROM {schema}.{view}"

_IDENT = re.compile(r"^[A-Za-z0-9_$#]+$")


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               fetch_size: int = 10000) -> DataFrame:
    """Rows of ``query`` run by the database (Spark adds projection and simple filters)."""
    r = spark.read.format("jdbc").option("url", url).option("query", query).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()


def _lower(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def as_src_columns(df: DataFrame, source_system: str) -> DataFrame:
    """SQL Server-shaped column rows to the ``src_columns`` layout."""
    d = _lower(df)
    return d.select(F.lit(source_system).alias("source_system"), "table_catalog", "table_schema", "table_name",
                    "column_name", F.col("ordinal_position").cast("int").alias("ordinal_position"), "data_type",
                    F.col("character_maximum_length").cast("int").alias("char_max_length"),
                    F.col("numeric_precision").cast("int").alias("numeric_precision"))


def as_src_columns_oracle(df: DataFrame, source_system: str, catalog: str) -> DataFrame:
    """Oracle ``ALL_TAB_COLUMNS`` rows to the ``src_columns`` layout (owner = schema)."""
    d = _lower(df)
    return d.select(F.lit(source_system).alias("source_system"), F.lit(catalog).alias("table_catalog"),
                    F.col("owner").alias("table_schema"), "table_name", "column_name",
                    F.col("column_id").cast("int").alias("ordinal_position"), "data_type",
                    F.col("data_length").cast("int").alias("char_max_length"),
                    F.col("data_precision").cast("int").alias("numeric_precision"))


def as_src_keys(df: DataFrame) -> DataFrame:
    d = _lower(df)
    return d.select("table_catalog", "table_schema", "table_name", "column_name",
                    F.col("ordinal_position").cast("int").alias("ordinal_position"),
                    "constraint_schema", "constraint_name")


def as_refresh_log(df: DataFrame) -> DataFrame:
    """Load-log rows to the ``refresh_log`` layout; ``log_id``, ``logged_at`` and ``rows_loaded`` are null if the log lacks them."""
    d = _lower(df)
    own = lambda name, kind: (F.col(name) if name in d.columns else F.lit(None)).cast(kind).alias(name)
    return d.select(own("log_id", "bigint"), "db_nm", "schema_nm", "project_nm", "table_nm",
                    F.col("ts_refresh").cast("timestamp").alias("ts_refresh"), own("logged_at", "timestamp"),
                    own("rows_loaded", "bigint"))


def refresh_log(spark: SparkSession, url: str, schema: str, view: str, properties: dict | None = None) -> DataFrame:
    """All rows of a warehouse's load log; both names must be plain identifiers."""
    for name in (schema, view):
        if not _IDENT.match(name):
            raise ValueError(f"not a plain name: {name!r}")
    return as_refresh_log(read_query(spark, url, REFRESH_LOG.format(schema=schema, view=view), properties))


def sqlserver_metadata(spark: SparkSession, url: str, properties: dict | None = None,
                       source_system: str = "PROD") -> dict[str, DataFrame]:
    """The four production metadata tables read from one SQL Server database."""
    return {
        "src_columns": as_src_columns(read_query(spark, url, SQLSERVER_COLUMNS, properties), source_system),
        "src_keys": as_src_keys(read_query(spark, url, SQLSERVER_PRIMARY_KEYS, properties)),
        "db_tables": _lower(read_query(spark, url, SQLSERVER_TABLES, properties)),
        "db_partitions": _lower(read_query(spark, url, SQLSERVER_PARTITIONS, properties)),
    }


def oracle_columns(spark: SparkSession, url: str, owner: str, catalog: str, source_system: str,
                   properties: dict | None = None) -> DataFrame:
    """Column rows of one Oracle owner; the owner name is upper-cased and must be a plain identifier."""
    o = owner.upper()
    if not _IDENT.match(o):
        raise ValueError(f"not a plain schema name: {owner!r}")
    return as_src_columns_oracle(read_query(spark, url, ORACLE_COLUMNS.format(owner=o), properties),
                                 source_system, catalog)
