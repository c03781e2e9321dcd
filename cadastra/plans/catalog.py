"""Table catalogs built from database metadata.

Inputs are metadata tables: column rows (``src_columns``: one row per column of
every source system), primary-key rows (``src_keys``), production tables
(``db_tables``) and their partitions (``db_partitions``), and the warehouse
load log (``refresh_log``). Each catalog has one row per table with its column
count, ordered column list, column-name prefix, key list, row count and last
change. All steps are grouped aggregations and equi-joins; the per-table
column lists are the only per-group collections and are bounded by the width
of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import ends_with_year, not_in_set
from ..functions.text import prefix_before_underscore
from ..operators.relational import first_by_order, latest_by_order, ordered_list, typed_null, union_all_by_name

PRODUCTION, WAREHOUSE, ARCHIVE = "PROD", "EDW", "ARCH"
WAREHOUSE_CATALOG, ARCHIVE_CATALOG = "FDW", "IAS"
PRODUCTION_LOAD_DB = "EDWPRD"
HISTORY_PROJECT = "FDW_HIST"
# schemas left out of the published list (housekeeping and staging areas)
HOUSEKEEPING_SCHEMAS = ["dbo", "COMMON", "internal", "DATA_BACKUP", "DataBackup", "CONV", "NYC_STAGE"]
MANUAL_KEY_MARK = "_MNC"

CATALOG_COLUMNS = ["table_catalog", "table_schema", "table_name", "columns", "column_names",
                   "prefix", "primary_keys", "records", "last_update"]


def column_summary(columns: DataFrame, keys: list[str]) -> DataFrame:
    """Per table: column count, names joined by ', ' in ordinal order, first column."""
    return columns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("columns"),
        ordered_list("column_name", "ordinal_position").alias("column_names"),
        first_by_order("column_name", "ordinal_position").alias("first_column"),
    )


def column_count_by_table(src_columns: DataFrame) -> DataFrame:
    return column_summary(src_columns, ["source_system", "table_catalog", "table_schema", "table_name"])


def table_prefixes(src_columns: DataFrame) -> DataFrame:
    """Prefix of each table: its first column's name before the first underscore."""
    g = src_columns.groupBy("source_system", "table_schema", "table_name").agg(
        first_by_order("column_name", "ordinal_position").alias("first_column"))
    return g.withColumn("prefix", prefix_before_underscore(F.col("first_column")))


def primary_key_lists(src_keys: DataFrame) -> DataFrame:
    """Ordered key list per table, leaving out manual-entry (``_MNC``) columns."""
    k = src_keys.filter(~F.col("column_name").contains(MANUAL_KEY_MARK))
    return k.groupBy("table_catalog", "table_schema", "table_name").agg(
        ordered_list("column_name", "ordinal_position").alias("primary_keys"),
        F.count(F.lit(1)).alias("key_columns"))


def partition_row_total(db_tables: DataFrame, db_partitions: DataFrame) -> DataFrame:
    """Rows per production table: heap (0) and clustered (1) partitions summed; index copies ignored."""
    p = (db_partitions.filter(F.col("index_id").isin(0, 1))
         .groupBy("object_id").agg(F.sum("row_count").alias("records"),
                                   F.count(F.lit(1)).alias("partitions")))
    return (db_tables.join(p, "object_id", "left")
            .select("object_id", "schema_name", "table_name", "records",
                    F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
                    F.col("modify_date").alias("last_update")))


def prod_table_catalog(src_columns: DataFrame, src_keys: DataFrame, db_tables: DataFrame,
                       db_partitions: DataFrame) -> DataFrame:
    keys = ["table_catalog", "table_schema", "table_name"]
    cols = column_summary(src_columns.filter(F.col("source_system") == PRODUCTION), keys)
    pk = primary_key_lists(src_keys).drop("key_columns")
    rows = (partition_row_total(db_tables, db_partitions)
            .groupBy("schema_name", "table_name")
            .agg(F.sum("records").alias("records"), F.max("last_update").alias("last_update"))
            .withColumnRenamed("table_name", "_t"))
    out = (cols.join(pk, keys, "left")
           .join(rows, (F.col("table_schema") == F.col("schema_name")) & (F.col("table_name") == F.col("_t")), "left"))
    return out.select("table_catalog", "table_schema", "table_name", "columns", "column_names",
                      prefix_before_underscore(F.col("first_column")).alias("prefix"),
                      "primary_keys", "records", "last_update")


def latest_refresh_per_table(refresh_log: DataFrame) -> DataFrame:
    """Latest production load per (db, schema, table), history loads skipped.

    A missing load time counts as the latest. Computed as one aggregation
    (partial aggregation before the shuffle), so a table with a very large log
    costs one row per task, not one task.
    """
    r = refresh_log.filter((F.col("db_nm") == PRODUCTION_LOAD_DB)
                           & not_in_set(F.col("project_nm"), [HISTORY_PROJECT]))
    best = latest_by_order(r, ["db_nm", "schema_nm", "table_nm"],
                           order=[F.col("ts_refresh").isNull(), F.col("ts_refresh"), F.col("log_id")],
                           values=["project_nm", "ts_refresh"])
    return best.select("db_nm", "schema_nm", "table_nm", "project_nm",
                       F.concat(F.lit("VW_"), F.col("table_nm")).alias("fdw_name"),
                       F.col("ts_refresh").alias("last_update"))


def warehouse_table_catalog(src_columns: DataFrame, refresh_log: DataFrame) -> DataFrame:
    keys = ["table_schema", "table_name"]
    cols = column_summary(src_columns.filter(F.col("source_system") == WAREHOUSE), keys)
    latest = latest_refresh_per_table(refresh_log).select(
        F.col("schema_nm"), F.col("fdw_name"), F.col("last_update"))
    j = cols.join(latest, (F.col("table_schema") == F.col("schema_nm")) & (F.col("table_name") == F.col("fdw_name")), "left")
    prefix = F.when(F.col("table_name").contains("VW_CAMA") & F.col("first_column").contains("_"),
                    F.substring_index(F.col("first_column"), "_", 1))
    return j.select(F.lit(WAREHOUSE_CATALOG).alias("table_catalog"), "table_schema", "table_name", "columns",
                    "column_names", prefix.alias("prefix"), typed_null("string").alias("primary_keys"),
                    "last_update")


def archive_table_catalog(src_columns: DataFrame) -> DataFrame:
    cols = column_summary(src_columns.filter(F.col("source_system") == ARCHIVE), ["table_schema", "table_name"])
    return cols.select(F.lit(ARCHIVE_CATALOG).alias("table_catalog"), "table_schema", "table_name", "columns",
                       "column_names", typed_null("string").alias("prefix"),
                       typed_null("string").alias("primary_keys"), typed_null("bigint").alias("records"),
                       typed_null("timestamp").alias("last_update"))


def all_tables_list(prod: DataFrame, warehouse: DataFrame, archive: DataFrame) -> DataFrame:
    """The three catalogs stacked by column name; missing columns are NULL."""
    return union_all_by_name([prod, warehouse, archive]).select(*CATALOG_COLUMNS)


def published_table_list(all_tables: DataFrame) -> DataFrame:
    """Browsable list: no yearly copies (``_20NN``), no housekeeping schemas; NULLs kept."""
    keep = (~F.coalesce(ends_with_year(F.col("table_name")), F.lit(False))
            & not_in_set(F.col("table_schema"), HOUSEKEEPING_SCHEMAS))
    return all_tables.filter(keep).select(
        F.col("table_catalog").alias("database"), F.col("table_schema").alias("schema"), "table_name",
        "prefix", F.col("columns").alias("cols"), "records", "primary_keys")


def table_summary(published: DataFrame) -> DataFrame:
    """Published tables per database, NULL as its own group, database ascending (NULL last)."""
    return (published.groupBy("database").agg(F.count(F.lit(1)).alias("tables"))
            .orderBy(F.col("database").asc_nulls_last()))


def pts_table_list(src_columns: DataFrame) -> DataFrame:
    """Current PTS warehouse views (no ``_HIST``) with column counts and short names."""
    w = src_columns.filter((F.col("source_system") == WAREHOUSE) & F.col("table_name").contains("VW_PTS")
                           & ~F.col("table_name").contains("_HIST"))
    g = w.groupBy("table_name").agg(F.count(F.lit(1)).alias("cols"))
    return g.select("table_name", "cols",
                    F.regexp_replace("table_name", r"^(.*?)VW_PTS_*", "$1").alias("pts_name"))
