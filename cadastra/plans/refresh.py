"""Rebuild of every catalog output in dependency order.

Each step writes a new version of its output; the next step reads that
written version rather than recomputing it from the inputs. Nothing is
deleted or overwritten, so a run that fails part-way leaves the previous
complete versions readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import with_row_number
from ..sinks import OutputStore
from ..sources.tables import Tables
from . import catalog as C
from . import crosswalk as X
from . import dictionary as N


def export_crosswalk(store: OutputStore, crosswalk: DataFrame, name: str) -> DataFrame:
    """Write the crosswalk as one numbered file, by view and refresh date, and return the numbered rows.

    Readers expect a single file with one header; it has a row per warehouse view.
    """
    order = [F.col("fdw_name").asc_nulls_last(), F.col("last_update").asc_nulls_last()]
    numbered = with_row_number(crosswalk, order, "row_num").select("row_num", *X.CROSSWALK_COLUMNS)
    store.write_csv(name, numbered.coalesce(1).sortWithinPartitions("row_num"), null_value="")
    return numbered


def export_dictionary(store: OutputStore, dictionary: DataFrame) -> DataFrame:
    """Write the column dictionary in its published order, and return it so; files are read back in no certain order."""
    ordered = N.in_dictionary_order(dictionary)
    store.write_csv("prod_column_dictionary_csv", ordered, null_value="NA")
    return ordered


def rebuild_catalog(spark: SparkSession, t: Tables, store: OutputStore | None = None) -> DataFrame:
    """Write all catalog outputs and return one row per output: ``name``, ``rows``."""
    store = store or OutputStore(spark)
    cols = t.src_columns
    store.write_parquet("prod_columns", cols.filter(F.col("source_system") == C.PRODUCTION))
    prod = store.save_and_reload("prod_table_catalog",
                                 C.prod_table_catalog(cols, t.src_keys, t.db_tables, t.db_partitions))
    store.write_parquet("warehouse_columns", cols.filter(F.col("source_system") == C.WAREHOUSE))
    wh = store.save_and_reload("warehouse_table_catalog", C.warehouse_table_catalog(cols, t.refresh_log))
    arch = store.save_and_reload("archive_table_catalog", C.archive_table_catalog(cols))
    all_tables = store.save_and_reload("all_tables_list", C.all_tables_list(prod, wh, arch))
    store.write_csv("all_tables_list_csv", all_tables, null_value="")
    published = store.save_and_reload("published_table_list", C.published_table_list(all_tables))
    order = [F.col("database").asc_nulls_last(), F.col("schema").asc_nulls_last(), F.col("table_name").asc_nulls_last()]
    store.write_csv("published_table_list_csv", with_row_number(published, order), null_value="")
    base = store.save_and_reload("warehouse_crosswalk_base",
                                 X.crosswalk_base(wh, prod, C.latest_refresh_per_table(t.refresh_log)))
    crosswalk = store.save_and_reload("warehouse_crosswalk", X.warehouse_crosswalk(base, check=True))
    export_crosswalk(store, crosswalk, "warehouse_crosswalk_csv")
    dictionary = store.save_and_reload("prod_column_dictionary",
                                       N.prod_column_dictionary(cols, t.src_keys, t.field_notes))
    export_dictionary(store, dictionary)
    outputs = [("prod_table_catalog", prod), ("warehouse_table_catalog", wh), ("archive_table_catalog", arch),
               ("all_tables_list", all_tables), ("published_table_list", published),
               ("warehouse_crosswalk", crosswalk), ("prod_column_dictionary", dictionary)]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows") for n, df in outputs]
    return reduce(DataFrame.unionAll, counts)
