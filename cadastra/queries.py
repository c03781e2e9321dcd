"""Entry points: one function per job, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that publish something (catalog lists, exports, typed extract tables)
write it through :class:`cadastra.sinks.OutputStore` under the shared output
root and return the written data read back, so what a caller sees is what was
published. All other jobs return a lazy DataFrame.

Timestamps are UTC: every entry point pins the session time zone to UTC.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import census, lookup, word_index
from .operators.relational import duplicate_keys, with_row_number
from .plans import archive as A
from .plans import catalog as C
from .plans import crosswalk as X
from .plans import details as D
from .plans import detail_refresh as U
from .plans import dictionary as N
from .plans import lineage as L
from .plans import loads as W
from .plans import records as R
from .plans.drift import extract_field_drift as compare_files
from .plans.peers import value_peer_comparison as compare_with_peers
from .plans.refresh import export_crosswalk, export_dictionary, rebuild_catalog
from .plans.roll import assessment_roll_totals as total_roll
from .sinks import OutputStore
from .sources.extracts import write_record_files
from .sources.tables import Tables
from .streaming import refresh_log as S

# the project's own input tables
PROJECT_TABLES = ["parcel_records", "condo_records", "parcel_subareas", "parcel_outbuildings", "parcel_land_lines",
                  "condo_lots", "src_columns", "src_keys", "db_tables", "db_partitions", "refresh_log", "field_notes"]

# tables whose keys are searched for: all but the raw records, which have one field besides their ids
KEY_SEARCH_TABLES = [t for t in PROJECT_TABLES if not t.endswith("_records")]

# parameters of the standing lookups
NOTE_SEARCH = "unit value"
CATALOG_SEARCHES = ["parcel pid", "hearing", "id", "vw_pts À VÉRIFIER", "date_key"]
TABLE_NAME_PATTERN = "^vw_(pts|pdm)_.*_20[0-9]{2}$"
PUBLISHED_SEARCH = "real_prop pid"
TEXT_LENGTH_RANGE = (10, 255)
LOAD_TIME_RANGE = (datetime(2024, 6, 1, 0, 0, 0, tzinfo=timezone.utc),
                   datetime(2024, 6, 30, 23, 59, 59, 999999, tzinfo=timezone.utc))
LOAD_DATABASES = ["EDWDEV", "EDWQA"]
KEY_FLAG_CHOICE = ["true", "na"]
COMBINED_DATABASES = ["FDW", "RPPROD"]
COMBINED_COLS_RANGE = (5, 50)
COMBINED_NAME_SEARCH = "cama hist"
DISPLAY_WIDTH = 15


def _t(spark: SparkSession, base_dir: str) -> Tables:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base_dir)


# ---------------------------------------------------------------- catalog inputs, not written

def table_row_census(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return census.table_row_census(t.get, PROJECT_TABLES)


def partition_row_total(spark, base_dir):
    t = _t(spark, base_dir)
    return C.partition_row_total(t.db_tables, t.db_partitions)


def key_uniqueness_check(spark, base_dir):
    t = _t(spark, base_dir)
    return duplicate_keys(t.parcel_land_lines, ["pid", "line_no"])


def primary_key_lists(spark, base_dir):
    return C.primary_key_lists(_t(spark, base_dir).src_keys)


def column_count_by_table(spark, base_dir):
    return C.column_count_by_table(_t(spark, base_dir).src_columns)


def table_prefixes(spark, base_dir):
    return C.table_prefixes(_t(spark, base_dir).src_columns)


def history_table_pairs(spark, base_dir):
    return X.history_table_pairs(_t(spark, base_dir).src_columns)


def note_dedupe(spark, base_dir):
    return N.note_dedupe(_t(spark, base_dir).field_notes)


def latest_refresh_per_table(spark, base_dir):
    return C.latest_refresh_per_table(_t(spark, base_dir).refresh_log)


def pts_table_list(spark, base_dir):
    return C.pts_table_list(_t(spark, base_dir).src_columns)


# ---------------------------------------------------------------- catalogs (lazy forms)

def _prod_catalog(t: Tables) -> DataFrame:
    return C.prod_table_catalog(t.src_columns, t.src_keys, t.db_tables, t.db_partitions)


def _warehouse_catalog(t: Tables) -> DataFrame:
    return C.warehouse_table_catalog(t.src_columns, t.refresh_log)


def _all_tables(t: Tables) -> DataFrame:
    return C.all_tables_list(_prod_catalog(t), _warehouse_catalog(t), C.archive_table_catalog(t.src_columns))


def _published(t: Tables) -> DataFrame:
    return C.published_table_list(_all_tables(t))


def _crosswalk_base(t: Tables) -> DataFrame:
    return X.crosswalk_base(_warehouse_catalog(t), _prod_catalog(t), C.latest_refresh_per_table(t.refresh_log))


def _prod_dictionary(t: Tables) -> DataFrame:
    return N.prod_column_dictionary(t.src_columns, t.src_keys, t.field_notes)


# ---------------------------------------------------------------- catalogs, written

def prod_table_catalog(spark, base_dir):
    t = _t(spark, base_dir)
    store = OutputStore(spark)
    store.write_parquet("prod_columns", t.src_columns.filter(F.col("source_system") == C.PRODUCTION))
    return store.save_and_reload("prod_table_catalog", _prod_catalog(t))


def warehouse_table_catalog(spark, base_dir):
    t = _t(spark, base_dir)
    store = OutputStore(spark)
    store.write_parquet("warehouse_columns", t.src_columns.filter(F.col("source_system") == C.WAREHOUSE))
    return store.save_and_reload("warehouse_table_catalog", _warehouse_catalog(t))


def archive_table_catalog(spark, base_dir):
    t = _t(spark, base_dir)
    return OutputStore(spark).save_and_reload("archive_table_catalog", C.archive_table_catalog(t.src_columns))


def all_tables_list(spark, base_dir):
    t = _t(spark, base_dir)
    store = OutputStore(spark)
    out = store.save_and_reload("all_tables_list", _all_tables(t))
    store.write_csv("all_tables_list_csv", out, null_value="")
    return out


def _published_export(spark, published: DataFrame) -> None:
    order = [F.col("database").asc_nulls_last(), F.col("schema").asc_nulls_last(), F.col("table_name").asc_nulls_last()]
    numbered = with_row_number(published, order, "row_num")
    OutputStore(spark).write_csv("published_table_list_csv", numbered, null_value="")


def published_table_list(spark, base_dir):
    t = _t(spark, base_dir)
    out = OutputStore(spark).save_and_reload("published_table_list", _published(t))
    _published_export(spark, out)
    return out


def all_tables_summary(spark, base_dir):
    return C.table_summary(_published(_t(spark, base_dir)))


def warehouse_crosswalk(spark, base_dir):
    t = _t(spark, base_dir)
    store = OutputStore(spark)
    base = store.save_and_reload("warehouse_crosswalk_base", _crosswalk_base(t))
    out = store.save_and_reload("warehouse_crosswalk", X.warehouse_crosswalk(base, check=True))
    export_crosswalk(store, out, "warehouse_crosswalk_csv")
    return out


def history_key_inference(spark, base_dir):
    return X.history_key_inference(_crosswalk_base(_t(spark, base_dir)))


def history_name_groups(spark, base_dir):
    return X.history_name_groups(_crosswalk_base(_t(spark, base_dir)))


def refresh_name_collisions(spark, base_dir):
    return X.refresh_name_collisions(C.latest_refresh_per_table(_t(spark, base_dir).refresh_log))


def crosswalk_summary_by_db(spark, base_dir):
    return X.crosswalk_summary(X.warehouse_crosswalk(_crosswalk_base(_t(spark, base_dir)), check=False))


def row_numbered_export(spark, base_dir):
    t = _t(spark, base_dir)
    store = OutputStore(spark)
    base = store.save_and_reload("warehouse_crosswalk_base", _crosswalk_base(t))
    return export_crosswalk(store, X.warehouse_crosswalk(base, check=True), "crosswalk_export")


def prod_column_dictionary(spark, base_dir):
    t = _t(spark, base_dir)
    store = OutputStore(spark)
    return export_dictionary(store, store.save_and_reload("prod_column_dictionary", _prod_dictionary(t)))


def documentation_gaps(spark, base_dir):
    t = _t(spark, base_dir)
    return N.documentation_gaps(t.src_columns, t.field_notes)


def crosswalk_column_match(spark, base_dir):
    return X.crosswalk_column_match(_t(spark, base_dir).src_columns)


def table_source_match(spark, base_dir):
    t = _t(spark, base_dir)
    return L.table_source_match(t.src_columns, t.src_keys)


def name_exception_candidates(spark, base_dir):
    return L.name_exception_candidates(_t(spark, base_dir).src_columns)


def market_value_history(spark, base_dir):
    t = _t(spark, base_dir)
    return A.market_value_history(t.parcel_archive, t.condo_archive)


def value_peer_comparison(spark, base_dir):
    return compare_with_peers(_t(spark, base_dir).parcel_records)


def property_value_periods(spark, base_dir):
    t = _t(spark, base_dir)
    return A.property_value_periods(t.parcel_archive, t.condo_archive)


def test_load_baseline(spark, base_dir):
    return W.test_load_baseline(_t(spark, base_dir).refresh_log)


def merged_column_dictionary(spark, base_dir):
    t = _t(spark, base_dir)
    return N.merged_column_dictionary(t.src_columns, t.field_notes)


def display_truncate(spark, base_dir):
    from .functions.text import truncate_display
    p = _published(_t(spark, base_dir))
    return p.select("database", "schema", "table_name",
                    truncate_display(F.col("table_name"), DISPLAY_WIDTH).alias("short_name"))


def name_base64(spark, base_dir):
    from .functions.text import base64_text
    p = _published(_t(spark, base_dir))
    return p.select("database", "schema", "table_name", base64_text(F.col("table_name")).alias("encoded"))


def catalog_refresh_entry(spark, base_dir):
    return rebuild_catalog(spark, _t(spark, base_dir))


# ---------------------------------------------------------------- lookups

def column_smart_search(spark, base_dir):
    n = _t(spark, base_dir).field_notes
    return lookup.column_search(n, "description", NOTE_SEARCH).select("note_id", "table_name", "column_name")


def column_regex_search(spark, base_dir):
    c = _t(spark, base_dir).src_columns.select("source_system", "table_schema", "table_name")
    return lookup.column_search(c, "table_name", TABLE_NAME_PATTERN, regex=True).distinct()


def global_search(spark, base_dir):
    return lookup.global_search(_published(_t(spark, base_dir)), PUBLISHED_SEARCH)


def numeric_range_filter(spark, base_dir):
    c = _t(spark, base_dir).src_columns
    lo, hi = TEXT_LENGTH_RANGE
    return lookup.range_filter(c, "char_max_length", lo, hi).select(
        "source_system", "table_schema", "table_name", "column_name", "char_max_length")


def date_range_filter(spark, base_dir):
    r = _t(spark, base_dir).refresh_log
    lo, hi = LOAD_TIME_RANGE
    return lookup.range_filter(r, "ts_refresh", lo, hi).select("log_id", "table_nm", "ts_refresh")


def value_in_set_filter(spark, base_dir):
    r = _t(spark, base_dir).refresh_log
    return lookup.in_set_filter(r, "db_nm", LOAD_DATABASES).select("log_id", "db_nm", "table_nm")


def logical_filter(spark, base_dir):
    return lookup.logical_filter(_prod_dictionary(_t(spark, base_dir)), "primary_key", KEY_FLAG_CHOICE)


def combined_filters(spark, base_dir):
    from .functions.text import smart_match
    p = _published(_t(spark, base_dir))
    lo, hi = COMBINED_COLS_RANGE
    cond = lookup.all_of([lookup.in_set_condition(F.col("database"), COMBINED_DATABASES),
                          lookup.range_condition(F.col("cols"), lo, hi),
                          smart_match(F.col("table_name"), COMBINED_NAME_SEARCH)])
    return p.filter(cond)


def filter_bounds(spark, base_dir):
    r = _t(spark, base_dir).refresh_log
    return lookup.filter_bounds(r, ["log_id", "rows_loaded", "ts_refresh", "logged_at"],
                                ["db_nm", "schema_nm", "project_nm", "table_nm"])


def approx_filter_bounds(spark, base_dir):
    return lookup.approx_filter_bounds(_t(spark, base_dir).parcel_subareas)


def catalog_word_search(spark, base_dir):
    t = _t(spark, base_dir)
    # an index of its own for each call: the tables of different folders don't mix
    return word_index.search_catalog(spark, t.src_columns, t.field_notes, CATALOG_SEARCHES, OutputStore(spark), f"catalog_words_{uuid.uuid4().hex}")


def search_highlight(spark, base_dir):
    n = _t(spark, base_dir).field_notes
    return lookup.search_highlight(n, "description", NOTE_SEARCH).select("note_id", "highlighted")


# ---------------------------------------------------------------- detail lines

def subarea_area_pivot(spark, base_dir):
    return D.subarea_area_pivot(_t(spark, base_dir).parcel_subareas)


def garage_units_pivot(spark, base_dir):
    return D.garage_units_pivot(_t(spark, base_dir).parcel_outbuildings)


def top3_land_lines(spark, base_dir):
    return D.top3_land_lines(_t(spark, base_dir).parcel_land_lines)


def subarea_current_lines(spark, base_dir):
    return D.subarea_current_lines(_t(spark, base_dir).parcel_subareas)


def subarea_resend_summary(spark, base_dir):
    return D.subarea_resend_summary(_t(spark, base_dir).parcel_subareas)


def hotel_keys_rooms(spark, base_dir):
    return D.hotel_keys_rooms(_t(spark, base_dir).parcel_subareas)


def subarea_extract_reconcile(spark, base_dir):
    t = _t(spark, base_dir)
    return D.subarea_extract_reconcile(t.parcel_records, t.parcel_subareas)


def garage_extract_reconcile(spark, base_dir):
    t = _t(spark, base_dir)
    return D.garage_extract_reconcile(t.parcel_records, t.parcel_outbuildings)


def land_line_extract_reconcile(spark, base_dir):
    t = _t(spark, base_dir)
    return D.land_line_extract_reconcile(t.parcel_records, t.parcel_land_lines)


def hotel_extract_reconcile(spark, base_dir):
    t = _t(spark, base_dir)
    return D.hotel_extract_reconcile(t.parcel_records, t.parcel_subareas)


def subarea_orphans(spark, base_dir):
    t = _t(spark, base_dir)
    return D.subarea_orphans(t.parcel_records, t.parcel_subareas, t.parcel_outbuildings, t.parcel_land_lines)


def parcel_area_by_boro(spark, base_dir):
    t = _t(spark, base_dir)
    return D.parcel_area_by_boro(t.parcel_records, t.parcel_subareas)


# ---------------------------------------------------------------- extract records

def parcel_extract_decode(spark, base_dir):
    return R.decode_all(_t(spark, base_dir).parcel_records, R.PARCEL)


def condo_extract_decode(spark, base_dir):
    return R.decode_all(_t(spark, base_dir).condo_records, R.CONDO)


def parcel_value_fields(spark, base_dir):
    return R.parcel_value_fields(_t(spark, base_dir).parcel_records)


def condo_value_fields(spark, base_dir):
    return R.condo_value_fields(_t(spark, base_dir).condo_records)


def _load_with_quarantine(spark, records: DataFrame, layout, name: str) -> DataFrame:
    store = OutputStore(spark)
    checked = R.with_status(records, layout).select("rec_id", "file_name", "status", "rec")
    store.write_parquet(f"{name}_typed", R.decode_all(checked.filter(F.col("status") == "ok"), layout))
    store.write_parquet(f"{name}_quarantine", checked.filter(F.col("status") != "ok"))
    return store.save_and_reload(f"{name}_status", checked.drop("rec"))


def extract_load_with_quarantine(spark, base_dir):
    return _load_with_quarantine(spark, _t(spark, base_dir).parcel_records, R.PARCEL, "parcel_extract")


def condo_load_with_quarantine(spark, base_dir):
    return _load_with_quarantine(spark, _t(spark, base_dir).condo_records, R.CONDO, "condo_extract")


def packed_field_profile(spark, base_dir):
    return R.packed_field_profile(_t(spark, base_dir).parcel_records)


def zoned_field_profile(spark, base_dir):
    return R.zoned_field_profile(_t(spark, base_dir).parcel_records)


def extract_round_trip(spark, base_dir):
    """Per field of the non-condo extract: records whose bytes stay, change or are lost when it is written anew."""
    return R.field_round_trip(_t(spark, base_dir).parcel_records)


def extract_field_drift(spark, base_dir):
    """Distance of each numeric field's values between successive files of the archive."""
    return compare_files(_t(spark, base_dir).parcel_archive)


def assessment_roll_totals(spark, base_dir):
    """Assessed, exempt and taxable totals by borough and tax class, with subtotals."""
    t = _t(spark, base_dir)
    return total_roll(t.parcel_records, t.condo_records)


def extract_detail_refresh(spark, base_dir):
    """The non-condo extract with today's floor areas, garages and hotel units, written as files and returned."""
    t = _t(spark, base_dir)
    store = OutputStore(spark)
    anew = store.save_and_reload("parcel_extract_refreshed", U.refresh_details(t.parcel_records, t.parcel_subareas, t.parcel_outbuildings))
    write_record_files(anew, store.new_version("parcel_extract_files"))
    return anew.drop("file_name")


def condo_packed_field_profile(spark, base_dir):
    return R.packed_field_profile(_t(spark, base_dir).condo_records, R.CONDO)


def condo_zoned_field_profile(spark, base_dir):
    return R.zoned_field_profile(_t(spark, base_dir).condo_records, R.CONDO)


def resent_record_check(spark, base_dir):
    return R.resent_record_check(_t(spark, base_dir).parcel_records)


def extract_text_dates(spark, base_dir):
    return R.extract_text_dates(_t(spark, base_dir).parcel_records)


def file_population_check(spark, base_dir):
    t = _t(spark, base_dir)
    return R.file_population_check(t.parcel_records, t.condo_records)


def fmv_identity_check(spark, base_dir):
    return R.fmv_identity_check(_t(spark, base_dir).parcel_records)


def taxable_value_check(spark, base_dir):
    return R.taxable_value_check(_t(spark, base_dir).parcel_records)


def regulated_units_check(spark, base_dir):
    return R.regulated_units_check(_t(spark, base_dir).parcel_records)


def extract_violation_summary(spark, base_dir):
    return R.extract_violation_summary(_t(spark, base_dir).parcel_records)


def taxable_basis_by_flag(spark, base_dir):
    return R.taxable_basis_by_flag(_t(spark, base_dir).parcel_records)


def class_dependent_source(spark, base_dir):
    return R.class_dependent_source(_t(spark, base_dir).parcel_records)


def condo_change_rollup(spark, base_dir):
    return R.condo_change_rollup(_t(spark, base_dir).condo_records)


def condo_fmv_identity_check(spark, base_dir):
    return R.condo_fmv_identity_check(_t(spark, base_dir).condo_records)


def condo_taxable_value_check(spark, base_dir):
    return R.condo_taxable_value_check(_t(spark, base_dir).condo_records)


def condo_extract_violation_summary(spark, base_dir):
    return R.condo_extract_violation_summary(_t(spark, base_dir).condo_records)


def condo_lot_summary(spark, base_dir):
    return R.condo_lot_summary(_t(spark, base_dir).condo_lots)


def condo_lot_reconcile(spark, base_dir):
    t = _t(spark, base_dir)
    return R.condo_lot_reconcile(t.condo_records, t.condo_lots)


# ---------------------------------------------------------------- streams

def refresh_log_stream_latest(spark, base_dir):
    from .sources.tables import table_path
    _t(spark, base_dir)
    return S.stream_latest_refresh(spark, table_path(base_dir, "refresh_log"))


def refresh_log_incremental_load(spark, base_dir):
    from .sources.tables import table_path
    _t(spark, base_dir)
    return S.stream_incremental_load(spark, table_path(base_dir, "refresh_log"))


def overdue_loads(spark, base_dir):
    """Warehouse tables that went, or still go, without a production load for more than seven days."""
    from .sources.tables import table_path
    from .streaming.overdue import watch_loads
    _t(spark, base_dir)
    return watch_loads(spark, table_path(base_dir, "refresh_log"))


def refresh_statistics_to_date(spark, base_dir):
    from .streaming.statistics import update_statistics
    log = _t(spark, base_dir).refresh_log
    # statistics of their own for each call, built in two runs as a scheduler would: older days first, then the newer ones
    store, name = OutputStore(spark), f"refresh_statistics_{uuid.uuid4().hex}"
    half = log.agg(F.timestamp_micros(((F.unix_micros(F.min("logged_at")) + F.unix_micros(F.max("logged_at"))) / 2).cast("bigint")).alias("at")).first().at
    if half is not None:
        update_statistics(spark, log.where(F.to_date("logged_at") <= F.to_date(F.lit(half))), store, name)
    return update_statistics(spark, log, store, name)
