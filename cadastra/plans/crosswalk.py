"""Warehouse-to-production crosswalk and history-key inference.

Every warehouse view is classified by the source database its name shows,
matched to a production ``REAL_PROP`` table by name, and given that table's
prefix and key list plus its latest refresh date. A history view (name with
``_HIST``) that is exactly its current view plus one column and carries a
``DATE_KEY`` inherits the current view's keys followed by ``DATE_KEY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import keyed_update

PRODUCTION_SCHEMA = "REAL_PROP"
# a history copy that is not a warehouse table of its own
EXCLUDED_VIEW = "CAMA_SALEHIST_HIST"
# name exceptions: warehouse spelling -> production spelling
CAMA_NAME_EXCEPTIONS = {"PARCEL_EXTENSIONS": "PARCEL_EXTENSION"}
HISTORY_NAME_EXCEPTIONS = {"INC_LF_INC_ACTUAL": "INCOME_LF_INC_ACTUAL"}

CROSSWALK_COLUMNS = ["fdw_name", "last_update", "cama_name", "cols", "prefix", "primary_keys", "db"]


def source_db(name: Column) -> Column:
    """Source database shown by a view name; the first rule that applies wins."""
    return (F.when(name.contains("CAMA"), "CAMA")
            .when(name.contains("VW_PTS_"), "PTS")
            .when(name.contains("VW_PDM_"), "PDM"))


def cama_candidate(name: Column) -> Column:
    """Name after the last ``VW_CAMA_`` (the whole name when absent)."""
    return F.regexp_replace(name, r"^.*VW_CAMA_", "")


def _remap(c: Column, mapping: dict[str, str]) -> Column:
    out = c
    for a, b in mapping.items():
        out = F.when(c == a, F.lit(b)).otherwise(out)
    return out


def crosswalk_base(warehouse_catalog: DataFrame, prod_catalog: DataFrame, latest_refresh: DataFrame) -> DataFrame:
    """The crosswalk before the history update, with the helper columns the update needs."""
    wh = warehouse_catalog.filter(F.col("table_name") != EXCLUDED_VIEW)
    name = F.col("table_name")
    cand = cama_candidate(name)
    wh = wh.select(
        name.alias("fdw_name"), F.col("columns").alias("cols"), F.col("column_names").alias("fdw_column_names"),
        source_db(name).alias("db"),
        _remap(cand, CAMA_NAME_EXCEPTIONS).alias("_cand"),
        F.when(name.contains("_HIST"), F.regexp_replace(cand, r"^(.*?)_HIST", "$1")).alias("_hist_raw"))
    prod = prod_catalog.filter(F.col("table_schema") == PRODUCTION_SCHEMA).select(
        F.col("table_name").alias("cama_name"), F.col("prefix"), F.col("primary_keys"))
    j = wh.join(prod, wh["_cand"] == prod["cama_name"], "left")
    refresh = latest_refresh.select(F.col("fdw_name").alias("_rname"),
                                    F.to_date(F.col("last_update")).alias("last_update"))
    j = j.join(refresh, j["fdw_name"] == refresh["_rname"], "left")
    hist = _remap(F.col("_hist_raw"), HISTORY_NAME_EXCEPTIONS)
    hist = F.when(hist.isNull() & F.col("cama_name").isNotNull(), F.col("cama_name")).otherwise(hist)
    return j.select("fdw_name", "last_update", "cama_name", "cols", "prefix", "primary_keys", "db",
                    "fdw_column_names", hist.alias("hist_name"))


def history_name_groups(base: DataFrame) -> DataFrame:
    """History base names held by more than one crosswalk row; ``current`` = rows matched to production."""
    return (base.filter(F.col("hist_name").isNotNull()).groupBy("hist_name")
            .agg(F.count(F.lit(1)).alias("n"), F.count("cama_name").alias("current"))
            .filter(F.col("n") > 1))


def history_targets(base: DataFrame) -> DataFrame:
    """History rows to update, with the values the update gives them.

    Targets are rows of a shared history name that match no production table.
    Each takes the prefix of the group's matched (current) row, and its keys
    followed by ``DATE_KEY`` when the history view lists a ``DATE_KEY`` column,
    has exactly one column more than the current view and the current view has
    keys. ``db`` and ``last_update`` are kept.
    """
    groups = history_name_groups(base).select("hist_name")
    in_group = base.join(groups, "hist_name", "left_semi")
    targets = in_group.filter(F.col("cama_name").isNull())
    current = (in_group.filter(F.col("cama_name").isNotNull())
               .select(F.col("cama_name").alias("_cur"), F.col("cols").alias("_cur_cols"),
                       F.col("prefix").alias("_cur_prefix"), F.col("primary_keys").alias("_cur_keys"))
               .distinct())
    j = targets.join(current, targets["hist_name"] == current["_cur"], "left")
    fits = (F.coalesce(F.col("fdw_column_names").contains("DATE_KEY"), F.lit(False))
            & (F.col("_cur_cols") + 1 == F.col("cols")) & F.col("_cur_keys").isNotNull())
    keys = F.when(fits, F.concat(F.col("_cur_keys"), F.lit(", DATE_KEY")))
    return j.select("fdw_name", "last_update", F.lit(None).cast("string").alias("cama_name"),
                    F.col("_cur_prefix").alias("prefix"), keys.alias("primary_keys"), "db")


def history_updates(base: DataFrame) -> DataFrame:
    """Keyed update rows (``fdw_name`` -> new cama_name, prefix, keys); exact repeats counted once.

    A view repeated in the crosswalk (refreshed under two schemas) yields the
    same update twice; that is one update. Two different updates for one view
    remain and make :func:`warehouse_crosswalk` fail.
    """
    return history_targets(base).select("fdw_name", "cama_name", "prefix", "primary_keys").distinct()


def history_key_inference(base: DataFrame) -> DataFrame:
    """One row per history view updated by the inference, values as after the update.

    A view repeated by the refresh join shows its latest refresh date; a missing
    date counts as the latest. The job fails if a view's rows would get different values.
    """
    new = F.struct("prefix", "primary_keys")
    same = F.min(new) == F.max(new)
    only = F.when(same, F.min(new)).otherwise(F.raise_error(F.concat(F.lit("different history values for the view "), "fdw_name")).cast("struct<prefix:string,primary_keys:string>"))
    return (history_targets(base).groupBy("fdw_name")
            .agg(F.when(F.count("last_update") == F.count(F.lit(1)), F.max("last_update")).alias("last_update"), F.first("cama_name").alias("cama_name"),
                 only.alias("new"), F.first("db").alias("db"))
            .select("fdw_name", "last_update", "cama_name", "new.*", "db"))


def warehouse_crosswalk(base: DataFrame, check: bool = True) -> DataFrame:
    """Crosswalk with history views updated by key ``fdw_name``.

    With ``check`` the update fails when it names a view twice with different
    values or names a view that is not in the crosswalk.
    """
    out = keyed_update(base.select(*CROSSWALK_COLUMNS), history_updates(base), "fdw_name", check=check)
    return out.select(*CROSSWALK_COLUMNS)


def crosswalk_summary(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows per source database (NULL its own group), largest first."""
    return (crosswalk.groupBy("db").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("db").asc_nulls_last()))


def history_table_pairs(src_columns: DataFrame) -> DataFrame:
    """Each warehouse history view with its current view's column count and the one-more-column test."""
    wh = (src_columns.filter(F.col("source_system") == "EDW").groupBy("table_name")
          .agg(F.count(F.lit(1)).alias("cols"),
               F.max(F.col("column_name") == "DATE_KEY").alias("has_date_key")))
    hist = wh.filter(F.col("table_name").endswith("_HIST")).select(
        F.col("table_name").alias("hist_name"),
        F.expr("substring(table_name, 1, char_length(table_name) - 5)").alias("current_name"),
        F.col("cols").alias("hist_cols"), "has_date_key")
    cur = wh.select(F.col("table_name").alias("_c"), F.col("cols").alias("current_cols"))
    j = hist.join(cur, hist["current_name"] == cur["_c"], "left")
    return j.select("hist_name", "current_name", "hist_cols", "current_cols",
                    F.coalesce("has_date_key", F.lit(False)).alias("has_date_key"),
                    (F.col("hist_cols") == F.col("current_cols") + 1).alias("one_more"))


def refresh_name_collisions(latest_refresh: DataFrame) -> DataFrame:
    """Warehouse view names whose latest production load exists under more than one schema.

    The crosswalk joins refresh rows by name only, so each such name appears
    once per schema there; this lists them with their schemas and dates.
    """
    g = latest_refresh.groupBy("fdw_name").agg(
        F.count(F.lit(1)).alias("schemas"),
        F.array_join(F.array_sort(F.collect_set("schema_nm")), ", ").alias("schema_names"),
        F.count_distinct(F.to_date("last_update")).alias("dates"))
    return g.filter(F.col("schemas") > 1)


def crosswalk_column_match(columns: DataFrame) -> DataFrame:
    """Columns of each warehouse view and its production table, and which of the two has them.

    A history view without a production table of its own name is matched by its name without ``_HIST``.
    """
    name = F.col("table_name")
    warehouse = columns.where((F.col("source_system") == "EDW") & (name != EXCLUDED_VIEW)).select(name.alias("fdw_name"), "column_name").distinct()
    production = (columns.where((F.col("source_system") == "PROD") & (F.col("table_schema") == PRODUCTION_SCHEMA))
                  .select(name.alias("cama_name"), "column_name").distinct())
    tables = production.select("cama_name").distinct()
    cand = _remap(cama_candidate(F.col("fdw_name")), CAMA_NAME_EXCEPTIONS)
    current = _remap(F.when(cand.contains("_HIST"), F.regexp_replace(cand, r"^(.*?)_HIST", "$1")), HISTORY_NAME_EXCEPTIONS)
    views = (warehouse.select("fdw_name").distinct().select("fdw_name", cand.alias("cand"), current.alias("current"))
             .join(tables.withColumnRenamed("cama_name", "cand").withColumn("own", F.col("cand")), "cand", "left")
             .join(tables.withColumnRenamed("cama_name", "current").withColumn("other", F.col("current")), "current", "left")
             .select("fdw_name", F.coalesce("own", "other").alias("cama_name")).where("cama_name is not null"))
    key = ["fdw_name", "cama_name", "column_name"]
    both = (views.join(warehouse, "fdw_name").select(*key, F.lit(True).alias("w"))
            .union(views.join(production, "cama_name").select(*key, F.lit(False))))
    return both.groupBy(*key).agg(F.bool_or("w").alias("in_warehouse"), F.bool_or(~F.col("w")).alias("in_production"))
