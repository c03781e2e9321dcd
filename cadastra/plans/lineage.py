"""Where warehouse and archive tables come from: by shared columns, and by names that differ in a few letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.relational import ordered_list
from .catalog import MANUAL_KEY_MARK, PRODUCTION, WAREHOUSE
from .crosswalk import PRODUCTION_SCHEMA, cama_candidate

TABLE = ["source_system", "table_catalog", "table_schema", "table_name"]
VIEW_MARK = "VW_CAMA_"
SNAPSHOT_COLUMN = "DATE_KEY"


def column_sets(columns: DataFrame) -> DataFrame:
    """Each table's different column names as a sorted array."""
    return columns.groupBy(*TABLE).agg(F.array_sort(F.collect_set("column_name")).alias("cols"))


def best_sources(wanted: DataFrame, sources: DataFrame) -> DataFrame:
    """For each column set in ``wanted`` the source that shares most columns with it.

    Of several sources the one with the fewest columns wins, then the smallest
    ``place``. ``wanted`` has ``cols``; ``sources`` has ``cols`` (each set once) and
    ``place``. Returns ``cols``, ``source`` (``place`` and ``cols`` of the source)
    and ``shared``; sets that share nothing with any source are left out.

    Columns are looked up in the order of how few sources have them. Comparing a
    set with the sources of its rarest column shows how many columns can be shared
    at least, say k. Every source that shares k or more has one of the set's
    columns except its k - 1 most frequent ones, so only those are looked up. Column
    names that most tables have, such as ids, are hardly ever needed.
    """
    posted = sources.select(F.xxhash64("cols").alias("source_id"), F.explode("cols").alias("column"))
    frequency = posted.groupBy("column").agg(F.count(F.lit(1)).alias("n"))
    ids = wanted.select(F.xxhash64("cols").alias("id"), "cols")
    by_rarity = W.partitionBy("id").orderBy("n", "column")
    known = (ids.select("id", F.explode("cols").alias("column")).join(frequency, "column")
             .select("id", "column", F.row_number().over(by_rarity).alias("nth"), F.count(F.lit(1)).over(W.partitionBy("id")).alias("known")))
    own = sources.select(F.xxhash64("cols").alias("source_id"), "place", F.col("cols").alias("source_cols"))

    def compared(looked_up: DataFrame) -> DataFrame:
        pairs = looked_up.join(posted, "column").select("id", "source_id").distinct()
        shared = F.size(F.array_intersect("cols", "source_cols")).alias("shared")
        return pairs.join(ids, "id").join(own, "source_id").select("id", "cols", "place", "source_cols", shared)

    least = compared(known.where("nth = 1")).groupBy("id").agg(F.max("shared").alias("least"))
    needed = known.join(least, "id").where(F.col("nth") <= F.col("known") - F.col("least") + 1)
    order = F.struct(-F.col("shared"), F.size("source_cols"), "place")
    return compared(needed).groupBy("id").agg(F.min_by(F.struct("cols", F.struct("place", F.col("source_cols").alias("cols")).alias("source"), "shared"), order).alias("best")).select("best.*")


def table_source_match(columns: DataFrame, keys: DataFrame) -> DataFrame:
    """For each table outside production, the production table that shares most column names with it, and its keys.

    The source's keys hold for a table that has all their columns. A snapshot
    table with the additional column ``DATE_KEY`` is identified by the keys and that
    column, if it is its source with this one column more; otherwise its keys stay unknown.
    Tables with the same columns are compared once.
    """
    tables = column_sets(columns)
    others = tables.where(F.col("source_system") != PRODUCTION)
    place = F.struct("table_schema", "table_name", "table_catalog")
    sources = tables.where(F.col("source_system") == PRODUCTION).groupBy("cols").agg(F.min(place).alias("place"))
    best = best_sources(others.select("cols").distinct(), sources)
    named = ~F.col("column_name").contains(MANUAL_KEY_MARK)
    lists = keys.where(named).groupBy(F.struct("table_schema", "table_name", "table_catalog").alias("place")).agg(
        ordered_list("column_name", "ordinal_position").alias("keys"), F.collect_set("column_name").alias("key_cols"))
    has_keys = F.size(F.array_except("key_cols", "cols")) == 0
    new_snapshot = F.array_contains("cols", SNAPSHOT_COLUMN) & ~F.array_contains("source.cols", SNAPSHOT_COLUMN)
    one_more = F.size("cols") == F.size("source.cols") + 1
    suffix = F.when(~new_snapshot, "").when(one_more, f", {SNAPSHOT_COLUMN}")
    return (others.join(best, "cols", "left").join(lists, F.col("source.place") == lists["place"], "left")
            .select(*TABLE, F.col("source.place.table_schema").alias("from_schema"), F.col("source.place.table_name").alias("from_table"),
                    F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"), F.size("cols").cast("bigint").alias("cols"),
                    (F.coalesce("shared", F.lit(0)) / F.size("cols")).alias("share"), F.when(has_keys, F.concat("keys", suffix)).alias("primary_keys")))


def part_of(name: Column, length: Column, nth: Column, parts: int, shift: Column | None = None) -> Column:
    """Part ``nth`` (from 0) of ``parts`` nearly equal parts of a name with ``length`` characters, read ``shift`` characters further on in ``name``."""
    start = F.floor(length * nth / parts)
    end = F.floor(length * (nth + 1) / parts)
    at = start if shift is None else start + shift
    # no part is read before the name's beginning or beyond its end
    whole = (at >= 0) & (at + end - start <= F.char_length(name))
    return F.when(whole, F.substring(name, (at + 1).cast("int"), (end - start).cast("int")))


def near_names(left: DataFrame, right: DataFrame, edits: int) -> DataFrame:
    """Pairs of ``left_name`` and ``right_name`` at most ``edits`` insertions, deletions or replacements of a character apart.

    Both sides hold each name once. A right name is cut into ``edits`` + 1 parts. If
    the names are near, one part is untouched and stands in the left name too, at most
    ``edits`` places away. So names meet by equal parts, and only those are compared.
    """
    parts = edits + 1
    numbers = F.sequence(F.lit(0), F.lit(edits))
    length = F.char_length("right_name")
    cut = right.select("right_name", length.alias("length"), F.explode(numbers).alias("nth")).withColumn("part", part_of(F.col("right_name"), F.col("length"), F.col("nth"), parts))
    around = F.sequence(F.lit(-edits), F.lit(edits))
    sought = (left.select("left_name", F.explode(around).alias("more")).select("left_name", (F.char_length("left_name") + F.col("more")).alias("length")).where("length >= 0")
              .select("*", F.explode(numbers).alias("nth")).select("*", F.explode(around).alias("shift"))
              .withColumn("part", part_of(F.col("left_name"), F.col("length"), F.col("nth"), parts, F.col("shift"))).drop("shift").where("part is not null").distinct())
    return (sought.join(cut, ["length", "nth", "part"]).select("left_name", "right_name").distinct()
            .withColumn("edits", F.levenshtein("left_name", "right_name", edits)).where("edits >= 0"))


def name_exception_candidates(columns: DataFrame, edits: int = 3) -> DataFrame:
    """Production tables named almost like a warehouse view that matches none, likeliest first.

    A view's ``base_name`` is its name behind the last ``VW_CAMA_``, without its first
    ``_HIST``. ``views`` counts the views with that name.
    """
    name = F.col("table_name")
    views = columns.where((F.col("source_system") == WAREHOUSE) & name.contains(VIEW_MARK)).select("table_name").distinct()
    bases = views.groupBy(F.regexp_replace(cama_candidate(name), r"^(.*?)_HIST", "$1").alias("base_name")).agg(F.count(F.lit(1)).alias("views"))
    production = columns.where((F.col("source_system") == PRODUCTION) & (F.col("table_schema") == PRODUCTION_SCHEMA)).select(name.alias("cama_name")).distinct()
    unmatched = bases.join(production, F.col("base_name") == F.col("cama_name"), "left_anti")
    found = near_names(unmatched.select(F.col("base_name").alias("left_name")), production.select(F.col("cama_name").alias("right_name")), edits)
    similarity = 1 - F.col("edits") / F.greatest(F.char_length("base_name"), F.char_length("cama_name"))
    return (found.withColumnsRenamed({"left_name": "base_name", "right_name": "cama_name"}).join(unmatched, "base_name")
            .select("base_name", "cama_name", "edits", similarity.alias("similarity"), "views").orderBy(F.col("similarity").desc(), "base_name", "cama_name"))
