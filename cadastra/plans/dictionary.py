"""Column dictionaries: catalog columns joined with hand-kept field notes.

``field_notes`` holds descriptions from several sources: ``MANUAL`` notes
kept by analysts, user-field labels of the assessment system (``USRFIELD``,
``PARDAT``, ``ASMT``, ``APRVAL``) and ``LAYOUT`` text of the extract layouts.
Names are compared exactly, case and blanks included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import ends_with_year
from ..operators.relational import ordered_list

PRODUCTION_SCHEMA = "REAL_PROP"
# name fragments of scratch, backup and change-log tables left out of the dictionary
SCRATCH_NAME_PARTS = ["CCV_", "_bkup", "_changelog", "knTest01"]
USER_FIELD_SHEETS = ["PARDAT", "ASMT", "APRVAL"]


def in_dictionary_order(rows: DataFrame) -> DataFrame:
    """Rows as the column dictionary is published: by table, then description, missing ones last."""
    return rows.orderBy(F.col("table_name").asc_nulls_last(), F.col("description").asc_nulls_last())


def note_dedupe(field_notes: DataFrame) -> DataFrame:
    """One description per column: the smallest in binary order; ``notes`` = distinct descriptions."""
    return field_notes.groupBy("owner", "table_name", "column_name").agg(
        F.min("description").alias("description"),
        F.count_distinct("description").alias("notes"))


def prod_column_dictionary(src_columns: DataFrame, src_keys: DataFrame, field_notes: DataFrame) -> DataFrame:
    """Production ``REAL_PROP`` columns with key flag and the manual friendly name."""
    keep = (F.col("source_system") == "PROD") & (F.col("table_schema") == PRODUCTION_SCHEMA)
    keep = keep & ~F.coalesce(ends_with_year(F.col("table_name")), F.lit(False))
    for part in SCRATCH_NAME_PARTS:
        keep = keep & ~F.coalesce(F.col("table_name").contains(part), F.lit(False))
    cols = src_columns.filter(keep)
    kcols = ["table_catalog", "table_schema", "table_name", "column_name"]
    keys = src_keys.select(*kcols).distinct().withColumn("primary_key", F.lit(True))
    notes = field_notes.filter(F.col("note_source") == "MANUAL").select(
        F.col("owner").alias("_o"), F.col("table_name").alias("_t"), F.col("column_name").alias("_c"),
        F.col("field_label").alias("description"))
    j = cols.join(keys, kcols, "left")
    j = j.join(notes, (F.col("table_schema") == F.col("_o")) & (F.col("table_name") == F.col("_t"))
               & (F.col("column_name") == F.col("_c")), "left")
    return in_dictionary_order(j.select("table_name", "column_name", F.col("data_type").alias("type"), "description", "primary_key"))


def merged_column_dictionary(src_columns: DataFrame, field_notes: DataFrame) -> DataFrame:
    """Warehouse columns with one description each, merged from three kinds of notes.

    Candidates per column: the user-field label (the ``USRFIELD`` sheet wins
    over ``PARDAT``/``ASMT``/``APRVAL``, matched on table and column), manual
    notes (matched on owner, table and column, repeats dropped) and layout
    text. The first candidate in alphabetical order among the label and manual
    notes is kept; layout text fills columns that have neither. ``source``
    tells where the description came from.
    """
    cols = src_columns.filter(F.col("source_system") == "EDW").select(
        F.col("table_schema").alias("owner"), "table_name", "column_name", F.col("data_type").alias("type"))
    usr = field_notes.filter(F.col("note_source") == "USRFIELD").groupBy("table_name", "column_name").agg(
        F.min("field_label").alias("_usr"))
    sheets = field_notes.filter(F.col("note_source").isin(USER_FIELD_SHEETS)).groupBy("table_name", "column_name").agg(
        F.min("field_label").alias("_sheet"))
    labels = usr.join(sheets, ["table_name", "column_name"], "full").select(
        "table_name", "column_name", F.coalesce("_usr", "_sheet").alias("description"),
        F.lit("user_field").alias("source"))
    manual = (field_notes.filter(F.col("note_source") == "MANUAL")
              .select("owner", "table_name", "column_name", "description").distinct()
              .withColumn("source", F.lit("manual")))
    layout = field_notes.filter(F.col("note_source") == "LAYOUT").groupBy("table_name", "column_name").agg(
        F.min("description").alias("_layout"))
    cand_l = cols.join(labels, ["table_name", "column_name"], "inner").select(
        "owner", "table_name", "column_name", "description", "source")
    cand_m = cols.select("owner", "table_name", "column_name").join(manual, ["owner", "table_name", "column_name"], "inner")
    cands = cand_l.unionByName(cand_m)
    best = cands.groupBy("owner", "table_name", "column_name").agg(
        F.min_by(F.struct("description", "source"), F.struct("description", "source")).alias("_b"))
    out = (cols.join(best, ["owner", "table_name", "column_name"], "left")
           .join(layout, ["table_name", "column_name"], "left"))
    desc = F.coalesce(F.col("_b.description"), F.col("_layout"))
    src = F.when(F.col("_b.description").isNotNull(), F.col("_b.source")).when(F.col("_layout").isNotNull(), F.lit("layout"))
    return out.select("owner", "table_name", "column_name", "type", desc.alias("description"), src.alias("source"))


def documentation_gaps(columns: DataFrame, notes: DataFrame) -> DataFrame:
    """Per table: its columns, how many have a description in any note, and the names of those without one.

    Notes are matched by owner, table and column without regard to letter case and surrounding blanks.
    """
    table = ["source_system", "table_catalog", "table_schema", "table_name"]
    plain = lambda *names: F.struct(*(F.upper(F.trim(F.col(c))).alias(f"k{i}") for i, c in enumerate(names)))
    described = (notes.where(F.col("description").rlike(r"(?U)\S")).select(plain("owner", "table_name", "column_name").alias("note")).distinct())
    own = columns.groupBy(*table, "column_name").agg(F.min("ordinal_position").alias("place"))
    found = own.join(described, plain("table_schema", "table_name", "column_name") == F.col("note"), "left")
    return (found.withColumn("open", F.when(F.col("note").isNull(), F.col("column_name"))).groupBy(*table)
            .agg(F.count(F.lit(1)).alias("cols"), F.count("note").alias("described"), ordered_list("open", "place").alias("missing")))
