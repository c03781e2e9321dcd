"""Search for words over texts that are kept ready by their three-letter parts.

Each text is split into all runs of three letters, lower-cased, and each run
knows the texts that hold it. A term is looked up by its middle run, and only
the texts found so are compared in full. A term of one or two letters is the beginning
of a run; for its last place in a text, the ends of the text are runs too. New texts
are added as one more part of the index; the older parts stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import search_terms
from ..sinks import OutputStore

WIDTH = 3


def runs_of(text: Column) -> Column:
    """All different runs of ``WIDTH`` characters of a text, and its shorter ends."""
    length = F.char_length(text)
    return F.when(length > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), length), lambda i: F.substring(text, i, F.lit(WIDTH))))).otherwise(F.array())


def add_texts(store: OutputStore, name: str, texts: DataFrame) -> None:
    """Add ``texts`` (``key`` and ``text``) to the index ``name``; what it holds already is left out.

    Equal texts are kept once, with all their keys beside them.
    """
    rows = texts.where("text is not null").select("key", F.lower("text").alias("text"))
    text_id = F.md5("text").alias("text_id")  # added after the shuffles, which it would fill: it doesn't compress
    keys, known = store.read_all(f"{name}_keys"), store.read_all(f"{name}_texts")
    new_keys = rows.distinct().select(text_id, "key")
    new_texts = rows.select("text").distinct().select(text_id, "text")
    if known is not None:
        new_keys, new_texts = new_keys.join(keys, ["text_id", "key"], "left_anti"), new_texts.join(known, "text_id", "left_anti")
    # the texts last: a run that ends before leaves texts to be added again, never texts without their runs
    runs = new_texts.select("text_id", F.explode(runs_of(F.col("text"))).alias("run"))
    store.write_parquet(f"{name}_keys", new_keys)
    # in order, so that a search skips the files and row groups without its runs
    store.write_parquet(f"{name}_runs", runs.sort("run"))
    store.write_parquet(f"{name}_texts", new_texts)


def texts_with(store: OutputStore, name: str, terms: Sequence[str]) -> DataFrame:
    """``term`` and ``key`` of every indexed text that contains the term, lower-cased; only texts with a run of a term are compared."""
    runs, texts = store.read_all(f"{name}_runs"), store.read_all(f"{name}_texts")
    found = []
    for term in terms:
        low = term.lower()
        start = max(0, (len(low) - WIDTH) // 2)
        run = low[start:start + WIDTH]
        found.append(runs.where(F.startswith("run", F.lit(run))).select(F.lit(term).alias("term"), F.lit(low).alias("low"), "text_id"))
    hits = reduce(DataFrame.unionAll, found).distinct().join(texts, "text_id").where(F.contains("text", "low"))
    # texts and keys that are stored twice go here at last
    return hits.select("term", "text_id").join(store.read_all(f"{name}_keys"), "text_id").select("term", "key").distinct()


def search(spark: SparkSession, store: OutputStore, name: str, queries: Sequence[str]) -> DataFrame:
    """``query`` and ``key`` wherever each of the query's terms is contained in at least one of the key's texts."""
    terms = sorted({t for q in queries for t in search_terms(q)})
    asked = spark.createDataFrame([(q, t, len(set(search_terms(q)))) for q in queries for t in set(search_terms(q))], "query string, term string, wanted int")
    hits = texts_with(store, name, terms).join(asked, "term")
    return hits.groupBy("query", "key").agg(F.count(F.lit(1)).alias("n"), F.first("wanted").alias("wanted")).where("n = wanted").select("query", "key")


def catalog_texts(columns: DataFrame, notes: DataFrame) -> DataFrame:
    """``key`` (a column's full name) and each ``text`` it is searched by: its table's name, its own, and its notes.

    Notes are matched by owner, table and column without regard to letter case and surrounding blanks.
    """
    key = F.struct("source_system", "table_catalog", "table_schema", "table_name", "column_name").alias("key")
    plain = lambda *names: F.struct(*(F.upper(F.trim(F.col(c))).alias(f"k{i}") for i, c in enumerate(names)))
    own = columns.select(key, F.explode(F.array("table_name", "column_name")).alias("text"))
    described = notes.select(plain("owner", "table_name", "column_name").alias("note"), F.col("description").alias("text")).distinct()
    return own.unionAll(columns.select(key, plain("table_schema", "table_name", "column_name").alias("of")).join(described, F.col("of") == F.col("note")).select("key", "text"))


def search_catalog(spark: SparkSession, columns: DataFrame, notes: DataFrame, queries: Sequence[str], store: OutputStore, name: str) -> DataFrame:
    """Bring the index ``name`` up to date with the catalog, and answer the searches from it."""
    add_texts(store, name, catalog_texts(columns, notes))
    return search(spark, store, name, queries).select("query", "key.*")
