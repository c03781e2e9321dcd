"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, value: Column, rows_per_class: int) -> tuple[list, dict]:
    """At most ``rows_per_class`` documents of each class, chosen by a hash of their id, and the classes' sizes.

    ``labels`` has ``doc_id`` and the column ``label``; only labels that documents may be
    learned from should be given. Returns rows (``label``, ``value``), where ``value`` is
    an expression over the documents' columns. Ids are chosen before any text is read.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).alias("label")).where("doc_id is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for name in sorted(sizes):
        some = known.where(F.col("label") == F.lit(name)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = some if chosen is None else chosen.union(some)
    if chosen is None:
        return [], sizes
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), value.alias("value"))
    return own.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "value").select("label", "value").collect(), sizes
