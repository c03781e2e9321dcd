"""Mix the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .rows import settled

#: Fine classes of the sampling order; a source's cut is found in one of them.
CLASSES = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words, runs without ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source, from its total ``source_size``.

    Sources in code-point order, a missing one last, have the ``weights`` in
    turn and divide ``share`` times all words. None gets over ``most`` times
    its own words; what is over goes to the others by weight. One row per
    source, so the running sums see few rows.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_fill = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, after = by_fill.rowsBetween(W.unboundedPreceding, -1), by_fill.rowsBetween(0, W.unboundedFollowing)
    every = W.partitionBy()
    level = (F.col("total") - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))) / F.sum("weight").over(after)
    return (sizes.withColumn("place", (F.row_number().over(by_name) - 1) % len(weights))
            .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("place") + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
            .withColumn("level", level)
            # the first source in fill order that its level does not fill sets the level of the rest
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
                F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(every)["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
        seed: int = 42) -> DataFrame:
    """Number of copies of each document in a mix whose sources have the given weights.

    Every document gets the whole copies that its source's target holds for
    certain; the rest is a Pareto sample: documents are ranked by their random
    odds u/(1-u) over their inclusion odds p/(1-p), and taken in that order up
    to the wanted number of words. p is the share still wanted, raised for
    documents longer than their source's mean and lowered for shorter ones. u
    is a hash of the id, so reruns agree.

    Takes ``doc_id``, ``text`` and ``source``; returns ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target`` and ``copies``. Documents without words
    get whole copies only. Repeated rows are documents of their own. An empty
    table gives an empty result. Only sums by source and class are shuffled, so a
    source may hold most of the rows.
    """
    sized = settled(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                word_count(F.col("text")).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most)
    plan = settled(targets.join(totals.select(F.col("source").alias("name"), "mean"), F.col("source").eqNullSafe(F.col("name")))
                   .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                   .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
                   .select("name", "source_size", "target", "mean", "whole", "rest"))
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    p = F.least(F.lit(0.999), F.greatest(F.lit(1e-9), F.try_divide(F.col("rest"), F.col("source_size"))
                                         * 2 * F.col("size") / F.greatest(F.lit(1.0), F.col("size") + F.col("mean"))))
    order = (u / (1 - u)) / (p / (1 - p))
    ranked = (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("order", F.when((F.col("rest") > 0) & (F.col("size") > 0), order / (1 + order)))
              .withColumn("class", F.floor(F.col("order") * CLASSES)))
    before = W.partitionBy("name").orderBy("class").rowsBetween(W.unboundedPreceding, -1)
    cuts = (ranked.where("order is not null").groupBy("name", "rest", "class").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .where("before < rest and before + words >= rest")
            .select(F.col("name").alias("cut_name"), F.col("class").alias("cut"), "before"))
    placed = ranked.join(cuts, F.col("name").eqNullSafe(F.col("cut_name")), "left")
    own = placed.where("class = cut")
    along = W.partitionBy("name").orderBy("order", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    # at the cut a document is taken if that brings the sum nearer to the target
    own = own.withColumn("extra", (F.col("before") + F.sum("size").over(along) - F.col("size") / 2 <= F.col("rest")).cast("int"))
    others = placed.where("class is null or cut is null or class != cut").withColumn(
        "extra", F.when(F.col("class").isNull(), 0).when(F.col("cut").isNull() | (F.col("class") < F.col("cut")), 1).otherwise(0))
    return own.unionByName(others).select("doc_id", "source", "size", "source_size", "target",
                                          (F.col("whole") + F.col("extra")).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 42) -> DataFrame:
    """The documents, with all their columns, each in as many rows as :func:`mix` gives it copies.

    Rows of one id, source and size are alike to the mix; together they get exactly
    their copies, dealt as evenly as whole rows allow.
    """
    key = F.xxhash64(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), word_count(F.col("text")))
    copies = settled(mix(docs, weights, share, most, seed).groupBy(F.xxhash64("doc_id", "source", "size").alias("mix_key"))
                     .agg(F.sum("copies").alias("taken"), F.count("*").alias("rows"))
                     .select("mix_key", F.floor(F.col("taken") / F.col("rows")).cast("int").alias("each"), (F.col("taken") % F.col("rows")).alias("left")))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), key.alias("mix_key"))
    mixed = rows.join(copies.where("each > 0"), "mix_key").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("each")))).select("doc.*")
    uneven = copies.where("left > 0")
    if uneven.isEmpty():
        return mixed
    return mixed.union(first_rows(rows.join(uneven, "mix_key"), "mix_key", "left").select("doc.*"))


def first_rows(rows: DataFrame, key: str, wanted: str) -> DataFrame:
    """As many rows of each ``key`` as its column ``wanted`` says.

    Rows are numbered within the tasks that hold them, and only counts are added
    up over tasks, so a key may have any number of rows.
    """
    at = F.monotonically_increasing_id()
    placed = settled(rows).withColumn("at", at).withColumn("task", F.shiftright("at", 33))
    counts = placed.groupBy(key, "task").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(W.partitionBy(key).orderBy("task").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    return (placed.withColumn("place", F.row_number().over(W.partitionBy(key, "task").orderBy("at")))
            .join(counts.select(key, "task", before.alias("before")), [key, "task"])
            .where(F.col("before") + F.col("place") <= F.col(wanted)))
