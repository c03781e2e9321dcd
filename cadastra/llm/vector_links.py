"""Near-duplicate embeddings by Euclidean p-stable hashing with exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import components, stars
from .rows import settled, whole_runs

#: Width of a hash step on unit vectors.
WIDTH = 2.0
#: Vectors of one bucket that are compared with each other at a time.
BLOCK = 2000


def agreement(distance: float) -> float:
    """Chance that two vectors this far apart fall into the same step of one random projection."""
    r = WIDTH / distance
    below = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * below - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def hash_sizes(n: int, cosine: float, missed: float) -> tuple[int, int]:
    """Projections per table, so that a bucket holds few unrelated vectors, and tables, so that few links are missed."""
    k = max(4, math.ceil(math.log(max(n, 2) / 16) / -math.log(agreement(math.sqrt(2)))))
    hit = agreement(math.sqrt(max(2 - 2 * cosine, 1e-9))) ** k
    return k, max(1, math.ceil(math.log(missed) / math.log(1 - hit)))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that no square over- or underflows."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, missed: float = 1e-3, seed: int = 42) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what the links join.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable) and ``kept``.
    Each table buckets the unit vectors by the steps of several random
    projections; vectors that share a bucket are compared exactly. A link right
    at the limit is missed with chance ``missed``, a closer one more seldom.

    Equal vectors are compared once and count as often as they occur. Vectors
    that are null, empty, zero or hold a null or non-finite component link with
    nothing; so do vectors of different lengths. A bucket with very many vectors
    is compared block by block in as many tasks as it has pairs of blocks, and
    returns link counts and a spanning forest, not its pairs.
    """
    v = F.col("embedding").cast("array<double>")
    usable = v.isNotNull() & F.coalesce(
        F.exists(v, lambda x: x != 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("v"), usable.alias("usable"))
    points = settled(rows.where("usable and vec_id is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    k, tables = hash_sizes(points.count(), cosine, missed)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for size, part in b.groupby(b["v"].map(len)):
                own = unit(np.stack(part["v"].to_numpy()))
                random = np.random.default_rng([seed, size])
                steps = np.floor((own @ random.standard_normal((size, tables * k)) + random.uniform(0, WIDTH, tables * k)) / WIDTH)
                mixed = np.full((len(part), tables), size, np.uint64)
                for i in range(k):
                    mixed = (mixed ^ steps.reshape(-1, tables, k)[:, :, i].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                marks = (mixed >> np.uint64(32)).astype("<u4")
                yield pd.DataFrame({"id": part["id"].to_numpy(), "copies": part["copies"].to_numpy(), "v": [x.tobytes() for x in own],
                                    "marks": [x.tobytes() for x in marks], "buckets": list(marks.astype(np.int64))})

    known = settled(points.mapInPandas(hashed, "id bigint, copies bigint, v binary, marks binary, buckets array<bigint>"))
    spots = known.select("id", F.posexplode("buckets").alias("t", "bucket"))
    shared = spots.groupBy("t", "bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    tasks = spots.join(shared, ["t", "bucket"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks"))).select(
        "id", "t", "bucket", "own", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    work = (tasks.withColumn("key", F.xxhash64("t", "bucket", F.least("own", "other"), F.greatest("own", "other")))
            .join(known.select("id", "copies", "v", "marks"), "id")
            .select("key", "t", "own", "other", "id", "copies", "v", "marks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "key"):
            c = {x: table.column(x).to_numpy() for x in ("key", "t", "own", "other", "id", "copies")}
            v, marks = table.column("v").to_pylist(), table.column("marks").to_pylist()
            ends = np.r_[np.flatnonzero(np.diff(c["key"])) + 1, len(v)]
            found = []
            for a, b in zip(np.r_[0, ends[:-1]], ends):
                if b - a < 2:
                    continue
                for size in {len(x) for x in v[a:b]}:
                    at = a + np.flatnonzero([len(x) == size for x in v[a:b]])
                    own = np.frombuffer(b"".join(v[i] for i in at)).reshape(len(at), -1)
                    mark = np.frombuffer(b"".join(marks[i] for i in at), "<u4").reshape(len(at), -1)
                    for i in range(0, len(at), 500):
                        x, y = np.nonzero(own[i:i + 500] @ own.T >= cosine)
                        x += i
                        x, y = x[x < y], y[x < y]
                        # blocks of a bucket meet pairwise; a pair within one block counts where the block meets itself
                        ok = (c["own"][at[x]] != c["own"][at[y]]) | (c["own"][at[x]] == c["other"][at[x]])
                        x, y = x[ok], y[ok]
                        # a pair that shares buckets of several tables counts in the first
                        ok = (mark[x] == mark[y]).argmax(axis=1) == c["t"][at[x]] if len(x) else ok[ok]
                        found.append((at[x[ok]], at[y[ok]]))
            if not found:
                continue
            x, y = map(np.concatenate, zip(*found))
            links = np.zeros(len(v), np.int64)
            np.add.at(links, x, c["copies"][y])
            np.add.at(links, y, c["copies"][x])
            some = np.flatnonzero(links)
            low, high = stars(c["id"][x], c["id"][y])
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[c["id"][some], low]), pa.array(np.r_[links[some], np.zeros(len(low), np.int64)]),
                                              pa.array(np.r_[c["id"][some], high])], ["id", "links", "to"])

    found = settled(work.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "id bigint, links bigint, to bigint"))
    joined = components(found.where("id != to").select("id", "to"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (points.join(counts, "id", "left").join(joined.withColumnRenamed("node", "id"), "id", "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    return (rows.withColumn("v", F.when(F.col("usable") & F.col("vec_id").isNotNull(), F.col("v"))).join(classes, "v", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
