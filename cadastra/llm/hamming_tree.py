"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import components, stars
from .rows import settled, utf8

#: Shingles whose bits are counted at a time, to bound the memory of very long texts.
BLOCK = 1 << 17
#: Comparisons done at a time at the end of a branch.
LEAF = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64 majority bits over the XXH64 hashes (seed 42) of all word shingles, repeats included, as a signed number.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than
    ``shingle`` make one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text as a bigint; a missing text counts as empty."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(utf8(text))


def near_pairs(points: np.ndarray, queries: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (query, point) of all fingerprints at most ``bits`` apart, by a vantage-point tree over ``points``.

    Each node takes a point as vantage point and halves the others by their
    distance to it; a query skips the half that the triangle inequality rules out.
    """
    todo = [(np.arange(len(points)), np.arange(len(queries)), 0)]
    while todo:
        p, q, depth = todo.pop()
        if not len(p) or not len(q):
            continue
        if len(p) > 64 and len(p) * len(q) > LEAF:
            vantage = points[p[(len(p) * 7919 + depth * 104729) % len(p)]]
            far = np.bitwise_count(points[p] ^ vantage).astype(np.int64)
            radius = int(np.median(far))
            radius -= far.max() <= radius
            near = far <= radius
            if near.any() and not near.all():
                away = np.bitwise_count(queries[q] ^ vantage).astype(np.int64)
                todo += [(p[near], q[away <= radius + bits], depth + 1), (p[~near], q[away > radius - bits], depth + 1)]
                continue
        step = max(1, 16 * LEAF // len(p))
        for i in range(0, len(q), step):
            a, b = np.nonzero(np.bitwise_count(queries[q[i:i + step], None] ^ points[None, p]) <= bits)
            yield q[i:i + step][a], p[b]


class ShardTree:
    """The upper levels of a vantage-point tree, whose leaves are shards of the fingerprint space."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.vantage = np.zeros(1 << levels, np.uint64)
        self.radius = np.full(1 << levels, 32, np.int64)
        held = {1: sample}
        for node in range(1, 1 << levels):
            rows = held.pop(node)
            if len(rows):
                self.vantage[node] = rows[len(rows) // 2]
                far = np.bitwise_count(rows ^ self.vantage[node])
                self.radius[node] = int(np.median(far))
            else:
                far = np.zeros(0)
            held[2 * node], held[2 * node + 1] = rows[far <= self.radius[node]], rows[far > self.radius[node]]

    def shards(self, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row number, shard and whether it lives there, for each shard that a fingerprint lives in or must search.

        Of two shards that search each other, only the lower one's rows travel.
        """
        row, node, home = np.arange(len(prints)), np.ones(len(prints), np.int64), np.ones(len(prints), bool)
        for _ in range(self.levels):
            far = np.bitwise_count(prints[row] ^ self.vantage[node]).astype(np.int64)
            radius = self.radius[node]
            left, right = far <= radius + bits, far > radius - bits
            row = np.concatenate([row[left], row[right]])
            home = np.concatenate([(home & (far <= radius))[left], (home & (far > radius))[right]])
            node = np.concatenate([2 * node[left], 2 * node[right] + 1])
        own = np.zeros(len(prints), np.int64)
        own[row[home]] = node[home]
        keep = home | (node > own[row])
        return row[keep], node[keep], home[keep]


def near_links(prints: DataFrame, bits: int, shard_rows: int = 50_000, sample_rows: int = 20_000) -> DataFrame:
    """Links that join all fingerprints at most ``bits`` apart, directly or through each other.

    ``prints`` has one row per distinct fingerprint: ``id`` and ``print``, both
    bigint. A bounded sample only places the shard borders; every fingerprint is
    searched, also across the borders that it is near. Each shard returns a
    spanning forest of the pairs it finds, not the pairs.
    """
    n = prints.count()
    levels = max(0, int(np.ceil(np.log2(max(n, 1) / shard_rows))))
    sample = np.array([r[0] for r in prints.select("print").orderBy(F.xxhash64("print")).limit(
        sample_rows if levels else 1).collect()], np.int64).view(np.uint64)
    tree = ShardTree(sample, levels)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, own = (b.column(c).to_numpy() for c in ("id", "print"))
            row, shard, home = tree.shards(own.view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(ids[row]), pa.array(own[row]), pa.array(home)],
                                             ["shard", "id", "print", "home"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        ids, own, home = shard["id"].to_numpy(), shard["print"].to_numpy().view(np.uint64), shard["home"].to_numpy()
        here = np.flatnonzero(home)
        held, size = [(ids[:0], ids[:0])], 0
        for q, p in near_pairs(own[here], own, bits):
            other = here[p] != q
            held.append((ids[q[other]], ids[here[p[other]]]))
            size += int(other.sum())
            if size > 2_000_000:
                held = [stars(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
        a, b = stars(*map(np.concatenate, zip(*held)))
        return pd.DataFrame({"a": a, "b": b})

    return (prints.select("id", "print").mapInArrow(spread, "shard bigint, id bigint, print bigint, home boolean")
            .groupBy("shard").applyInPandas(search, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``bits`` bits, directly or through others.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``print`` (bigint) and
    ``component_id``, the smallest id of the group. Equal fingerprints are one
    point of the search, however many documents share them. Texts without words
    have fingerprint 0 and group like any other; repeated rows stay; a row
    without an id gets its group's id but joins no groups. Other columns are
    not looked at.
    """
    known = settled(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                fingerprints(F.col("text"), shingle).alias("print")))
    points = settled(known.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")))
    found = components(near_links(points, bits))
    groups = points.join(found, points["id"] == found["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return known.join(groups, "print", "left").select("doc_id", "print", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays, with all its columns.

    Of repeated rows with one id, one stays. Rows without an id stay.
    """
    groups = settled(near_duplicate_groups(docs, shingle, bits).where("doc_id is not null")
                     .groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n")))
    repeated = groups.where("n > 1 and component_id = doc_id").select("doc_id")
    gone = groups.where("n > 1 or component_id != doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns).unionByName(
        docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
