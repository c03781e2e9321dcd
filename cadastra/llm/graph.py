"""Connected components of very large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import settled


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that fit one task, reduced to one link from each node to the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        lo, hi = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        open_ = lo != hi
        if not open_.any():
            break
        u, v = u[open_], v[open_]
        np.minimum.at(root, hi[open_], lo[open_])
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two bigint columns, one undirected link per row; the result has
    ``node`` and ``component`` for every node but the smallest of each component.
    Links are turned into stars by joining each node's neighbours with its
    smallest neighbour, first upwards, then downwards, until nothing changes.
    No neighbour list is gathered, so a node with very many links is reduced by
    partial aggregation and its join rows are split by adaptive execution.
    Null nodes, self-links and repeated links add nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    now = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u")
        now = settled(down.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(least).distinct())
