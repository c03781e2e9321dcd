"""Hard negatives of embeddings, by exact integer scores from small float32 products."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .rows import settled

#: Rows of a block: a task scores one block of anchors against one block of vectors.
ANCHORS, VECTORS = 16384, 8192
#: Anchors scored at a time within a block.
PART = 256
#: Float32 holds all integers up to this size.
EXACT = 1 << 24
#: Scores stay below this, so that percentages of them fit 64 bits.
LARGEST = 1 << 55
NONE = np.iinfo(np.int64).min


def moduli(size: int, largest: int) -> list[int]:
    """Primes whose product tells all scores of vectors with ``size`` components up to ``largest`` apart.

    A prime p is small enough that ``size`` products of remainders between -p/2 and p/2 add up exactly in float32.
    """
    bound = size * largest * largest
    if bound >= LARGEST:
        raise ValueError(f"scores of {size} components up to {largest} don't fit; scale the vectors down")
    half = int((EXACT / max(size, 1)) ** 0.5) - 1
    found, product = [], 1
    for p in range(2 * half + 1, 2, -2):
        if all(p % d for d in range(3, int(p ** 0.5) + 1, 2)):
            found.append(p)
            product *= p
            if product > 2 * bound:
                return found
    raise ValueError(f"{size} components are too many for exact products")


def centred(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders of whole numbers by ``p``, between -p/2 and p/2."""
    return x - p * np.rint(x / p)


def exact_products(left: np.ndarray, right: Sequence[np.ndarray], primes: Sequence[int]) -> np.ndarray:
    """Integer products of the rows of ``left`` with vectors given as their remainders by each prime, one matrix each.

    Each prime gives the scores' remainders by one float32 product. Chinese
    remaindering then finds the signed score digit by digit, in the mixed radix
    of the primes.
    """
    digits: list[np.ndarray] = []
    score, weight = np.zeros((len(left), right[0].shape[1]), np.int64), 1
    for i, p in enumerate(primes):
        digit = centred((centred(left, p).astype(np.float32) @ right[i]).astype(np.float64), p)
        for q, earlier in zip(primes, digits):
            digit = centred((digit - earlier) * pow(q, -1, p), p)
        digits.append(digit)
        score += digit.astype(np.int64) * weight
        weight *= p
    return score


def first_by_score(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest scores of each row, without those marked NONE; of equal ones the first. Changes ``scores``."""
    rows, columns, own = [], [], np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(axis=1)
        found = scores[own, at] != NONE
        rows.append(own[found])
        columns.append(at[found])
        scores[own, at] = NONE
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (own[:0], own[:0])


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score clearly lower than the positive.

    Takes ``vec_id``, ``embedding`` and ``label``; ``anchor`` says which rows are
    anchors. Components become floor(``scale`` * x), so scores (inner products)
    are whole numbers and exact. An anchor's positives are the first
    ``positives`` other rows of its label, higher scores first, then smaller
    ids. Its negatives for a positive are the first ``negatives`` rows of other
    labels that score from ``least`` to ``most`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id, label or
    vector, or with a null or non-finite component, take no part. Shorter vectors
    are filled up with zeros. Of rows with one id, the one with the smallest
    label and vector counts. An empty table gives an empty result.

    Anchors and vectors are dealt into blocks by a hash of their id, and each
    pair of blocks is scored by itself, whatever the labels' sizes. Only the
    first few rows of each block leave it.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x * scale))
    rows = settled(vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("v"), anchor.alias("anchor")).alias("own"))
                   .where(F.col("id").isNotNull() & F.col("own.label").isNotNull() & finite)
                   .groupBy("id").agg(F.min("own").alias("own")).select("id", "own.*"))
    n, n_anchors, size, low, high = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    size, largest = size or 0, max(-(low or 0), high or 0)
    primes = moduli(max(size, 1), largest)
    kind = "smallint" if largest < 1 << 15 else "int" if largest < 1 << 31 else "bigint"
    rows = rows.select("id", "label", F.col("v").cast(f"array<{kind}>").alias("v"), "anchor")
    blocks, anchor_blocks = -(-n // VECTORS) or 1, -(-n_anchors // ANCHORS) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("id", F.lit(count)), F.lit(count)).cast("int")
    cells = rows.select(every(anchor_blocks).alias("a"), dealt(blocks).alias("b"), "id", "label", "v").groupBy("a", "b")
    anchors = rows.where("anchor").select("id", "label", "v").toDF("id", "label", "v")

    def scored(own: pa.Table, others: pa.Table):
        """Scores of some anchors at a time with all vectors of a block, which are in order of their ids."""
        others = others.sort_by("id")
        right = matrix(others["v"], size).T
        right = [centred(right, p).astype(np.float32) for p in primes]
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        for at in range(0, own.num_rows, PART):
            part = own.slice(at, PART)
            yield part, exact_products(matrix(part["v"], size), right, primes), ids, part["label"].to_numpy()[:, None] == labels

    def best_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        for part, scores, ids, same in scored(own, others):
            mine = part["id"].to_numpy()
            wanted = np.where(same & (mine[:, None] != ids), scores, NONE)
            r, c = first_by_score(wanted, positives)
            out.append(np.stack([mine[r], ids[c], scores[r, c]]))
        return pa.table(list(np.concatenate(out, axis=1)), names=["anchor_id", "positive_id", "positive_score"])

    def best_negatives(own: pa.Table, others: pa.Table) -> pa.Table:
        out = [np.zeros((5, 0), np.int64)]
        for part, scores, ids, same in scored(own, others):
            mine = part["id"].to_numpy()
            found = part["found"].combine_chunks()
            of = np.repeat(np.arange(len(mine)), found.value_lengths().to_numpy(zero_copy_only=False))
            flat = found.flatten()
            positive, score = (flat.field(f).to_numpy(zero_copy_only=False) for f in ("positive_id", "positive_score"))
            nth = np.arange(len(of)) - np.searchsorted(of, of)
            for k in range(positives):
                now = nth == k
                row, s = of[now], score[now][:, None]
                fits = ~same[row] & (scores[row] >= -(-least * s // 100)) & (scores[row] <= most * s // 100)
                r, c = first_by_score(np.where(fits, scores[row], NONE), negatives)
                out.append(np.stack([mine[row[r]], positive[now][r], ids[c], score[now][r], scores[row[r], c]]))
        return pa.table(list(np.concatenate(out, axis=1)), names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def ranked(found: DataFrame, group: list[str], kind: str, count: int) -> DataFrame:
        order = W.partitionBy(*group).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def against_all(some: DataFrame):
        return some.select(dealt(anchor_blocks).alias("a"), every(blocks).alias("b"), *some.columns).groupBy("a", "b").cogroup(cells)

    found = ranked(against_all(anchors).applyInArrow(best_positives, "anchor_id bigint, positive_id bigint, positive_score bigint"), ["anchor_id"], "positive", positives)
    known = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    mined = against_all(anchors.join(known, "id")).applyInArrow(
        best_negatives, "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return ranked(mined, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
