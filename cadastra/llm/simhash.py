"""Document fingerprints (SimHash) and the search for near ones with permuted block tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import utf8, whole_runs

BITS = 128
#: Terms that vote at a time, and fingerprints of one bucket compared at a time.
BLOCK = 1 << 14


def fingerprint(text: bytes) -> bytes:
    """128 bits; each is the sign of a vote of the text's terms.

    Terms are pairs of neighbouring words in lower case (a single word for
    itself). A term votes with the bits of its hash, with weight 1 + ln(times
    it occurs). A text without words has no votes and all bits 0.
    """
    words = text.lower().split()
    terms = list(map(b" ".join, zip(words, words[1:]))) or words
    if not terms:
        return bytes(BITS // 8)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, terms)), np.uint64).reshape(-1, 2)
    _, first, times = np.unique(hashes[:, 0], return_index=True, return_counts=True)
    weight = 1 + np.log(times.astype(np.float32))
    votes = np.zeros(BITS)
    for i in range(0, len(first), BLOCK):
        bits = np.unpackbits(hashes[first[i:i + BLOCK]].view(np.uint8), axis=1)
        votes += weight[i:i + BLOCK] @ bits.astype(np.float32)
    return np.packbits(votes * 2 > weight.sum(dtype=np.float64)).tobytes()


def fingerprints(text: Column) -> Column:
    """Fingerprint of each whole text, as binary; a missing text counts as empty."""
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return of(utf8(text))


def distance(a: Column, b: Column) -> Column:
    """Differing bits of two fingerprints."""
    word = lambda x, i: F.conv(F.substring(F.hex(x), 16 * i + 1, 16), 16, -10).cast("bigint")
    return sum((F.bit_count(word(a, i).bitwiseXOR(word(b, i))) for i in range(BITS // 64)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Cosine that the differing bits of two fingerprints stand for, 0 for unrelated texts, 1 for equal fingerprints."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(math.pi / BITS)))


def block_choices(radius: int, kept: int) -> list[np.ndarray]:
    """Bits of each table's key: every choice of ``kept`` out of ``radius`` + ``kept`` blocks."""
    blocks = np.array_split(np.arange(BITS), radius + kept)
    return [np.concatenate(c) for c in combinations(blocks, kept)]


def table_keys(own: np.ndarray, choices: list[np.ndarray]) -> np.ndarray:
    """Key of each fingerprint in each table: its permuted leading bits, hashed."""
    bits = np.unpackbits(own, axis=1)
    packed = [np.packbits(bits[:, c], axis=1) for c in choices]
    return np.array([[xxhash.xxh3_64_intdigest(row.tobytes(), t) >> 1 for row in p] for t, p in enumerate(packed)], np.int64).T


def print_rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BITS // 8)


def block_tables(prints: DataFrame, choices: list[np.ndarray]) -> DataFrame:
    """Every different fingerprint under its key in each table, sorted by key within tasks."""
    def table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                key = table_keys(print_rows(b.column(0)), choices)
                for t in range(len(choices)):
                    yield pa.RecordBatch.from_arrays([pa.array(key[:, t]), pa.array(np.full(len(key), t, np.int32)), b.column(0)],
                                                     ["key", "t", "print"])

    return (prints.select("print").where("print is not null").distinct()
            .mapInArrow(table_rows, "key bigint, t int, print binary").repartition("key").sortWithinPartitions("key"))


def near_in_buckets(batches: Iterator[pa.RecordBatch], radius: int, choices: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Near pairs of each bucket, in parts: its fingerprints, both places and the distance. A pair counts in the first table that it shares."""
    for table in whole_runs(batches, "key"):
        key, t, own = table.column("key").to_numpy(), table.column("t").to_numpy(), print_rows(table.column("print"))
        ends = np.r_[np.flatnonzero(np.diff(key)) + 1, len(key)]
        for a, b in zip(np.r_[0, ends[:-1]], ends):
            if b - a < 2:
                continue
            wide = own[a:b].view(np.uint64)
            marks = table_keys(own[a:b], choices)
            step = max(1, (BLOCK << 8) // (b - a))
            for i in range(0, b - a, step):
                far = np.bitwise_count(wide[i:i + step, None] ^ wide[None]).sum(axis=2, dtype=np.int64)
                x, y = np.nonzero(far <= radius)
                x, y, d = x + i, y, far[x, y]
                ok = (x < y) & ((marks[x] == marks[y]).argmax(axis=1) == t[a + x])
                yield own[a:b], x[ok], y[ok], d[ok]


def near_fingerprints(prints: DataFrame, radius: int, kept: int = 2) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits, once each.

    ``prints`` has a binary column ``print``; repeated and null values add nothing. The bits
    are cut into ``radius`` + ``kept`` blocks; two near fingerprints agree in at least
    ``kept`` of them. There is a table for each choice of ``kept`` blocks, which holds
    every fingerprint under those blocks' bits; fingerprints of one bucket are
    compared bit by bit.
    """
    choices = block_choices(radius, kept)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, x, y, d in near_in_buckets(batches, radius, choices):
            low, high = ([own[k].tobytes() for k in at] for at in (x, y))
            yield pa.RecordBatch.from_arrays([pa.array(low, pa.binary()), pa.array(high, pa.binary()), pa.array(d.astype(np.int32))], ["a", "b", "distance"])

    return block_tables(prints, choices).mapInArrow(pairs, "a binary, b binary, distance int")


def near_counts(prints: DataFrame, radius: int, kept: int = 2) -> DataFrame:
    """For each fingerprint that has near ones: how many others differ from it in at most ``radius`` bits.

    The search is that of :func:`near_fingerprints`, but pairs are counted where they are found and never become rows.
    """
    choices = block_choices(radius, kept)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, x, y, _ in near_in_buckets(batches, radius, choices):
            n = np.bincount(np.r_[x, y], minlength=len(own))
            found = np.flatnonzero(n)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([own[k].tobytes() for k in found], pa.binary()), pa.array(n[found].astype(np.int64))], ["print", "n"])

    return block_tables(prints, choices).mapInArrow(counts, "print binary, n bigint").groupBy("print").agg(F.sum("n").alias("near"))
