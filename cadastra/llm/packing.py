"""Pack tokenized documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .rows import settled, shuffle_partitions
from .tokens import encoder


def id_type(vocabulary: str) -> np.dtype:
    """The smallest unsigned numbers, little-endian, that hold the vocabulary's ids; so they are written and shuffled."""
    return np.min_scalar_type(encoder(vocabulary).whole.n_vocab).newbyteorder("<")


def widened(ids: Column, vocabulary: str) -> Column:
    """The ids of a piece as little-endian unsigned 32-bit numbers."""
    @F.pandas_udf("binary")
    def widen(ids: pd.Series) -> pd.Series:
        kind = id_type(vocabulary)
        return ids.map(lambda x: np.frombuffer(x, kind).astype("<u4").tobytes())

    return widen(ids)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document with ``end_id`` behind, cut into pieces of at most ``capacity`` ids.

    Only the first piece of a longer document may be shorter. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, and the ids themselves in ``ids``,
    as numbers of the size that :func:`id_type` gives. A missing text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = encoder(vocabulary).ids, id_type(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(encode(text or ""), end_id).astype(kind)
                    n = len(ids)
                    borders = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(borders, borders[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def plan_slots(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over a histogram of lengths.

    All sequences with the same room left are one group. Each length, longest
    first, fills groups from the tightest that still takes it, as many items to
    a sequence as fit. A run says: the items ``rank``, ``rank`` + 1, ... of
    ``length`` go to the sequences from ``sequence`` on, ``each`` to a sequence,
    from place ``offset``. The work and the plan depend on the number of lengths
    (at most ``capacity``), not on the number of items.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        fits = sorted(r for r in room if r >= length)
        while left:
            tight = next((r for r in fits if room.get(r)), None)
            if tight is None:
                each = capacity // length
                first, n, tight = opened, -(-left // each), capacity
                opened += n
            else:
                first, n = room[tight].pop()
                each = tight // length
            used = min(n, -(-left // each))
            if used < n:
                room.setdefault(tight, []).append((first + used, n - used))
            placed = min(left, used * each)
            runs.append((length, rank, first, each, capacity - tight))
            full = placed // each
            if full:
                room.setdefault(tight - each * length, []).append((first, full))
            if placed % each:
                room.setdefault(tight - placed % each * length, []).append((first + full, 1))
            rank, left = rank + placed, left - placed
        room.pop(0, None)
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "each", "offset"], dtype="int64")


def ranked_within(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Adds ``rank``, 0, 1, ... within each value of ``key``, without gathering a value's rows in one task.

    Rows of one key are dealt over as many salts as there are shuffle
    partitions; each salt's ranks start where the ones before it end.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(shuffle_partitions(rows))))
    starts = salted.groupBy(key, "salt").agg(F.count("*").alias("n")).withColumn(
        "first", F.sum("n").over(W.partitionBy(key).orderBy("salt")) - F.col("n")).drop("n")
    return (salted.withColumn("rank", F.row_number().over(W.partitionBy(key, "salt").orderBy(*order)) - 1)
            .join(starts, [key, "salt"]).withColumn("rank", F.col("rank") + F.col("first")).drop("salt", "first"))


def with_slots(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece a sequence and a place in it, so that few sequences are needed.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); all its
    columns are kept, with ``slot`` (``sequence_id`` and ``offset``) added. Best-fit runs
    on the histogram of lengths; the pieces then take the planned slots by their
    rank within their length. Repeated rows get slots of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_slots(counts, capacity)
    columns = {c: plan[c].to_numpy() for c in plan}
    # one sorted number for each run: lengths apart, ranks within
    width = max(counts.values(), default=0) + 1
    begins = columns["length"] * width + columns["rank"]
    order = np.argsort(begins)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = order[np.searchsorted(begins[order], length.to_numpy() * width + rank.to_numpy(), side="right") - 1]
        item = rank.to_numpy() - columns["rank"][at]
        return pd.DataFrame({"sequence_id": columns["sequence"][at] + item // columns["each"][at],
                             "offset": columns["offset"][at] + item % columns["each"][at] * length.to_numpy()})

    ranked = ranked_within(pieces, "length", [F.col("doc_id"), F.col("piece")])
    return ranked.withColumn("slot", slot("length", "rank")).drop("rank")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Tokenize and pack whole documents.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``
    and ``offset`` for each piece: a sequence is the ``ids`` of its pieces in the
    order of ``offset``, as little-endian unsigned 32-bit numbers. An empty
    text is its end token alone; an empty table gives an empty result; columns other
    than ``doc_id`` and ``text`` are not looked at.
    """
    packed = with_slots(settled(token_pieces(docs, vocabulary, capacity)), capacity)
    # planned with the slots, so that one Python worker does both
    return packed.withColumn("ids", widened(F.col("ids"), vocabulary)).select("doc_id", "piece", "start", "length", "ids", "slot.*")
