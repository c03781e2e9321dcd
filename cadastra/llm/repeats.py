"""Remove passages that an earlier document already holds, by the order of all strings of a fixed length.

A string of ``length`` bytes is looked up among all such strings of the corpus
in four steps that keep the shuffled data small:

1. Every string has a mark, the smallest hash among the shorter strings
   (``GRAM`` bytes) in it. Neighbouring strings mostly share a mark, so a text has
   few marks, and equal strings have equal marks.
2. Marks that only one document has are dropped.
3. Of the rest, the stretches of text under each mark meet in the mark's
   bucket. There a suffix order shows for each place whether an earlier document
   holds the same string. Where very many documents have a mark, the stretches at the
   ends of a common passage differ by each document's own text behind it; their
   strings are dealt out one by one instead, by a digest, so that no task gets them all.
4. The found places go back to their documents, where their strings are cut out.

Before a shuffle, each batch keeps one row of what its documents share, so the rows
of a passage that very many documents hold grow with the number of batches only.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from .rows import binary_items, shuffle_partitions, utf8

#: Bytes of the strings whose hashes make the marks.
GRAM = 24
#: Bytes of text worked on at a time.
PART = 1 << 21
#: Documents with one mark from which its strings are dealt out one by one.
MANY = 10_000


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place as one number; ``data`` has 7 spare bytes behind."""
    return np.ndarray((len(data) - 7,), np.uint64, data.tobytes(), strides=(1,)).copy()


def marks_of(data: np.ndarray, length: int) -> np.ndarray:
    """The mark of the string of ``length`` bytes that begins at each place."""
    word = words_at(np.concatenate([data, np.zeros(7, np.uint8)]))
    n = len(data) - GRAM + 1
    mixed = word[:n] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(8, GRAM, 8):
        mixed ^= mixed >> np.uint64(31)
        mixed += word[i:n + i]
        mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    span, done = length - GRAM + 1, 1
    while done < span:  # the smallest of ever longer runs
        step = min(done, span - done)
        mixed = np.minimum(mixed[:-step], mixed[step:])
        done += step
    return mixed


def stretches(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of places with one mark in texts that follow each other: text number, first place, places, mark."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    marks = marks_of(data, length)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(marks)]
    fits = np.arange(len(marks)) + length <= at[text + 1]
    new = np.r_[True, (marks[1:] != marks[:-1]) | (text[1:] != text[:-1]) | (fits[1:] != fits[:-1])]
    first = np.flatnonzero(new)
    size = np.diff(np.r_[first, len(marks)])
    ok = fits[first]
    return text[first][ok], first[ok], size[ok], marks[first][ok]


def parts(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``PART`` bytes."""
    a = 0
    while a < len(at) - 1:
        b = max(a + 1, int(np.searchsorted(at, at[a] + PART, side="right")) - 1)
        yield a, b
        a = b


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes from each place in the order of all of them, equal strings with equal ranks.

    Ranks of 8 bytes are joined to ranks of 16, 32, ... bytes, the last two parts overlapping.
    """
    rank = np.unique(words_at(np.concatenate([data, np.zeros(7, np.uint8)])).byteswap(), return_inverse=True)[1].astype(np.uint64)
    done = 8
    while done < length:
        step = min(done, length - done)
        rank = np.unique(rank[:-step] << np.uint64(32) | rank[step:], return_inverse=True)[1].astype(np.uint64)
        done += step
    return rank


def previous_in_order(rank: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same string.

    Equal strings have equal ranks. Sorted by rank and document, each run of them
    begins with the smallest document.
    """
    order = np.lexsort((doc, rank))
    begins = np.r_[True, rank[order][1:] != rank[order][:-1]]
    least = doc[order][np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    found = np.zeros(len(rank), bool)
    found[order] = least < doc[order]
    return found


def by_key(key: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(key, columns' parts) for each value of ``key``."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    ends = np.flatnonzero(np.r_[key[1:] != key[:-1], True]) + 1 if len(key) else []
    a = 0
    for b in ends:
        yield int(key[a]), *(c[order[a:b]] for c in columns)
        a = b


def one_task_each(rows: DataFrame, number: str) -> GroupedData:
    """``rows`` grouped by ``number``, an int below the count of shuffle partitions: each group is a task of its own.

    The groups are of even size. A hash of their few numbers would put several of them into
    one task and leave other tasks empty.
    """
    return rows.repartitionById(shuffle_partitions(rows), number).groupBy(number)


def by_document(packed: DataFrame, **columns: type) -> DataFrame:
    """One row per document with all its packed numbers in ``columns``.

    ``packed`` has ``home``, which rows of one document share, and packed ``ids``,
    one for each number: few rows travel, however many documents they speak of.
    """
    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids, *values = (np.frombuffer(b"".join(rows[c]), t) for c, t in {"ids": np.int64, **columns}.items())
        return pd.DataFrame([(i, *(v.tobytes() for v in own)) for i, *own in by_key(ids, *values)], columns=["doc_id", *columns])

    return one_task_each(packed, "home").applyInPandas(gather, ", ".join(["doc_id bigint", *(f"{c} binary" for c in columns)]))


def short(marks: np.ndarray, buckets: int) -> np.ndarray:
    """32 bits that tell the marks of one bucket apart; two that agree by chance only cost a needless comparison."""
    return (marks // np.uint64(buckets)).astype(np.uint32)


def bucket_and_short(marks: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket and the short form of each mark as one number."""
    return marks % np.uint64(buckets) << np.uint64(32) | short(marks, buckets)


def shared_marks(texts: DataFrame, length: int, many: int = MANY) -> DataFrame:
    """For each document the marks that some other document has too: ``doc_id`` and packed short ``marks``.

    Those that more than ``many`` documents have are also in ``common``, packed with their buckets.
    """
    buckets = shuffle_partitions(texts)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            data, at = binary_items(batch.column("data"))
            found = []
            for a, b in parts(at):
                text, _, _, mark = stretches(data[at[a]:at[b]], at[a:b + 1] - at[a], length)
                found.append((text + a, mark))
            if not found:
                continue
            text, mark = map(np.concatenate, zip(*found))
            order = np.argsort(mark, kind="stable")
            text, mark = text[order], mark[order]
            new = np.r_[True, mark[1:] != mark[:-1]]
            run = np.cumsum(new) - 1
            first = np.flatnonzero(new)
            shared = np.maximum.reduceat(text, first) != np.minimum.reduceat(text, first) if len(first) else new[:0]
            known = shared[run] & (new | np.r_[True, text[1:] != text[:-1]])
            rows = []
            for is_known, ok in ((True, known), (False, new)):
                some = np.flatnonzero(ok)
                some = some[np.argsort(text[some], kind="stable")]  # runs of one id compress well
                rows += [(k, i.tobytes(), m.tobytes(), is_known) for k, i, m in by_key(
                    (mark[some] % np.uint64(buckets)).astype(np.int64), ids[text[some]], short(mark[some], buckets))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.bool_()))]
                                             if rows else [pa.array([], t) for t in (pa.int32(), pa.binary(), pa.binary(), pa.bool_())],
                                             ["bucket", "ids", "marks", "known"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        pack = lambda known, c, t: np.frombuffer(b"".join(rows.loc[rows["known"] == known, c]), t)
        ids, marks = pack(False, "ids", np.int64), pack(False, "marks", np.uint32)
        order = np.argsort(marks)
        marks = marks[order]
        same = marks[1:] == marks[:-1]
        ok = np.r_[same, False] | np.r_[False, same] if len(marks) else same
        ids, marks = np.r_[ids[order][ok], pack(True, "ids", np.int64)], np.r_[marks[ok], pack(True, "marks", np.uint32)]
        _, at, times = np.unique(marks, return_inverse=True, return_counts=True)
        common = times[at] > many
        bucket = np.uint64(rows["bucket"].iloc[0]) << np.uint64(32)
        return pd.DataFrame([(home, i.tobytes(), m.tobytes(), i[c].tobytes(), (bucket | m[c].astype(np.uint64)).tobytes())
                             for home, i, m, c in by_key(ids % buckets, ids, marks, common)], columns=["home", "ids", "marks", "common_ids", "common"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids, marks, common_ids, common = (np.frombuffer(b"".join(rows[c]), t) for c, t in (
            ("ids", np.int64), ("marks", np.uint32), ("common_ids", np.int64), ("common", np.uint64)))
        found = {i: c.tobytes() for i, c in by_key(common_ids, common)}
        return pd.DataFrame([(i, m.tobytes(), found.get(i, b"")) for i, m in by_key(ids, marks)], columns=["doc_id", "marks", "common"])

    packed = texts.mapInArrow(own, "bucket int, ids binary, marks binary, known boolean")
    met = one_task_each(packed, "bucket").applyInPandas(meet, "home int, ids binary, marks binary, common_ids binary, common binary")
    return one_task_each(met, "home").applyInPandas(gather, "doc_id bigint, marks binary, common binary")


def same_marks(data: bytes, begins: np.ndarray, ends: np.ndarray, some: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Those of ``some`` pieces of the data whose mark others of them have too, in groups of whole marks of about ``PART`` bytes."""
    if not len(some):
        return
    heads = np.frombuffer(b"".join(data[i:i + length] for i in begins[some].tolist()), np.uint8)
    marks = marks_of(heads, length)[::length]
    order = np.argsort(marks, kind="stable")
    same = marks[order][1:] == marks[order][:-1]
    order = order[np.r_[same, False] | np.r_[False, same]]
    some, marks = some[order], marks[order]
    last = np.flatnonzero(np.r_[marks[1:] != marks[:-1], True]) + 1 if len(marks) else np.zeros(0, np.int64)
    filled = np.cumsum(ends[some] - begins[some])
    a = done = 0
    while a < len(some):
        b = int(last[max(np.searchsorted(filled[last - 1], done + PART, side="right") - 1, np.searchsorted(last, a, side="right"))])
        yield some[a:b]
        a, done = b, int(filled[b - 1])


def joined(owner: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ranges, in order, with those that follow each other in one owner as one."""
    order = np.lexsort((start, owner))
    owner, start, size = owner[order], start[order], size[order]
    if not len(owner):
        return owner, start, size
    head = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] != (start + size)[:-1])])
    return owner[head], start[head], np.add.reduceat(size, head)


def repeats_among(ids: np.ndarray, sizes: np.ndarray, data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Strings that a stretch with a smaller id holds too: number of the stretch, first place in it, places.

    ``data`` holds the stretches one after the other; stretch i has ``sizes[i]`` strings.
    A stretch is only long if its text repeats within itself, such as a line that comes many times.
    It is compared in pieces, most of which are equal, and equal pieces are compared once.
    """
    span = length - GRAM + 1  # so many places have one mark if its shorter string comes once
    pieces = -(-sizes // span)
    owner = np.repeat(np.arange(len(ids)), pieces)
    skipped = (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]) * span
    width = sizes + length - 1
    begins = (np.cumsum(width) - width)[owner] + skipped
    ids, sizes = ids[owner], np.minimum(sizes[owner] - skipped, span)
    ends = begins + sizes + length - 1

    order = np.argsort(ids, kind="stable")
    seen: dict[bytes, int] = {}
    least = np.zeros(len(ids), np.int64)
    least[order] = [seen.setdefault(data[begins[i]:ends[i]], i) for i in order.tolist()]
    del seen
    whole = np.flatnonzero(ids[least] < ids)  # a smaller id has the same piece
    found = [(whole[:0],) * 3]
    for group in same_marks(data, begins, ends, np.flatnonzero(least == np.arange(len(ids))), length):
        text = np.frombuffer(b"".join(data[begins[i]:ends[i]] for i in group.tolist()), np.uint8)
        width = ends[group] - begins[group]
        item = np.repeat(np.arange(len(group)), width)
        place = np.arange(len(text)) - (np.cumsum(width) - width)[item]
        real = np.flatnonzero(place < sizes[group][item])
        hit = real[previous_in_order(suffix_order(text, length)[real], ids[group][item[real]])]
        first = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (item[hit][1:] != item[hit][:-1])]) if len(hit) else hit
        found.append((group[item[hit[first]]], place[hit[first]], np.diff(np.r_[first, len(hit)])))
    piece, place, n = map(np.concatenate, zip(*found))
    order = np.argsort(piece, kind="stable")
    piece, place, n = piece[order], place[order], n[order]
    equal = np.flatnonzero(ids[least] == ids)  # what was found for a piece holds for equal ones of the same id
    first = np.searchsorted(piece, least[equal])
    times = np.searchsorted(piece, least[equal], side="right") - first
    at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    piece = np.r_[whole, np.repeat(equal, times)]
    return joined(owner[piece], skipped[piece] + np.r_[whole * 0, place[at]], np.r_[sizes[whole], n[at]])


def repeated_strings(ids: np.ndarray, digests: bytes) -> np.ndarray:
    """Whether a smaller id has the same string; ``digests`` has 16 bytes for each."""
    if not len(ids):
        return np.zeros(0, bool)
    words = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    order = np.lexsort((words[:, 0], words[:, 1]))
    rank = np.zeros(len(ids), np.int64)
    rank[order[1:]] = np.cumsum((words[order[1:]] != words[order[:-1]]).any(axis=1))
    return previous_in_order(rank, ids)


def dealt_stretches(texts: DataFrame, marked: DataFrame, length: int) -> DataFrame:
    """What is compared in each ``bucket``: packed ``ids``, ``starts`` and ``sizes``, and the ``data``.

    By ``kind``, the data are whole stretches ("stretch") or digests of single strings
    ("string"). A "repeat" is already known to be one; its bucket is any.
    """
    buckets = shuffle_partitions(texts)
    schema = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary()), ("sizes", pa.binary()),
                        ("data", pa.binary()), ("kind", pa.string())])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.select(["doc_id", "data", "marks", "common"]).sort_by("doc_id")
            ids = batch.column("doc_id").to_numpy()
            data, at = binary_items(batch.column("data"))
            raw = data.tobytes()
            seen: dict[bytes, int] = {}
            for a, b in parts(at):
                text, first, size, mark = stretches(data[at[a]:at[b]], at[a:b + 1] - at[a], length)
                wanted, common = (np.frombuffer(b"".join(batch.column(c).slice(a, b - a).to_pylist()), t) for c, t in (("marks", np.uint32), ("common", np.uint64)))
                ok = np.isin(short(mark, buckets), wanted)
                text, first, size, mark = text[ok] + a, first[ok] + at[a], size[ok], mark[ok]
                single = np.isin(bucket_and_short(mark, buckets), common)
                rows = []
                for kind, some in (("stretch", np.flatnonzero(~single)), ("string", np.flatnonzero(single))):
                    owner, begin, n, key = text[some], first[some], size[some], mark[some]
                    if kind == "string":
                        owner, begin = np.repeat(owner, n), np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                        n = np.ones(len(begin), np.int64)
                        piece = [blake2b(raw[i:i + length], digest_size=16).digest() for i in begin.tolist()]
                        key = np.frombuffer(b"".join(piece), np.uint64)[::2]
                    else:
                        piece = [raw[i:j] for i, j in zip(begin.tolist(), (begin + n + length - 1).tolist())]
                    start, doc = begin - at[owner], ids[owner]
                    # of equal pieces in this batch, the one with the smallest id goes on; the others are repeats
                    repeat = np.array([seen.setdefault(p, i) < i for p, i in zip(piece, doc.tolist())], bool)
                    new = np.flatnonzero(~repeat)
                    rows += [(k, doc[i].tobytes(), start[i].tobytes(), n[i].tobytes(), b"".join(piece[x] for x in i.tolist()), kind)
                             for k, i in by_key((key[new] % np.uint64(buckets)).astype(np.int64), new)]
                    old = np.flatnonzero(repeat)
                    if len(old):  # repeats that follow each other travel as one
                        head = np.flatnonzero(np.r_[True, (doc[old][1:] != doc[old][:-1]) | (start[old][1:] != (start + n)[old][:-1])])
                        total = np.add.reduceat(n[old], head)
                        old = old[head]
                        rows += [(k, d.tobytes(), i.tobytes(), t.tobytes(), b"", "repeat") for k, d, i, t in by_key(doc[old] % buckets, doc[old], start[old], total)]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return texts.join(marked, "doc_id").mapInArrow(own, "bucket int, ids binary, starts binary, sizes binary, data binary, kind string")


def repeated_spans(texts: DataFrame, marked: DataFrame, length: int) -> DataFrame:
    """Byte ranges of strings that an earlier document holds: ``doc_id``, and packed ``starts`` and ``ends``."""
    buckets = shuffle_partitions(texts)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        columns = lambda kind: [np.frombuffer(b"".join(rows.loc[rows["kind"] == kind, c]), np.int64) for c in ("ids", "starts", "sizes")]
        data = lambda kind: b"".join(rows.loc[rows["kind"] == kind, "data"])
        ids, starts, sizes = columns("stretch")
        item, place, n = repeats_among(ids, sizes, data("stretch"), length)
        single = columns("string")
        again = repeated_strings(single[0], data("string"))
        ids, starts, sizes = (np.r_[a, b[again], c] for a, b, c in zip((ids[item], starts[item] + place, n), single, columns("repeat")))
        return pd.DataFrame([(home, i.tobytes(), s.tobytes(), (s + n + length - 1).tobytes()) for home, i, s, n in by_key(ids % buckets, ids, starts, sizes)],
                            columns=["home", "ids", "starts", "ends"])

    return by_document(one_task_each(dealt_stretches(texts, marked, length), "bucket")
                       .applyInPandas(meet, "home int, ids binary, starts binary, ends binary"), starts=np.int64, ends=np.int64)


def without(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """``data`` without the given ranges, which may overlap; the bytes and the separate runs that went."""
    if not len(starts):
        return data, 0, 0
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    a, b = starts[new], reach[np.r_[new[1:], True]]
    kept = b"".join(data[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(data)]))
    return kept, len(data) - len(kept), len(a)


def cut_repeats(docs: DataFrame, length: int = 50, many: int = MANY, as_text: bool = False) -> DataFrame:
    """Cut every string of ``length`` bytes that also begins in a document with a smaller id.

    Takes ``doc_id`` and ``text`` (null: empty). Returns the other columns, with ``own_`` before
    their names, ``doc_id``, the remaining bytes ``kept``, ``n_bytes``, ``n_removed`` and
    ``n_spans`` (separate removed runs). Strings are judged on the input; overlapping ones
    are cut together; a cut may fall within a character. Rows with equal ids don't
    cut each other. Rows without an id stay whole and cut nothing. ``many`` only decides
    how the work is dealt out, see :func:`shared_marks`. With ``as_text``, ``kept`` is
    text, without the rests of characters that a cut divides.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    own = [f"`own_{c}`" for c in others]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8(F.col("text")).alias("data"), *(F.col(f"`{c}`").alias(f"own_{c}") for c in others))
    texts = rows.where("doc_id is not null")
    marked = shared_marks(texts.select("doc_id", "data"), length, many)

    kind = "string" if as_text else "binary"

    @F.pandas_udf(f"kept {kind}, n_removed bigint, n_spans bigint")
    def cut(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        places = lambda x: np.frombuffer(x or b"", np.int64)
        out = pd.DataFrame([without(d, places(a), places(b)) for d, a, b in zip(data, starts, ends)], columns=["kept", "n_removed", "n_spans"])
        return out.assign(kept=out["kept"].map(lambda b: b.decode("utf-8", "ignore"))) if as_text else out

    # both joins read the same shuffled texts
    done = texts.join(repeated_spans(texts, marked, length), "doc_id", "left").withColumn("cut", cut("data", "starts", "ends"))
    whole = rows.where("doc_id is null").select("doc_id", *own, F.col("data").cast(kind).alias("kept"), F.octet_length("data").cast("bigint").alias("n_bytes"),
                                                F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"))
    # in this order: Spark renames columns of the first part, and would then shuffle the texts for each join anew
    return whole.union(done.select("doc_id", *own, "cut.kept", F.octet_length("data").cast("bigint").alias("n_bytes"), "cut.n_removed", "cut.n_spans"))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents with repeated passages cut from ``text``, in their own columns; ``n_chars`` follows the text.

    Characters that a cut divides go as a whole. See :func:`cut_repeats`.
    """
    done = cut_repeats(docs.drop("n_chars"), length, as_text=True).withColumnRenamed("kept", "text")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return done.select(*((new[c] if c in new else F.col(f"`own_{c}`")).alias(c) for c in docs.columns))
