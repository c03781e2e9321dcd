"""Align the tokens of two tokenizers over the same texts, and count which ids go together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .rows import binary_items
from .tokens import encoder

#: Characters of text whose documents form a block.
BLOCK = 4_000_000
#: Tokens after which a long document gets one more pair of pointers.
LANE = 256
#: The character that stands for a space in pieces.
SPACE = "▁"


class TwoTokenizers:
    """A byte-level BPE vocabulary (A) and a sentence-piece model (B), which puts a space before each text by itself."""

    def __init__(self, a_path: str, b_path: str):
        self.a = encoder(a_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        known = {i: t for t, i in self.a.whole._mergeable_ranks.items()}
        self.a_bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        # ids are kept as the smallest unsigned numbers that hold the vocabulary
        self.a_type, self.b_type = (np.min_scalar_type(len(table)).newbyteorder("<") for table in (self.a_bytes, self.b_bytes))
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        # an id's text with the mark that follows it in a written alignment: within its side of a group, or at that side's end
        self.written = [f"{i}{mark}".encode() for table, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for mark in marks for i in range(len(table))]

    def ids(self, texts: Sequence[str]) -> Iterator[tuple[bytes, bytes]]:
        """Each text's ids by both; none if it is empty or B's tokens don't spell it with a space before, as A's always do."""
        for text, b in zip(texts, self.b.encode(list(texts), num_threads=1)):
            if text and b"".join(map(self.b_bytes.__getitem__, b)) == (" " + text).encode():
                yield self.a.whole.encode_to_numpy(" " + text, disallowed_special=()).astype(self.a_type).tobytes(), np.array(b, self.b_type).tobytes()
            else:
                yield b"", b""


@lru_cache(maxsize=2)
def tokenizers(a_path: str, b_path: str) -> TwoTokenizers:
    """One pair for each two files and Python worker."""
    return TwoTokenizers(a_path, b_path)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the tokens of many documents at once.

    ``a_ends`` and ``b_ends`` are the byte offsets at which all tokens end, the
    documents one after the other; ``a_stops`` and ``b_stops`` count the tokens
    up to each document's end. Every document has a pointer to its A and to its
    B token. A step links the two tokens and moves the pointer of the one that
    ends first; if both end together, it cuts there and moves both. Finished
    documents leave the vector of pointers. Long documents have several pairs of
    pointers, set where tokens of both end, so that few documents don't hold up a batch.

    Returns the A and B token of each link, in order, and whether a cut follows it.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    some = np.arange(LANE - 1, len(a_ends), LANE)
    meet = np.minimum(np.searchsorted(b_ends, a_ends[some]), len(b_ends) - 1)
    both = b_ends[meet] == a_ends[some]
    a_stops, b_stops = np.unique(np.r_[a_stops, some[both] + 1]), np.unique(np.r_[b_stops, meet[both] + 1])
    a_stops, b_stops = a_stops[a_stops > 0], b_stops[b_stops > 0]
    a, b = np.r_[0, a_stops[:-1]], np.r_[0, b_stops[:-1]]
    # a pair of pointers makes fewer links than it has tokens
    place = a + b
    a_of, b_of, cut = np.full(len(a_ends) + len(b_ends), -1), np.zeros(len(a_ends) + len(b_ends), np.int64), np.zeros(len(a_ends) + len(b_ends), bool)
    while len(a):
        a_of[place], b_of[place] = a, b
        a_end, b_end = a_ends[a], b_ends[b]
        cut[place] = a_end == b_end
        a, b, place = a + (a_end <= b_end), b + (b_end <= a_end), place + 1
        going = a < a_stops
        if not going.all():
            a, b, place, a_stops = a[going], b[going], place[going], a_stops[going]
    made = a_of >= 0
    return a_of[made], b_of[made], cut[made]


class Aligned:
    """The links of some documents' tokens, given as two binary columns of ids."""

    def __init__(self, both: TwoTokenizers, a: pa.ChunkedArray, b: pa.ChunkedArray):
        (a_ids, a_at), (b_ids, b_at) = binary_items(a), binary_items(b)
        self.a, self.b = a_ids.view(both.a_type).astype(np.int64), b_ids.view(both.b_type).astype(np.int64)
        self.a_at, self.b_at = a_at // both.a_type.itemsize, b_at // both.b_type.itemsize
        self.both = both
        self.a_of, self.b_of, self.cut = lockstep(np.cumsum(both.a_sizes[self.a]), np.cumsum(both.b_sizes[self.b]), self.a_at[1:], self.b_at[1:])
        self.doc = np.searchsorted(self.a_at[1:], self.a_of, side="right")
        self.pair = self.a[self.a_of] << 32 | self.b[self.b_of]

    def per_document(self, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.doc, values, len(self.a_at) - 1).astype(np.int64)

    def groups(self) -> list[bytes]:
        """Each document's groups as text, ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = self.a_of[self.cut], self.b_of[self.cut]
        a_ends, b_ends = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_ends[a_last] = b_ends[b_last] = 1
        # a token stands behind all of its own side before it and those of the other side in earlier groups (for B, also in its own)
        a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        code = np.zeros(len(self.a) + len(self.b), np.int64)
        code[np.arange(len(self.a)) + np.r_[0, b_last + 1][a_group]] = self.a + a_ends * len(self.both.a_bytes)
        code[np.arange(len(self.b)) + (a_last + 1)[b_group]] = self.b + b_ends * len(self.both.b_bytes) + 2 * len(self.both.a_bytes)
        text, at = self.both.written, self.a_at + self.b_at
        return [b"".join(map(text.__getitem__, code[i:j].tolist()))[:-1] for i, j in zip(at, at[1:])]


def token_blocks(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Ids of each document by both tokenizers, and the block it belongs to: neighbours with up to ``BLOCK`` characters together."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block, held, rows = tokenizers(a_path, b_path), TaskContext.get().partitionId() << 32, 0, []

        def encoded() -> pa.RecordBatch:
            own, texts = zip(*rows)
            a, b = zip(*both.ids(texts))
            return pa.RecordBatch.from_arrays([pa.array([block] * len(own)), pa.array(own, pa.int64()), pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                                              ["block", "doc_id", "a", "b"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                rows.append((doc_id.as_py(), text.as_py() or ""))
                held += len(rows[-1][1])
                if held >= BLOCK or len(rows) >= 10_000:
                    yield encoded()
                    block, held, rows = block + 1, 0, []
        if rows:
            yield encoded()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, "block bigint, doc_id bigint, a binary, b binary")


def linked_ids(blocks: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Pairs of ids that are linked in each block's documents, and in how many of them."""
    def count(own: pa.Table) -> pa.Table:
        links = Aligned(tokenizers(a_path, b_path), own["a"], own["b"])
        pairs, at = np.unique(links.pair, return_inverse=True)
        held = np.unique(at * own.num_rows + links.doc) // own.num_rows
        return pa.table([np.repeat(own["block"][0].as_py(), len(pairs)), pairs, np.bincount(held, minlength=len(pairs))], names=["block", "pair", "docs"])

    return blocks.groupBy("block").applyInArrow(count, "block bigint, pair bigint, docs bigint")


def with_counts(linked: DataFrame) -> DataFrame:
    """Adds to each block's pairs how many documents of all blocks hold them, and whether that is the most for their A id.

    The most is known for one row per id of A, so that side's size is bounded by the vocabulary.
    """
    pair = W.partitionBy("pair")
    counts = linked.select("block", "pair", F.sum("docs").over(pair).alias("docs"), F.row_number().over(pair.orderBy("block")).alias("nth"))
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = counts.where("nth = 1").groupBy(a_id).agg(F.max("docs").alias("most"))
    return counts.select("block", "pair", "docs", a_id).join(F.broadcast(most), "a_id").select("block", "pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How the tokens of two tokenizers cover each text.

    Takes ``doc_id`` and ``text``; A is a byte-level BPE vocabulary, B a
    sentence-piece model, and both encode the text with a space before it.
    Tokens that share a byte are linked. Offsets where tokens of both end cut
    the text into groups.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, the groups themselves as text (``a1,a2|b1;a3|b2,b3``, ids in
    order), ``count_sum`` (over the links, in how many documents of the corpus
    their two ids are linked) and ``n_best`` (links whose count is the highest
    of their A id). A missing or empty text, and one that either tokenizer
    doesn't spell byte for byte, has no tokens. Repeated rows are documents of
    their own; an empty table gives an empty result.

    The corpus-wide counts come back to the documents by block: each block asks
    once for each of its different pairs. Texts are encoded and ids moved once:
    all later steps read the same two shuffles, by block and by pair.
    """
    blocks = token_blocks(docs, a_path, b_path)
    asked = with_counts(linked_ids(blocks, a_path, b_path))

    def finish(own: pa.Table, known: pa.Table) -> pa.Table:
        both = tokenizers(a_path, b_path)
        links, known = Aligned(both, own["a"], own["b"]), known.sort_by("pair")
        at = np.searchsorted(known["pair"].to_numpy(), links.pair)
        best, count = known["best"].to_numpy()[at], known["docs"].to_numpy()[at]
        columns = [own["doc_id"], np.diff(links.a_at), np.diff(links.b_at), links.per_document(links.cut), links.per_document(), links.per_document(best), links.per_document(count)]
        return pa.table([*columns, pa.array(links.groups(), pa.binary()).cast(pa.string())],
                        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        finish, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
