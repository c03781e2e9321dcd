"""Token counts that stay right while documents are edited, without encoding whole documents again."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import Encoder, encoder

#: Pieces in a leaf of a document's tree.
LEAF = 64


def leaves(encode: Encoder, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of runs of pieces. Each run but the first begins with a space before another character, where tokens never join."""
    pieces = encode.split(text)
    if not text:
        return np.zeros(1, np.int32), np.zeros(1, np.int32)
    if pieces is None:
        return np.array([len(text)], np.int32), np.array([len(encode.ids(text))], np.int32)
    tokens = np.fromiter(map(len, map(encode.pieces.__getitem__, pieces)), np.int32) // 4
    chars = np.fromiter(map(len, pieces), np.int32)
    at = np.arange(0, len(pieces), LEAF)
    return np.add.reduceat(chars, at), np.add.reduceat(tokens, at)


class CountTree:
    """Segment tree over a document's leaves; each node holds the characters and tokens below it."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.n = len(chars)
        self.width = 1 << max(0, (self.n - 1).bit_length())
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + self.n] = np.stack([chars, tokens], axis=1)
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` (the last one for the end), and where it begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            left = int(self.sums[node, 0])
            if place >= begin + left and self.sums[node + 1, 0]:
                node, begin = node + 1, begin + left
        return node - self.width, begin

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.width + leaf
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, encode: Encoder, text: str, start: int, length: int, new: str) -> tuple[str, int]:
        """Replace ``length`` characters from ``start`` by ``new``; returns the text and how many characters were encoded.

        Encoded again are the leaves that the edit touches, and the leaf before if
        it touches a leaf's first two characters, which make the border between the two.
        """
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        first, begin = self.leaf_at(start)
        while begin > 0 and start < begin + 2:
            first, begin = self.leaf_at(begin - 1)
        last, at = self.leaf_at(max(start, end - 1))
        stop = at + int(self.sums[self.width + last, 0])
        while stop < len(text) and end > stop:
            last, at = self.leaf_at(stop)
            stop = at + int(self.sums[self.width + last, 0])
        region = text[begin:start] + new + text[end:stop]
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, len(region), len(encode.ids(region)))
        return text[:start] + new + text[end:], len(region)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``tree``, the characters and tokens of each leaf, and ``n_tokens``, to ``doc_id`` and ``text``.

    A missing text counts as empty. Other columns are not kept.
    """
    @F.pandas_udf("n_tokens bigint, chars array<int>, tokens array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        encode = encoder(vocabulary)
        trees = [leaves(encode, t) for t in texts]
        return pd.DataFrame({"n_tokens": [int(t.sum()) for _, t in trees], "chars": [c for c, _ in trees], "tokens": [t for _, t in trees]})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).withColumn("tree", count("text")).withColumn(
        "n_tokens", F.col("tree.n_tokens"))


def recount_edited(counted: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each row's ``edits`` one after the other and update its tree.

    ``counted`` comes from :func:`count_tokens`, with a column ``edits`` of arrays of
    (``start``, ``length``, ``new``): replace ``length`` characters from ``start`` by
    ``new``, in the text as the edits before left it. Places beyond the end count as
    the end; missing edits change nothing. Returns ``doc_id``, ``n_tokens``, ``edited_text``,
    ``edited_tree``, ``edited_tokens`` and ``encoded_chars``, the characters encoded again.
    """
    @F.pandas_udf("text string, n_tokens bigint, chars array<int>, tokens array<int>, encoded bigint")
    def edit(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        encode, out = encoder(vocabulary), []
        for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits):
            tree, encoded = CountTree(np.asarray(chars), np.asarray(tokens)), 0
            for change in changes:
                text, n = tree.edit(encode, text, change["start"], change["length"], change["new"])
                encoded += n
            own = tree.sums[tree.width:tree.width + tree.n]
            own = own[(own[:, 0] > 0) | (np.arange(len(own)) == 0)].astype(np.int32)
            out.append((text, tree.tokens, own[:, 0], own[:, 1], encoded))
        return pd.DataFrame(out, columns=["text", "n_tokens", "chars", "tokens", "encoded"])

    whole = lambda e: F.struct(*(F.coalesce(e[c], F.lit(none)).alias(c) for c, none in (("start", 0), ("length", 0), ("new", ""))))
    edits = F.transform(F.filter(F.coalesce("edits", F.array()), lambda e: e.isNotNull()), whole)
    done = counted.withColumn("done", edit("text", "tree", edits))
    return done.select("doc_id", "n_tokens", F.col("done.text").alias("edited_text"),
                       F.struct("done.n_tokens", "done.chars", "done.tokens").alias("edited_tree"),
                       F.col("done.n_tokens").alias("edited_tokens"), F.col("done.encoded").alias("encoded_chars"))
