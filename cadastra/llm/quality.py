"""Quality of documents by a byte-level convolutional network in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import utf8
from .sampling import labelled_sample

#: Bytes of a chunk, and from one chunk's beginning to the next's: neighbours overlap.
CHUNK, STEP = 512, 448
#: Bytes that a filter sees, and from one place to the next.
WIDTH, STRIDE = 8, 2
#: Chunks worked on at a time.
PART = 64


@dataclass
class ByteNetwork:
    """Byte vectors, filters over them, and the weights that combine each filter's largest answer in a chunk."""

    bytes: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        rows = self.bytes[chunks].reshape(len(chunks), -1)
        size, step = WIDTH * self.bytes.shape[1], STRIDE * self.bytes.shape[1]
        return np.lib.stride_tricks.sliding_window_view(rows, size, axis=1)[:, ::step]

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest answer of each filter in each chunk, and where it was."""
        seen = self.windows(chunks)
        answers = (np.ascontiguousarray(seen).reshape(-1, seen.shape[2]) @ self.filters).reshape(len(chunks), seen.shape[1], -1)
        at = answers.argmax(axis=1)
        return np.take_along_axis(answers, at[:, None], axis=1)[:, 0] + self.offsets, at

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        answers = self.windows(chunks)
        top = (np.ascontiguousarray(answers).reshape(-1, answers.shape[2]) @ self.filters).reshape(len(chunks), answers.shape[1], -1).max(axis=1)
        return np.maximum(top + self.offsets, 0) @ self.weights + self.bias


def chunks_of(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover the whole text. The last one ends with the text; a short text is padded with zeros."""
    if len(text) <= CHUNK:
        return np.frombuffer(text.ljust(CHUNK, b"\0"), np.uint8)[None]
    starts = np.r_[np.arange(0, len(text) - CHUNK, STEP), len(text) - CHUNK]
    return np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), CHUNK)[starts]


def joint(log_odds: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """One probability per document: the geometric mean of its chunks' probabilities of being good.

    A few poor chunks pull it down, however many good ones stand beside them.
    """
    certain = -np.logaddexp(0, -np.clip(log_odds, -30, 30))
    return np.exp(np.bincount(doc, certain, docs) / np.maximum(1, np.bincount(doc, minlength=docs)))


def fit(texts: list[np.ndarray], good: np.ndarray, share: float, filters: int = 24, size: int = 8, rounds: int = 10,
        rate: float = 0.004, seed: int = 42) -> ByteNetwork:
    """Fit by gradient steps over whole documents, each given as all of its chunks. ``share`` is the share of good ones to expect.

    Without documents of both kinds the network answers ``share``.
    """
    random = np.random.default_rng(seed)
    share = min(max(share, 1e-3), 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    x = [random.normal(0, 0.5, (256, size)).astype(np.float32), random.normal(0, (WIDTH * size) ** -0.5, (WIDTH * size, filters)).astype(np.float32),
         np.zeros(filters, np.float32), random.normal(0, 0.1, filters).astype(np.float32), np.zeros(1, np.float32)]
    if not len(good) or good.all() or not good.any():
        return ByteNetwork(*x[:3], np.zeros(filters, np.float32), prior)
    slow, fast, step = [np.zeros_like(p) for p in x], [np.zeros_like(p) for p in x], 0
    weight = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    for turn in range(rounds):
        order = random.permutation(len(texts))
        # about as many chunks in each step, so a long document takes a step of its own
        steps = np.cumsum([len(texts[i]) for i in order]) // (2 * PART)
        for own in np.split(order, np.flatnonzero(np.diff(steps)) + 1):
            held, doc = np.concatenate([texts[i] for i in own]), np.repeat(np.arange(len(own)), [len(texts[i]) for i in own])
            slopes = [np.zeros_like(p) for p in x]
            net = ByteNetwork(*x[:4], x[4][0])
            pooled = [net.pooled(held[i:i + PART]) for i in range(0, len(held), PART)]
            top, at = (np.concatenate(p) for p in zip(*pooled))
            open_ = np.maximum(top, 0)
            odds = np.clip(open_ @ net.weights + net.bias, -30, 30)
            whole = np.minimum(joint(odds, doc, len(own)), 1 - 1e-6)
            pull = np.where(good[own], -1, whole / (1 - whole)) * weight[own] / np.bincount(doc) / len(own)
            wrong = (pull[doc] / (1 + np.exp(odds))).astype(np.float32)
            back = wrong[:, None] * net.weights * (top > 0)
            for i in range(0, len(held), PART):
                some, part = held[i:i + PART], slice(i, i + PART)
                # only the place of each filter's largest answer passes its slope on
                places = at[part][:, :, None] * STRIDE + np.arange(WIDTH)
                seen = some[np.arange(len(some))[:, None, None], places]
                slopes[1] += np.einsum("nf,nfk->kf", back[part], net.bytes[seen].reshape(len(some), filters, -1))
                np.add.at(slopes[0], seen, (back[part][:, :, None] * net.filters.T).reshape(len(some), filters, WIDTH, size))
            slopes[2:] = [back.sum(axis=0), wrong @ open_, wrong.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-5 * x[i]
                slow[i], fast[i] = 0.9 * slow[i] + 0.1 * slope, 0.999 * fast[i] + 0.001 * slope ** 2
                x[i] = (x[i] - rate * (1 - turn / rounds) * (slow[i] / (1 - 0.9 ** step)) / (np.sqrt(fast[i] / (1 - 0.999 ** step)) + 1e-7)).astype(np.float32)
    return ByteNetwork(*x[:4], float(x[4][0]) + prior)


def quality_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500) -> ByteNetwork:
    """Fit on the whole texts of at most ``rows_per_class`` good and as many poor labelled documents."""
    rows, sizes = labelled_sample(docs, labels, "quality", utf8(F.col("text")), rows_per_class)
    return fit([chunks_of(bytes(r["value"])) for r in rows], np.array([r["label"] == 1 for r in rows], bool), sizes.get(1, 0) / max(1, sum(sizes.values())))


def quality(text: Column, model: ByteNetwork) -> Column:
    """Probability that each whole text is good, from all of its chunks. A missing text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out, held, doc = np.ones(len(texts)), [], []

        def judge() -> None:
            chunks, own = np.concatenate(held), np.repeat(np.arange(len(doc)), [len(c) for c in held])
            odds = np.concatenate([model.log_odds(chunks[i:i + PART]) for i in range(0, len(chunks), PART)])
            out[doc] = joint(odds, own, len(doc))
            held.clear()
            doc.clear()

        for i, text in enumerate(texts):
            held.append(chunks_of(text))
            doc.append(i)
            if sum(map(len, held)) >= PART:
                judge()
        if held:
            judge()
        return pd.Series(out)

    return score(utf8(text))


def good_documents(docs: DataFrame, model: ByteNetwork, least: float = 0.7) -> DataFrame:
    """The documents, with all their columns, whose quality is at least ``least``."""
    return docs.where(quality(F.col("text"), model) >= least)
