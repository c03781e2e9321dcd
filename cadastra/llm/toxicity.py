"""Toxicity of documents by a factorization machine over hashed terms."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import utf8
from .sampling import labelled_sample

#: Hash space of the terms.
SPACE = 1 << 20
#: Words kept by a worker's cache before it starts anew.
CACHED = 400_000


def word_terms(word: bytes) -> list[int]:
    """Hashed terms of a word: the word without punctuation around it, and its first 4 and 5 letters as stems."""
    letters = word.decode("utf-8", "replace").lower().strip(".,;:!?\"'()[]{}*$%#&|-_")
    return [zlib.crc32(t.encode()) % SPACE for t in ("=" + letters, letters[:4], letters[:5]) if letters]


class Terms(dict):
    """Maps a word to the model's numbers of its terms, packed as 32-bit integers."""

    def __init__(self, number: dict[int, int] | None = None):
        super().__init__()
        self.number = number

    def __missing__(self, word: bytes) -> bytes:
        terms = word_terms(word)
        if self.number is not None:
            terms = [self.number[t] for t in terms if t in self.number]
        if len(self) >= CACHED:
            self.clear()
        self[word] = packed = np.array(terms, np.int32).tobytes()
        return packed

    def of(self, text: bytes) -> np.ndarray:
        """The different terms of a whole text."""
        return np.unique(np.frombuffer(b"".join(map(self.__getitem__, set(text.split()))), np.int32))


@dataclass
class FactorizationMachine:
    """Log-odds bias + sum of w_i + sum over pairs i < j of <v_i, v_j>, over the terms i that a text has."""

    number: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, terms: np.ndarray) -> float:
        v = self.factors[terms]
        return float(self.bias + self.weights[terms].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v * v).sum()))


def class_weights(toxic: np.ndarray) -> np.ndarray:
    """Weights with which toxic and other texts count the same as a whole, 1 on average."""
    return np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))


def parts(term: np.ndarray, doc: np.ndarray, n_docs: int, size: int, rng: np.random.Generator) -> list[tuple]:
    """Deal the documents to parts of ``size``: per part its documents, its terms, and its entries by document and by term."""
    dealt = rng.permutation(n_docs)
    place = np.empty(n_docs, np.int32)
    place[dealt] = np.arange(n_docs)
    at = np.argsort(place[doc], kind="stable")
    term, doc = term[at], place[doc[at]]
    out = []
    for low in range(0, n_docs, size):
        a, b = np.searchsorted(doc, [low, low + size])
        if a < b:
            own, entry = np.unique(term[a:b], return_inverse=True)
            entry, of = entry.astype(np.int32), doc[a:b] - low
            by_term = np.argsort(entry, kind="stable")
            out.append((dealt[low:low + size], own, entry, *np.unique(of, return_index=True),
                        of[by_term], np.searchsorted(entry[by_term], np.arange(len(own)))))
    return out


def telling_terms(term: np.ndarray, doc: np.ndarray, toxic: np.ndarray, n_terms: int, shrink: float, rank: int = 4,
                  rounds: int = 20, free: int = 6, rate: float = 0.02, size: int = 512, seed: int = 42) -> np.ndarray:
    """Terms that tell toxic texts alone or in a pair: those that a sparse factorization machine over all terms keeps.

    ``term`` and ``doc`` hold an entry for each term of each text. After the ``free`` first
    rounds, in which pairs find each other, each step also shortens every weight and every
    factor vector by ``shrink``, so that those of chance terms become zero.
    """
    rng = np.random.default_rng(seed)
    x = np.concatenate([np.zeros((n_terms, 1)), rng.normal(0, 0.03, (n_terms, rank))], axis=1).astype(np.float32)
    slow, fast, bias, step = np.zeros_like(x), np.zeros_like(x), 0.0, 0
    weight = class_weights(toxic).astype(np.float32)
    dealt = parts(term, doc, len(toxic), size, rng)
    for turn in range(rounds):
        for i in rng.permutation(len(dealt)):
            docs, own, entry, filled, ends, doc_of, starts = dealt[i]
            step += 1
            values = x[own]
            rows = values[entry]
            sums, squares = np.zeros((len(docs), rank + 1), np.float32), np.zeros(len(docs), np.float32)
            sums[filled] = np.add.reduceat(rows, ends, axis=0)
            squares[filled] = np.add.reduceat((rows[:, 1:] ** 2).sum(axis=1), ends)
            odds = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
            wrong = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[docs]) * weight[docs] / len(docs)).astype(np.float32)
            sums[:, 0] = 1
            slope = np.zeros_like(x)
            slope[own] = np.add.reduceat((wrong[:, None] * sums)[doc_of], starts, axis=0)
            slope[own, 1:] -= values[:, 1:] * slope[own, :1]
            slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope ** 2
            pace = rate * min(1.0, 2 - 2 * (step - 1) / (rounds * len(dealt))) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-4)
            x -= pace * (slow / (1 - 0.9 ** step))
            bias -= rate * wrong.sum() * 4
            if turn >= free:
                x[:, 0] = np.sign(x[:, 0]) * np.maximum(np.abs(x[:, 0]) - shrink * pace[:, 0], 0)
                length = np.sqrt((x[:, 1:] ** 2).sum(axis=1)) + 1e-12
                x[:, 1:] *= np.maximum(1 - shrink * pace[:, 1:].mean(axis=1) / length, 0)[:, None]
    return np.flatnonzero(x.any(axis=1))


def fit(texts: list[np.ndarray], toxic: np.ndarray, share: float, rank: int = 4, least: int = 10, shrink: float = 0.015,
        steps: int = 200, rate: float = 0.05, decay: float = 1e-2, seed: int = 42) -> FactorizationMachine:
    """Fit by gradient steps over all ``texts`` (their hashed terms).

    Toxic and other texts weigh the same as a whole, so that odds of 1 part them best.

    All terms found in ``least`` texts or more take part in the choice of
    :func:`telling_terms`, also words that are harmless alone and toxic together; the model
    is then fitted on the chosen ones. Without texts of both kinds, or such terms, it
    answers ``share``, the share of toxic texts.
    """
    share = min(max(share, 1e-4), 1 - 1e-4)
    nothing = FactorizationMachine({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, rank)))
    if not toxic.any() or toxic.all():
        return nothing
    terms, at, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])

    def narrowed(own: np.ndarray, term: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The entries of the terms ``own``, numbered anew."""
        place = np.full(n, -1, np.int32)
        place[own] = np.arange(len(own))
        term = place[term]
        return term[term >= 0], doc[term >= 0]

    common = np.flatnonzero(times >= least)
    term, doc = narrowed(common, at, doc, len(terms))
    own = telling_terms(term, doc, toxic, len(common), shrink, rank, seed=seed)
    term, doc = narrowed(own, term, doc, len(common))
    n = len(own)
    if not n:
        return nothing
    by_term = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[by_term], np.arange(n))
    doc_of = doc[by_term]
    # one row of parameters per term: weight, then factors
    x = np.concatenate([np.zeros((n, 1)), np.random.default_rng(seed).normal(0, 0.01, (n, rank))], axis=1)
    bias, slow, fast = 0.0, np.zeros_like(x), np.zeros_like(x)
    weight = class_weights(toxic) / len(texts)
    filled, ends = np.unique(doc, return_index=True)
    for step in range(1, steps + 1):
        rows = x[term]
        sums = np.zeros((len(texts), rank + 1))
        sums[filled] = np.add.reduceat(rows, ends, axis=0)
        squares = np.zeros(len(texts))
        squares[filled] = np.add.reduceat((rows[:, 1:] ** 2).sum(axis=1), ends)
        odds = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
        wrong = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * weight
        pull = np.concatenate([wrong[:, None], wrong[:, None] * sums[:, 1:]], axis=1)
        slope = np.add.reduceat(pull[doc_of], starts, axis=0)
        slope[:, 1:] -= x[:, 1:] * np.add.reduceat(wrong[doc_of], starts)[:, None]
        slope += decay * x / np.sqrt(n)
        slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope ** 2
        x -= rate * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-6)
        bias -= rate * wrong.sum() * 4
    return FactorizationMachine({int(t): i for i, t in enumerate(terms[common[own]])}, bias, x[:, 0].astype(np.float32), x[:, 1:].astype(np.float32))


def toxicity_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> FactorizationMachine:
    """Fit on a sample of at most ``rows_per_class`` toxic and as many other labelled documents (whole texts)."""
    terms = Terms()
    rows, sizes = labelled_sample(docs, labels, "toxic", utf8(F.col("text")), rows_per_class)
    rows = [(r["label"], terms.of(bytes(r["value"]))) for r in rows]
    return fit([t for _, t in rows], np.array([label == 1 for label, _ in rows], bool), sizes.get(1, 0) / max(1, sum(sizes.values())))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Probability that each whole text is toxic; a missing text counts as empty."""
    terms = Terms(model.number)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([model.log_odds(terms.of(t)) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score(utf8(text))
