"""Languages of a document as a mixture, estimated from byte n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import labelled_sample

#: Classes that the 4-byte strings are hashed to.
SPACE = 1 << 16
#: Bytes of a stretch that is taken to be in one language.
STRETCH = 64
#: Bytes of text worked on at a time.
PART = 1 << 20


def grams(data: np.ndarray) -> np.ndarray:
    """Hashed 4-byte string from each place; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).tobytes()
    words = np.ndarray((len(data),), np.uint32, padded, strides=(1,)).copy()
    return (words * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Names of the languages, and log-likelihood of each hashed string in each of them."""

    names: list[str]
    table: np.ndarray


def fit(texts: dict[str, list[bytes]]) -> LanguageModel:
    """Smoothed string frequencies of each language's texts."""
    names = sorted(texts)
    table = np.zeros((SPACE, max(1, len(names))), np.float32)
    for i, name in enumerate(names):
        counts = np.full(SPACE, 0.2)
        for text in texts[name]:
            counts += np.bincount(grams(np.frombuffer(text, np.uint8)), minlength=SPACE)
        table[:, i] = np.log(counts / counts.sum())
    return LanguageModel(names, table)


def language_model(docs: DataFrame, labels: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """Fit on a sample of at most ``rows_per_language`` whole texts of each language in ``labels`` (``doc_id``, ``lang``)."""
    rows, sizes = labelled_sample(docs, labels, "lang", F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("binary"), rows_per_language)
    texts: dict[str, list[bytes]] = {name: [] for name in sizes}
    for r in rows:
        texts[r["label"]].append(bytes(r["value"]))
    return fit(texts)


def mixture(fit: np.ndarray, at: np.ndarray, n: np.ndarray, may: np.ndarray, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each document's language shares; also their log-likelihood.

    ``fit`` has a row per stretch and a column per language, ``at`` and ``n`` each
    document's first stretch and their number, ``may`` the languages allowed to it.
    """
    doc = np.repeat(np.arange(len(n)), n)
    share = may / may.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        part = fit * share[doc]
        part /= part.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(part, at, axis=0) / n[:, None]
        share = np.where(may, np.maximum(share, 1e-9), 0)
    return share, np.add.reduceat(np.log((fit * share[doc]).sum(axis=1) + 1e-300), at)


def shares(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Share of each language in each text.

    Starting from all languages, the one with the smallest share is taken out
    again and again; of the sets met so, the one with the best likelihood after a
    penalty for each language counts.
    """
    size = np.array([max(1, len(t)) for t in texts])
    data = np.frombuffer(b"".join(t or b"\0" for t in texts), np.uint8)
    n = -(-size // STRETCH)
    at = np.cumsum(n) - n
    within = np.arange(n.sum()) - np.repeat(at, n)
    starts = np.repeat(np.cumsum(size) - size, n) + within * STRETCH
    logs = np.add.reduceat(model.table[grams(data)], starts, axis=0).astype(np.float64)
    likely = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -600))
    may = np.ones((len(texts), logs.shape[1]), bool)
    best, chosen = np.full(len(texts), -np.inf), np.zeros(may.shape)
    for left in range(may.shape[1], 0, -1):
        share, fits = mixture(likely, at, n, may)
        fits -= (left - 1) * (1 + np.log(n + 1))
        better = fits > best
        best, chosen = np.where(better, fits, best), np.where(better[:, None], share, chosen)
        may[np.arange(len(texts)), np.where(may, share, np.inf).argmin(axis=1)] = False
    return chosen


def languages(text: Column, model: LanguageModel) -> Column:
    """Main language of each whole text with its share, and the shares of all languages found in it.

    A struct of ``lang``, ``score`` and ``mix`` (a map). A text that is missing or has no letter is
    ``und`` with score 0 and an empty mix; so is every text if no language was learned.
    """
    @F.pandas_udf("lang string, score double, mix map<string,double>")
    def found(texts: pd.Series, letters: pd.Series) -> pd.DataFrame:
        out: list[tuple] = []
        lengths = np.cumsum([len(t) for t in texts]) // PART
        for _, part in texts.groupby(lengths):
            out += [(model.names[s.argmax()], min(1.0, float(s.max())), {name: float(x) for name, x in zip(model.names, s) if x > 1e-6})
                    for s in shares(model, list(part))] if model.names else [None] * len(part)
        return pd.DataFrame([row if ok and row else ("und", 0.0, {}) for row, ok in zip(out, letters)], columns=["lang", "score", "mix"])

    whole = F.coalesce(text.cast("string"), F.lit(""))
    return found(F.lower(whole).cast("binary"), whole.rlike(r"\p{L}"))
