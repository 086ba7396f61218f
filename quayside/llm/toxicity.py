"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its lower-cased words and of the first letters of its longer words,
hashed to a fixed range. The model adds a weight for each term and, for each pair of terms,
the product of their latent vectors, so that a pair such as an insult beside the mention of a
group can weigh more than both terms alone. All terms that occur in a few training rows are
learned together under penalties, so a term may count by its pairs even if it is as common in
both classes; those that the penalties bring to nothing are left out of a second, freer fit.

Defined results: NULL and empty texts have no terms and get the score of the bias alone; a
text counts whole; repeated rows get equal scores; a column that is already named as the
result is replaced. Without training rows of both classes every score is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.llm.examples import labelled_texts, list_values

TERM_RANGE = 1 << 20
PREFIX_LETTERS = 5

_words = re.compile(r"[^\W\d_]+").findall


def terms(text: str) -> list[int]:
    """Hashed distinct words and word beginnings of a text."""
    words = set(_words(text.lower()))
    words |= {word[:PREFIX_LETTERS] + "-" for word in words if len(word) > PREFIX_LETTERS}
    return [zlib.crc32(word.encode()) % TERM_RANGE for word in words]


@dataclass
class FactorizationMachine:
    """Weights of the terms that count; ``slot`` maps a hashed term to its row, 0 for the others."""

    slot: np.ndarray
    bias: float
    weight: np.ndarray
    latent: np.ndarray

    def score(self, text: str) -> float:
        rows = self.slot[terms(text)] if text else np.zeros(0, dtype=np.int32)
        rows = np.unique(rows[rows > 0])
        latent = self.latent[rows]
        pairs = (latent.sum(axis=0) ** 2 - (latent**2).sum(axis=0)).sum() / 2
        return float(_sigmoid(self.bias + self.weight[rows].sum() + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def descend(
    rows: list[np.ndarray], label: np.ndarray, n_terms: int, factors: int, lasso: float, ridge: float, steps: int
) -> np.ndarray:
    """Weight (first column) and latent vector of each term, by logistic loss with Adam over shuffled batches.

    Term 0 is the bias and stands in every row. The penalties, ``lasso`` on weights and ``ridge`` on
    latent vectors, are in standard errors of a term's slope, so that rare and common terms are held
    to the same evidence.
    """
    rng = np.random.default_rng(0)
    values = rng.normal(0, 0.01, (n_terms, factors + 1)).astype(np.float32)
    values[:, 0] = values[0] = 0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    positive = label.sum()
    share = np.bincount(np.concatenate(rows), minlength=n_terms) / len(rows)
    error_size = (0.25 * np.sqrt(share * (1 / positive + 1 / (len(label) - positive)))).astype(np.float32)
    error_size[0] = 0
    # Both classes weigh the same in sum, so that a score of 0.5 doesn't depend on their sizes.
    balance = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    batches = max(1, len(rows) // 500)
    for step in range(steps):
        if step % batches == 0:
            dealt = np.array_split(rng.permutation(len(rows)), batches)
        batch = dealt[step % batches]
        size = np.array([len(rows[i]) for i in batch])
        term = np.concatenate([rows[i] for i in batch])
        start = np.cumsum(size) - size
        held = values[term]
        summed = np.add.reduceat(held, start, axis=0)
        squares = np.add.reduceat(held[:, 1:] ** 2, start, axis=0)
        raw = summed[:, 0] + (summed[:, 1:] ** 2 - squares).sum(axis=1) / 2
        error = (_sigmoid(raw) - label[batch]) * balance[batch] / len(batch)
        by_row = error[:, None] * np.column_stack([np.ones(len(batch)), summed[:, 1:]])
        slope = np.stack([np.bincount(term, np.repeat(column, size), n_terms) for column in by_row.T], axis=1)
        slope[:, 1:] += (ridge * error_size[:, None] - slope[:, :1]) * values[:, 1:]
        slope[0, 1:] = 0
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        pace = 0.05 * (1 - step / steps) / (np.sqrt(square / (1 - 0.999 ** (step + 1))) + 1e-4)
        values -= pace * mean / (1 - 0.9 ** (step + 1))
        weight = values[:, 0]
        values[:, 0] = np.sign(weight) * np.maximum(np.abs(weight) - lasso * error_size * pace[:, 0], 0)
    return values


def train(found: list[np.ndarray], label: np.ndarray, factors: int = 4, least_rows: int = 5) -> FactorizationMachine:
    """Fit all terms of at least ``least_rows`` rows under strong penalties, then what is left of them under weak ones."""
    slot = np.zeros(TERM_RANGE, dtype=np.int32)
    if len(set(label.tolist())) < 2:
        return FactorizationMachine(slot, -np.inf, np.zeros(1), np.zeros((1, factors)))
    found = [np.unique(row) for row in found]
    kept = np.flatnonzero(np.bincount(np.concatenate(found), minlength=TERM_RANGE) >= least_rows)

    def fitted(lasso: float, ridge: float, steps: int) -> np.ndarray:
        slot[:] = 0
        slot[kept] = np.arange(1, len(kept) + 1)
        rows = [np.concatenate(([0], terms[terms > 0])) for terms in (slot[row] for row in found)]
        return descend(rows, label, len(kept) + 1, factors, lasso, ridge, steps)

    values = fitted(lasso=1.5, ridge=60, steps=700)[1:]
    kept = kept[(values[:, 0] != 0) | (np.abs(values[:, 1:]).max(axis=1) > 0.05)]
    values = fitted(lasso=0.1, ridge=1, steps=900)
    bias = float(values[0, 0])
    values[0] = 0
    return FactorizationMachine(slot, bias, values[:, 0], values[:, 1:])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 12_000) -> FactorizationMachine:
    """Learn from at most ``max_rows`` labelled documents, whose term hashes the trainer holds in memory."""

    @pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(terms)

    rows = labelled_texts(docs, labels, label, max_rows).select(hashed("text").alias("terms"), "label").toArrow()
    return train(list_values(rows["terms"]), rows["label"].to_numpy())


def score(docs: DataFrame, model: FactorizationMachine, to: str = "score") -> DataFrame:
    """Add ``to``: how likely each whole text is toxic, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = shared.value
        for batch in batches:
            yield pd.Series([machine.score(text) for text in batch], dtype=float)

    return docs.withColumn(to, scored(F.coalesce(docs["text"], F.lit(""))))
