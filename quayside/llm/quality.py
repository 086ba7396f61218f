"""Quality scores from Bradley-Terry pairwise ranking.

Each training pair sets a document labelled good against one labelled poor. The chance that
the good one wins is the logistic function of the difference of their scores, and a score is
a weighted sum of a few measures of the text, so learning is logistic regression on feature
differences. Pairs say nothing about where good ends: the cut is the quantile of the training
scores at the share of poor documents. All labelled documents count. They are dealt into blocks by
their hash, and each meets opponents of its own block.

Defined results: NULL and empty texts get the score of measures that are all 0; a text counts
whole; repeated rows get equal scores; a column that is already named as the result is
replaced. Without training rows of both classes every score is 0.5, so nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.llm.examples import chosen_labels
from quayside.llm.storage import numbered, stored

SYMBOLS = "#*$%&|<>!"
MEASURES = 7
BLOCK_ROWS = 10_000


def measures(text: str) -> list[float]:
    """Shares, from 0 to 1, that tell prose from lists, shouting, symbol noise and repetition."""
    words = text.split()
    if not words:
        return [0.0] * MEASURES
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        sum(map(text.count, SYMBOLS)) / len(text),
        min(1.0, sum(map(text.count, SYMBOLS)) / n),
        sum(map(str.isupper, words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(words)) / n,
        1 - len(set(lines)) / len(lines),
        1 - sum(word.strip(".,;:?'\"()").isalpha() for word in words) / n,
    ]


@dataclass
class Ranking:
    """Weights of the standardised measures, and the score that stands for even odds."""

    mean: np.ndarray
    spread: np.ndarray
    weight: np.ndarray
    cut: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.spread) @ self.weight


def pairs(rows: DataFrame, blocks: int, opponents: int = 5) -> DataFrame:
    """Column ``ahead``: measures of a good row less those of a poor one, and column ``won``.

    Each good row meets ``opponents`` poor ones of its block, and the reverse. Every other pair is
    turned round, so that there are wins and losses.
    """

    def met(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        x, good = np.array(block["x"].tolist()), block["label"].to_numpy()
        better, worse = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
        if not len(better) or not len(worse):
            return pd.DataFrame({"ahead": [], "won": []}, dtype=object)
        rng = np.random.default_rng(0)
        winner = np.concatenate((np.repeat(better, opponents), rng.choice(better, len(worse) * opponents)))
        loser = np.concatenate((rng.choice(worse, len(better) * opponents), np.repeat(worse, opponents)))
        won = np.arange(len(winner)) % 2
        return pd.DataFrame({"ahead": list((x[winner] - x[loser]) * (2 * won - 1)[:, None]), "won": won.astype(float)})

    block = F.pmod("place", F.lit(blocks)).alias("block")
    return rows.groupBy(block).applyInPandas(met, "ahead array<double>, won double")


def train(rows: DataFrame, ridge: float = 1e-2) -> Ranking:
    """Fit on the stored columns x (measures), label, and place (a hash that deals rows into blocks)."""
    each = [F.col("x")[i] for i in range(MEASURES)]
    seen = rows.agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 0).alias("poor"), F.count_if(F.col("label") == 1).alias("good"),
        F.array(*map(F.avg, each)).alias("mean"), F.array(*map(F.stddev_pop, each)).alias("spread"),
    ).first()
    model = Ranking(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(MEASURES), 0.0)
    if not seen.good or not seen.poor:
        return model
    model.mean, model.spread = np.array(seen.mean), np.array(seen.spread) + 1e-6

    met = pairs(rows, -(-seen.n // BLOCK_ROWS))
    ahead = F.array(*[F.col("ahead")[i] / float(model.spread[i]) for i in range(MEASURES)])
    logistic = LogisticRegression(featuresCol="ahead", labelCol="won", regParam=ridge, fitIntercept=False, standardization=False)
    model.weight = logistic.fit(met.select(array_to_vector(ahead).alias("ahead"), "won")).coefficients.toArray()

    share = [(each[i] - float(model.mean[i])) / float(model.spread[i]) * float(model.weight[i]) for i in range(MEASURES)]
    ranked = numbered(rows.select(sum(share).alias("strength"), "place"), ["strength", "place"], "rank")
    model.cut = ranked.where(F.col("rank").isin(seen.poor - 1, seen.poor)).agg(F.avg("strength")).first()[0]
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int | None = None) -> Ranking:
    """Learn from all labelled documents, or from ``max_rows`` of them."""

    @pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measures)

    # Only measures are joined with labels, so no text is moved.
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", F.xxhash64("doc_id", text).alias("place"), measured(text).alias("x"))
    rows = known.join(chosen_labels(labels, label, max_rows), "doc_id").select("place", "x", "label")
    return train(stored(rows, "measured"))


def score(docs: DataFrame, model: Ranking, to: str = "score") -> DataFrame:
    """Add ``to``: the chance, from 0 to 1, that a whole text beats one that lies at the cut."""

    @pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([measures(text) for text in batch], dtype=float).reshape(-1, MEASURES)
            yield pd.Series(1 / (1 + np.exp(np.clip(model.cut - model.strength(x), -30, 30))))

    return docs.withColumn(to, scored(F.coalesce(docs["text"], F.lit(""))))
