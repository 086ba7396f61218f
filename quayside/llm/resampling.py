"""Importance resampling: draw the documents that look most like a target text collection.

Words are hashed to buckets. A bucket's gain is the logarithm of how much more often the target uses
it than the documents do, and a document weighs the mean gain of its words. Gumbel noise, fixed by the
document's id, turns the highest weights plus noise into a weighted draw without replacement.

The draw's last score is found without sorting all of them: each range of rows names the median of
its scores that are still in question, and the median of these, weighted by how many scores each
stands for, has at least a quarter of them on either side. One side is dropped each time.

Defined results: NULL and empty texts have no words, weigh like a document whose mean gain is 0 and are
never drawn; a text counts whole; equal scores go to the smaller id, a NULL id last; of rows that
repeat an id and a text any may be drawn; without target texts all gains follow from the documents alone;
other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.llm.decontamination import words
from quayside.llm.storage import numbered, stored

BUCKETS = 10_000
LAST_ID = (1 << 63) - 1
# Scores that the submitting process sorts by itself, 16 bytes each.
FEW = 100_000


def features(text: str, longest: int = 1) -> Counter:
    """Runs of 1 to ``longest`` lower-cased words, joined by a space, with their counts."""
    found = words(text)
    runs = Counter(found)
    for n in range(2, longest + 1):
        runs.update(b" ".join(found[i : i + n]) for i in range(len(found) - n + 1))
    return runs


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one row for each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            runs = Counter()
            for text in batch["text"]:
                runs.update(features(text, longest))
            places = np.fromiter((zlib.crc32(run) % BUCKETS for run in runs), dtype=np.int64, count=len(runs))
            np.add.at(held, places, np.fromiter(runs.values(), dtype=np.int64, count=len(runs)))
        used = np.flatnonzero(held)
        yield pd.DataFrame({"bucket": used, "n": held[used]})

    rows = texts.select("text").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    for row in rows.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to document share of each bucket, with one more count in each."""
    ratio = (target + 1) * (documents.sum() + BUCKETS) / ((documents + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel value that the id and the seed fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(share)))


def weighted(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """Columns doc_id, n_words, n_features and weight of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    @pandas_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            runs = features(text, longest)
            n = sum(runs.values())
            total = sum(int(shared.value[zlib.crc32(run) % BUCKETS]) * times for run, times in runs.items())
            rows.append((n if longest == 1 else len(words(text)), n, total // n if n else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh(F.coalesce("text", F.lit(""))).alias("w")).select("doc_id", "w.*")


def _sorted(keys: pd.DataFrame) -> pd.DataFrame:
    return keys.sort_values(["score", "id"], ascending=[False, True], ignore_index=True)


def _medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = [batch for batch in batches if len(batch)]
    if held:
        keys = _sorted(pd.concat(held))
        yield keys.iloc[[len(keys) // 2]].assign(n=len(keys))


def last_drawn(keys: DataFrame, size: int) -> tuple[int, int]:
    """The ``size``-th (score, id) of ``keys`` by falling score, then rising id; ``size`` is from 1 to their number."""
    left, remaining = size, keys.count()
    while remaining > FEW:
        medians = _sorted(keys.mapInPandas(_medians, "score long, id long, n long").toPandas())
        middle = medians.iloc[int((medians["n"].cumsum() * 2 >= medians["n"].sum()).argmax())]
        score, last = int(middle["score"]), int(middle["id"])
        ahead = (F.col("score") > score) | ((F.col("score") == score) & (F.col("id") < last))
        same = (F.col("score") == score) & (F.col("id") == last)
        n_ahead, n_same = keys.agg(F.count_if(ahead), F.count_if(same)).first()
        if n_ahead < left <= n_ahead + n_same:
            return score, last
        if left <= n_ahead:
            keys, remaining = keys.where(ahead), n_ahead
        else:
            keys, remaining, left = keys.where(~ahead & ~same), remaining - n_ahead - n_same, left - n_ahead - n_same
    found = _sorted(keys.toPandas()).iloc[left - 1]
    return int(found["score"]), int(found["id"])


def draw(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, longest: int = 1
) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank (from 1 in the order drawn, else NULL).

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    """
    gain = gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = weighted(docs, gain, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = stored(scored, "scored")
    rows = scored.select("doc_id", "n_features", "weight", "score")
    eligible = F.col("n_words") >= least_words
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    keys = scored.where(eligible).select("score", key.alias("id"))
    size = keys.count() * percent // 100
    if not size:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    score, last = last_drawn(keys, size)
    within = eligible & ((F.col("score") > score) | ((F.col("score") == score) & (key <= last)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    drawn = numbered(scored.where(within).select(rows.columns), order, "place")
    # Rows that repeat the last id can be one too many.
    rank = F.when(F.col("place") < size, F.col("place") + 1)
    undrawn = scored.where(~within).select(*rows.columns, F.lit(None).cast("long").alias("rank"))
    return drawn.select(*rows.columns, rank.alias("rank")).union(undrawn)
