"""Labelled training examples for the document classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chosen_labels(labels: DataFrame, label: str, max_rows: int | None = None) -> DataFrame:
    """Columns ``doc_id`` and ``label`` of all labelled documents, or of ``max_rows`` whose hashed id is lowest.

    So the choice is the same in every run and unrelated to order or content. Labels that are NULL
    are left out; a document labelled twice counts once, by its larger label.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
    )
    return known if max_rows is None else known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``max_rows`` labelled documents that aren't missing."""
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen_labels(labels, label, max_rows)), "doc_id").select("text", "label")


def list_values(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of an Arrow column as views of its value buffers, without a Python object for each value."""
    return [
        rows
        for chunk in lists.chunks
        for rows in np.split(chunk.flatten().to_numpy(), chunk.value_lengths().to_numpy().cumsum()[:-1])
        if len(chunk)
    ]
