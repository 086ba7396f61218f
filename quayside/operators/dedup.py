"""Keep one row per key: the latest version by an explicit ordering.

Implemented as a grouped aggregate (the greatest row, ordering columns first) rather than a
ranking window. The aggregate is combined map-side before the shuffle, so a key that holds a
large share of all rows (a hot order, a product resent in every file) costs one partial row per
map task instead of one task sorting all of that key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OrderKey:
    """One ordering term. ``descending`` picks the greatest value as latest.

    ``nulls_win`` decides whether a NULL beats every non-NULL value.
    """

    column: str
    nulls_win: bool = False


def latest(column: str) -> OrderKey:
    """Greatest value wins; NULL loses to any value (descending, NULLs last)."""
    return OrderKey(column, nulls_win=False)


def latest_nulls_first(column: str) -> OrderKey:
    """NULL wins over any value; otherwise the greatest value wins (descending, NULLs first)."""
    return OrderKey(column, nulls_win=True)


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderKey],
    extra_aggs: Sequence[Column] = (),
    required: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` value: the row greatest under ``order``.

    Rows with a NULL in any ``required`` column (by default every key) are dropped;
    NULL in another key column forms a group of its own. The ordering should end in columns that
    identify a row (such as file name and row number); rows that are still equal are ordered by
    their other columns, so the choice never depends on input order. ``extra_aggs`` are
    aggregates over all rows of the key (row counts, distinct version counts) added as columns.

    A row is carried whole, and each of its values once. Select the columns that are needed before
    the call: those dropped after it are shuffled all the same.
    """
    not_null = F.lit(True)
    for k in keys if required is None else required:
        not_null = not_null & F.col(k).isNotNull()
    fields: list[Column] = []
    for key in order:
        if key.nulls_win:
            fields.append(F.col(key.column).isNull().alias(f"__no_{key.column}"))
        fields.append(F.col(key.column))
    ranked = {*keys, *[key.column for key in order]}
    fields += [F.col(c) for c in df.columns if c not in ranked]
    grouped = df.filter(not_null).groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__latest"), *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in {*keys, "__latest"}]
    return grouped.select(*[F.col(c) if c in keys else F.col(f"__latest.{c}") for c in df.columns], *extra_names)
