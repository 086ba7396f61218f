"""Table constraints as operators that return violating rows or counts.

Each check is one distributed pass: NULL counts for many columns share a single
aggregate; uniqueness is a grouped count; relationships are anti-joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for each column, from one aggregate over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")


def repeated_keys(keys: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Non-NULL values seen more than once in a column that should be unique.

    ``keys`` lists (rows, table name, column). The values of all of them are counted in one
    shuffle. Returns ``(table_name, column_name, value, occurrences)``, the value as text.
    """
    stacked = [
        rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value")).filter(F.col("value").isNotNull())
        for rows, table, column in keys
    ]
    return (
        reduce(DataFrame.unionByName, stacked).groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    )


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact, case-sensitive): ``(value, row_count)``."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def rows_without_parent(
    children: Sequence[tuple[DataFrame, str, str, Mapping[str, tuple[str, str]]]],
    parents: Sequence[tuple[DataFrame, str, str]],
) -> DataFrame:
    """Rows that refer to a value which the table they refer to doesn't hold.

    ``children`` lists (rows, table name, key, {column: (parent table, parent column)}) and
    ``parents`` (rows, table name, column). Each table is read once, whatever the number of
    its columns, and one anti join serves all of them. A NULL refers to nothing. Returns
    ``(table_name, column_name, parent, child_key, missing_value)``, ``parent`` as table.column.
    """
    referring = [
        rows.select(F.col(key).cast("string").alias("child_key"), F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(f"{parent}.{field}").alias("parent"),
                     F.col(column).cast("string").alias("missing_value"))
            for column, (parent, field) in columns.items()
        ])).alias("link")).select(F.lit(table).alias("table_name"), "link.*", "child_key")
        for rows, table, key, columns in children
    ]
    held = [
        rows.select(F.lit(f"{table}.{column}").alias("parent"), F.col(column).cast("string").alias("missing_value"))
        for rows, table, column in parents
    ]
    return reduce(DataFrame.unionByName, referring).filter(F.col("missing_value").isNotNull()).join(
        reduce(DataFrame.unionByName, held), ["parent", "missing_value"], "left_anti"
    ).select("table_name", "column_name", "parent", "child_key", "missing_value")


def current_version_counts(history: DataFrame, key: str) -> DataFrame:
    """Keys whose number of current versions is not exactly one: ``(record_key, current_versions)``."""
    return (
        history.groupBy(F.col(key).alias("record_key"))
        .agg(F.count_if(F.col("is_current")).alias("current_versions"))
        .filter(F.col("current_versions") != 1)
    )


def invalid_periods(history: DataFrame, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions whose window is empty or reversed (``valid_to <= valid_from``, both non-NULL)."""
    return history.filter(
        F.col(valid_to).isNotNull() & F.col(valid_from).isNotNull() & (F.col(valid_to) <= F.col(valid_from))
    )
