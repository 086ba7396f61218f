"""Intermediate tables of multi-pass operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the stored table.

    Later steps read files that every executor can reach, so a lost executor costs a
    re-read and never a repeated scan of the source.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front as long as ``df`` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, order: list, name: str) -> DataFrame:
    """Store ``df`` sorted by ``order``, with each row's place in the whole order (from 0) as ``name``.

    Rows are dealt out by ranges of the order. Only the number of rows in each range is gathered.
    """
    in_range = F.monotonically_increasing_id()  # range number above bit 33, place in the range below
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, in_range), "ordered")
    ranges = rows.groupBy(F.shiftright(name, 33).alias("range")).count().orderBy("range").collect()
    before, starts = 0, []
    for part in ranges:
        starts.append((part["range"], before))
        before += part["count"]
    offsets = df.sparkSession.createDataFrame(starts, "range long, start long")
    place = F.col("start") + F.col(name).bitwiseAND((1 << 33) - 1)
    placed = rows.join(F.broadcast(offsets), F.shiftright(name, 33) == F.col("range"))
    return placed.select(*df.columns, place.alias(name))
