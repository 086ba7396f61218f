"""Keyed upserts and incremental selection for stored tables.

Plain Parquet tables cannot be merged in place, so an upsert is a pure DataFrame
function whose result is written as the table's next state. One full outer join on the
key co-partitions target and delta in a single shuffle of each side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED_AT = "_inserted_at"
UPDATED_AT = "_updated_at"
EPOCH_FLOOR = dt.datetime(1900, 1, 1)


def stamp(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Add ``_inserted_at`` and ``_updated_at`` set to the load instant ``at``."""
    instant = F.lit(at).cast("timestamp")
    return df.withColumn(INSERTED_AT, instant).withColumn(UPDATED_AT, instant)


def _key_match(keys: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"{left}.{k}") == F.col(f"{right}.{k}"))
    return cond


def one_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Of rows that repeat a key, the one that is greatest in ``order``, then in all other columns (NULL least)."""
    others = [c for c in rows.columns if c not in keys]
    if not others:
        return rows.dropDuplicates(list(keys))
    ranks = [F.col(c).alias(f"rank{i}") for i, c in enumerate(order)]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*ranks, F.struct(*others).alias("row"))).alias("best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"best.row.{c}") for c in rows.columns])


def merge_upsert(
    target: DataFrame | None,
    delta: DataFrame,
    keys: Sequence[str],
    at: dt.datetime,
    keep: Sequence[str] = (INSERTED_AT,),
    order: Sequence[str] = (),
) -> DataFrame:
    """Update matched keys, insert new ones, delete nothing.

    Delta rows take the business columns from the delta; of rows that repeat a key the
    greatest in ``order`` is merged (see ``one_per_key``). A matched key keeps the target's ``keep`` columns (``_inserted_at``); ``_updated_at`` is restamped to ``at``.
    New delta columns are added to the table; target rows the delta does not touch get
    NULL in them. Adds ``__merge_action`` ('insert', 'update' or NULL for untouched rows)
    so callers can count what a merge wrote; drop it before storing.
    """
    instant = F.lit(at).cast("timestamp")
    delta = one_per_key(delta, keys, order)
    delta_cols = [c for c in delta.columns if c not in (INSERTED_AT, UPDATED_AT)]
    if target is None:
        out = delta.select(*delta_cols).withColumn(INSERTED_AT, instant).withColumn(UPDATED_AT, instant)
        return out.withColumn("__merge_action", F.lit("insert"))

    for stamp_col in (INSERTED_AT, UPDATED_AT):
        if stamp_col not in target.columns:
            target = target.withColumn(stamp_col, F.lit(None).cast("timestamp"))
    target_cols = [c for c in target.columns if c not in (INSERTED_AT, UPDATED_AT)]
    business = target_cols + [c for c in delta_cols if c not in target_cols]
    t = target.withColumn("__in_target", F.lit(True)).alias("t")
    d = delta.withColumn("__in_delta", F.lit(True)).alias("d")
    joined = t.join(d, _key_match(keys, "t", "d"), "full_outer")
    in_delta = F.col("d.__in_delta").isNotNull()
    in_target = F.col("t.__in_target").isNotNull()

    def pick(c: str) -> Column:
        from_delta = F.col(f"d.{c}") if c in delta_cols else F.lit(None)
        from_target = F.col(f"t.{c}") if c in target_cols else F.lit(None)
        kept = in_target if c in keep and c in target_cols else F.lit(False)
        return F.when(in_delta & ~kept, from_delta).otherwise(from_target)

    selected = [pick(c) for c in business]
    kept_inserted = F.when(in_delta & in_target, F.col(f"t.{INSERTED_AT}")).when(
        in_delta, instant
    ).otherwise(F.col(f"t.{INSERTED_AT}"))
    if INSERTED_AT not in keep:
        kept_inserted = F.when(in_delta, instant).otherwise(F.col(f"t.{INSERTED_AT}"))
    updated = F.when(in_delta, instant).otherwise(F.col(f"t.{UPDATED_AT}"))
    action = F.when(in_delta & in_target, F.lit("update")).when(in_delta, F.lit("insert"))
    # Keep each column's declared type (the delta's, or the target's for columns it lacks).
    types = {**{f.name: f.dataType for f in target.schema.fields},
             **{f.name: f.dataType for f in delta.schema.fields}}
    return joined.select(
        *[col.cast(types[c]).alias(c) for c, col in zip(business, selected)],
        kept_inserted.alias(INSERTED_AT),
        updated.alias(UPDATED_AT),
        action.alias("__merge_action"),
    )


def changed_rows(
    source: DataFrame, target: DataFrame | None, keys: Sequence[str], hash_col: str = "_row_hash"
) -> DataFrame:
    """Source rows whose key is new to the target or whose row hash differs."""
    if target is None:
        return source
    return source.join(target.select(*keys, hash_col), [*keys, hash_col], "left_anti").select(*source.columns)


def high_water_mark(target: DataFrame | None, column: str = "_source_loaded_at") -> DataFrame:
    """One-row DataFrame ``__high_water``: the target's maximum of ``column`` (1900-01-01 if empty)."""
    floor = F.lit(EPOCH_FLOOR).cast("timestamp")
    if target is None:
        return target_floor(floor)
    return target.agg(F.coalesce(F.max(column), floor).alias("__high_water"))


def target_floor(floor: Column) -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.range(1).select(floor.alias("__high_water"))


def high_water_delta(
    source: DataFrame, target: DataFrame | None, column: str = "_source_loaded_at"
) -> DataFrame:
    """Source rows with ``column`` strictly above the target's maximum.

    The maximum is a one-row aggregate joined as a broadcast constant, so the filter
    runs where the source rows are.
    """
    mark = high_water_mark(target, column)
    return (
        source.crossJoin(F.broadcast(mark))
        .filter(F.col(column) > F.col("__high_water"))
        .drop("__high_water")
    )
