"""Type 2 history from stacked full snapshots, and deletes detected by absence.

A full-snapshot feed lists every live key in every delivery. History is a pure function
of all deliveries: one version per real change of content, with a validity window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.dedup import latest, latest_by_key, latest_nulls_first


def one_per_delivery(stg: DataFrame, key: str) -> DataFrame:
    """One row per (key, delivery_date), NULL keys dropped.

    The row kept has the latest ``updated_at`` with NULL first, then the latest load,
    the highest file row number and the greatest file name.
    """
    return latest_by_key(
        stg,
        [key, "delivery_date"],
        [
            latest_nulls_first("updated_at"),
            latest("_loaded_at"),
            latest("_source_file_row_number"),
            latest("_source_file_name"),
        ],
        required=[key],
    )


def scd2_from_snapshots(stg: DataFrame, key: str, version_id: str,
                        latest_delivery: DataFrame | None = None) -> DataFrame:
    """Type 2 history of ``key`` from a staged full-snapshot feed.

    Per key, in delivery order, a row starts a new version when it is the key's first
    or its ``_record_hash`` differs from the previous delivery's row (A, B, A gives three
    versions; a change of ``updated_at`` alone gives none). ``valid_from`` is the version's
    ``updated_at``; ``valid_to`` the next version's, NULL for the open version. A current
    version is flagged deleted when the key is missing from the feed's latest delivery.
    ``latest_delivery`` (a one-row DataFrame with column ``__latest_delivery``) overrides
    the feed's latest delivery date, for recomputing a subset of keys.

    The windows run per key over at most one row per delivery, so their size is bounded
    by the number of deliveries regardless of how many duplicates a key received.
    """
    snapshots = one_per_delivery(stg, key)
    by_key = Window.partitionBy(key).orderBy(F.col("delivery_date").asc_nulls_last())

    last_seen = F.max("delivery_date").over(Window.partitionBy(key))
    marked = snapshots.select(
        "*",
        F.lag("_record_hash").over(by_key).alias("__prev_hash"),
        F.row_number().over(by_key).alias("__pos"),
        last_seen.alias("last_seen_delivery_date"),
    )
    changes = marked.filter(
        (F.col("__pos") == 1) | ~F.col("_record_hash").eqNullSafe(F.col("__prev_hash"))
    ).drop("__prev_hash", "__pos")

    if latest_delivery is None:
        latest_delivery = snapshots.agg(F.max("delivery_date").alias("__latest_delivery"))
    versioned = changes.select(
        "*",
        F.row_number().over(by_key).cast("int").alias("version_number"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_key).alias("valid_to"),
    ).crossJoin(F.broadcast(latest_delivery))

    is_current = F.col("valid_to").isNull()
    deleted = is_current & F.coalesce(
        F.col("last_seen_delivery_date") < F.col("__latest_delivery"), F.lit(False)
    )
    return versioned.select(
        F.concat(F.col(key), F.lit("~"), F.col("version_number").cast("string")).alias(version_id),
        "*",
        is_current.alias("is_current"),
        deleted.alias("is_deleted_in_source"),
        F.col("delivery_date").alias("first_seen_delivery_date"),
    ).drop("__latest_delivery", "delivery_date")


def snapshot_deletes(stg: DataFrame, key: str) -> DataFrame:
    """Keys whose latest delivery is earlier than the feed's latest delivery.

    NULL keys and rows without a delivery date are ignored. Nothing is removed; a key
    that disappeared and came back is not listed. Columns: ``record_key``,
    ``last_seen_delivery_date``, ``latest_delivery_date``.
    """
    dated = stg.filter(F.col(key).isNotNull() & F.col("delivery_date").isNotNull())
    per_key = dated.groupBy(F.col(key).alias("record_key")).agg(
        F.max("delivery_date").alias("last_seen_delivery_date")
    )
    newest = dated.agg(F.max("delivery_date").alias("latest_delivery_date"))
    return per_key.crossJoin(F.broadcast(newest)).filter(
        F.col("last_seen_delivery_date") < F.col("latest_delivery_date")
    )
