"""Current state of the change feeds and deduplicated inventory snapshots.

Change feeds resend a key whenever it changes and may repeat rows exactly. The current
state keeps the latest version of each key: latest ``updated_at`` (NULL last), then the
latest load, the highest file row number and the greatest file name, so the choice never
depends on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.dedup import latest, latest_by_key

LATEST_VERSION_ORDER = [
    latest("_loaded_at"),
    latest("_source_file_row_number"),
    latest("_source_file_name"),
]


def _counts(with_versions: bool) -> list:
    aggs = [F.count(F.lit(1)).alias("_source_row_count")]
    if with_versions:
        aggs.append(F.countDistinct("_record_hash").cast("int").alias("_version_count"))
    return aggs


def orders_current(stg_headers: DataFrame) -> DataFrame:
    """One row per ``order_id``: its latest header version, with rows and distinct versions received."""
    return latest_by_key(
        stg_headers,
        ["order_id"],
        [latest("updated_at"), *LATEST_VERSION_ORDER],
        extra_aggs=_counts(True),
    )


def order_lines_current(stg_lines: DataFrame) -> DataFrame:
    """One row per ``order_line_id``: its latest version, so a moved line carries its latest order."""
    return latest_by_key(
        stg_lines,
        ["order_line_id"],
        [latest("updated_at"), *LATEST_VERSION_ORDER],
        extra_aggs=_counts(True),
    )


def latest_version(staged: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The given columns of the latest version per ``key`` of a change feed, without counts of what was received."""
    order = [latest("updated_at"), *LATEST_VERSION_ORDER]
    read = dict.fromkeys([*columns, *[term.column for term in order]])
    return latest_by_key(staged.select(*read), [key], order).select(*columns)


def fulfilments_current(stg_fulfilments: DataFrame) -> DataFrame:
    """One row per ``fulfilment_id``: its latest version, so a recalled parcel has quantity 0."""
    return latest_by_key(stg_fulfilments, ["fulfilment_id"], [latest("updated_at"), *LATEST_VERSION_ORDER])


def inventory_snapshot_id(date_col: str = "snapshot_date") -> F.Column:
    """``yyyy-MM-dd~LOCATION~PRODUCT``; NULL when any part is NULL."""
    return F.concat(
        F.date_format(date_col, "yyyy-MM-dd"), F.lit("~"), F.col("location_id"), F.lit("~"),
        F.col("product_id"),
    )


def inventory_current(stg_inventory: DataFrame) -> DataFrame:
    """One row per (snapshot_date, location_id, product_id): the latest delivered version."""
    best = latest_by_key(
        stg_inventory,
        ["snapshot_date", "location_id", "product_id"],
        [latest("source_updated_at"), *LATEST_VERSION_ORDER],
        extra_aggs=_counts(False),
    )
    return best.select(inventory_snapshot_id().alias("inventory_snapshot_id"), *best.columns)
