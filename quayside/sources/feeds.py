"""The five delivery feeds: their declared columns and raw table locations.

Raw tables keep every source field as text, exactly as received, followed by three
lineage columns. The schema is declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Source fields of each feed, in file order, as declared for the raw tables.
FEED_COLUMNS: dict[str, list[str]] = {
    "customers": [
        "customer_id", "email", "first_name", "last_name", "state", "country",
        "created_at", "updated_at", "loyalty_tier", "is_active",
    ],
    "products": [
        "product_id", "sku", "product_name", "category", "brand", "list_price",
        "unit_cost", "is_active", "updated_at",
    ],
    "order_headers": [
        "order_id", "customer_id", "order_ts", "status", "currency", "subtotal",
        "discount", "tax", "shipping", "total", "updated_at", "source_system",
    ],
    "order_lines": [
        "line_id", "order_id", "product_id", "quantity", "unit_price", "line_discount",
        "line_total", "updated_at",
    ],
    "inventory": [
        "snapshot_date", "location_id", "product_id", "on_hand_qty", "reserved_qty",
        "available_qty", "source_updated_at",
    ],
}

FEEDS = list(FEED_COLUMNS)

# Parcels sent for order lines: read by the shipping reports, not part of the warehouse tables.
FULFILMENT_COLUMNS = ["fulfilment_id", "line_id", "location_id", "quantity", "fulfilled_at", "updated_at"]

LINEAGE_FIELDS = [
    T.StructField("_source_file_name", T.StringType(), True),
    T.StructField("_source_file_row_number", T.LongType(), True),
    T.StructField("_loaded_at", T.TimestampType(), True),
]


def raw_table_name(feed: str) -> str:
    """Name of a feed's raw table, e.g. ``raw_order_lines``."""
    return f"raw_{feed}"


def raw_schema(feed: str) -> T.StructType:
    """Declared schema of a feed's raw table: all source fields as text, then lineage."""
    columns = FULFILMENT_COLUMNS if feed == "fulfilments" else FEED_COLUMNS[feed]
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    return T.StructType(fields + LINEAGE_FIELDS)


def raw_path(root: str, feed: str) -> str:
    """Location of a feed's raw table under a warehouse root folder."""
    return f"{root.rstrip('/')}/{raw_table_name(feed)}.parquet"


def read_raw(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read a feed's raw table with its declared schema, including appended load folders."""
    return (spark.read.schema(raw_schema(feed)).option("recursiveFileLookup", "true")
            .parquet(raw_path(root, feed)))
