"""Customer and product type 2 histories, and keys deleted from the snapshot feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.history import scd2_from_snapshots, snapshot_deletes

CUSTOMER_HISTORY_COLUMNS = [
    "customer_version_id", "customer_id", "email", "first_name", "last_name", "state_code",
    "country_code", "created_at", "updated_at", "loyalty_tier", "is_active", "version_number",
    "valid_from", "valid_to", "is_current", "is_deleted_in_source", "last_seen_delivery_date",
    "first_seen_delivery_date", "_record_hash", "_source_file_name", "_source_file_row_number",
    "_loaded_at",
]
PRODUCT_HISTORY_COLUMNS = [
    "product_version_id", "product_id", "sku", "product_name", "category", "brand",
    "list_price", "unit_cost", "is_active", "updated_at", "version_number", "valid_from",
    "valid_to", "is_current", "is_deleted_in_source", "last_seen_delivery_date",
    "first_seen_delivery_date", "_record_hash", "_source_file_name", "_source_file_row_number",
    "_loaded_at",
]


def customers_history(stg_customers: DataFrame) -> DataFrame:
    """One row per real change of a customer, keyed ``customer_id~version_number``."""
    return scd2_from_snapshots(stg_customers, "customer_id", "customer_version_id").select(
        *CUSTOMER_HISTORY_COLUMNS
    )


def products_history(stg_products: DataFrame) -> DataFrame:
    """One row per real change of a product, keyed ``product_id~version_number``."""
    return scd2_from_snapshots(stg_products, "product_id", "product_version_id").select(
        *PRODUCT_HISTORY_COLUMNS
    )


def deleted_snapshot_keys(stg_customers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Customer and product keys missing from their feed's latest delivery."""
    parts = [
        snapshot_deletes(stg_customers, "customer_id").withColumn("entity", F.lit("customer")),
        snapshot_deletes(stg_products, "product_id").withColumn("entity", F.lit("product")),
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("entity", "record_key", "last_seen_delivery_date", "latest_delivery_date")
