"""Staging: type, trim, normalise and hash raw feed rows, one row out per raw row.

Rules shared by every feed: text is stripped of edge spaces and an empty value becomes
NULL; a value that fails to parse becomes NULL; ``delivery_date`` is the first date in
the file name; lineage passes through; no row is dropped. ``_record_hash`` covers the
business columns (never ``updated_at`` or lineage), so equal hashes mean equal content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.typing import (
    clean_text,
    delivery_date_from_name,
    parse_bool,
    parse_date,
    parse_money,
    parse_utc_time,
    parse_whole_number,
    record_hash,
)

LINEAGE = ["_source_file_name", "_source_file_row_number", "_loaded_at"]


def _upper(c: str):
    return F.upper(clean_text(c))


def _finish(typed: DataFrame, columns: list[str], hashed: list[str]) -> DataFrame:
    with_hash = typed.withColumn("_record_hash", record_hash(*hashed))
    return with_hash.select(*columns, "delivery_date", "_record_hash", *LINEAGE)


def _lineage(raw: DataFrame) -> list:
    return [
        delivery_date_from_name("_source_file_name").alias("delivery_date"),
        F.col("_source_file_name"),
        F.col("_source_file_row_number").cast("bigint").alias("_source_file_row_number"),
        F.col("_loaded_at"),
    ]


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customer snapshot rows: e-mail lower-cased, state and country codes upper-cased."""
    typed = raw.select(
        clean_text("customer_id").alias("customer_id"),
        F.lower(clean_text("email")).alias("email"),
        clean_text("first_name").alias("first_name"),
        clean_text("last_name").alias("last_name"),
        _upper("state").alias("state_code"),
        _upper("country").alias("country_code"),
        parse_utc_time("created_at").alias("created_at"),
        parse_utc_time("updated_at").alias("updated_at"),
        clean_text("loyalty_tier").alias("loyalty_tier"),
        parse_bool("is_active").alias("is_active"),
        *_lineage(raw),
    )
    columns = [
        "customer_id", "email", "first_name", "last_name", "state_code", "country_code",
        "created_at", "updated_at", "loyalty_tier", "is_active",
    ]
    hashed = [
        "customer_id", "email", "first_name", "last_name", "state_code", "country_code",
        "loyalty_tier", "is_active", "created_at",
    ]
    return _finish(typed, columns, hashed)


def stg_products(raw: DataFrame) -> DataFrame:
    """Product snapshot rows: SKU upper-cased, price and cost as money."""
    typed = raw.select(
        clean_text("product_id").alias("product_id"),
        _upper("sku").alias("sku"),
        clean_text("product_name").alias("product_name"),
        clean_text("category").alias("category"),
        clean_text("brand").alias("brand"),
        parse_money("list_price").alias("list_price"),
        parse_money("unit_cost").alias("unit_cost"),
        parse_bool("is_active").alias("is_active"),
        parse_utc_time("updated_at").alias("updated_at"),
        *_lineage(raw),
    )
    columns = [
        "product_id", "sku", "product_name", "category", "brand", "list_price", "unit_cost",
        "is_active", "updated_at",
    ]
    hashed = [
        "product_id", "sku", "product_name", "category", "brand", "list_price", "unit_cost",
        "is_active",
    ]
    return _finish(typed, columns, hashed)


def stg_order_headers(raw: DataFrame) -> DataFrame:
    """Order header rows: codes upper-cased, five amounts as money, ``order_ts`` as ``ordered_at``."""
    typed = raw.select(
        clean_text("order_id").alias("order_id"),
        clean_text("customer_id").alias("customer_id"),
        parse_utc_time("order_ts").alias("ordered_at"),
        _upper("status").alias("order_status"),
        _upper("currency").alias("currency_code"),
        parse_money("subtotal").alias("subtotal_amount"),
        parse_money("discount").alias("discount_amount"),
        parse_money("tax").alias("tax_amount"),
        parse_money("shipping").alias("shipping_amount"),
        parse_money("total").alias("total_amount"),
        parse_utc_time("updated_at").alias("updated_at"),
        _upper("source_system").alias("source_system"),
        *_lineage(raw),
    )
    columns = [
        "order_id", "customer_id", "ordered_at", "order_status", "currency_code",
        "subtotal_amount", "discount_amount", "tax_amount", "shipping_amount", "total_amount",
        "updated_at", "source_system",
    ]
    hashed = [
        "order_id", "customer_id", "order_status", "currency_code", "source_system",
        "subtotal_amount", "discount_amount", "tax_amount", "shipping_amount", "total_amount",
        "ordered_at",
    ]
    return _finish(typed, columns, hashed)


def stg_order_lines(raw: DataFrame) -> DataFrame:
    """Order line rows: ``line_id`` as ``order_line_id``, quantity a whole number, three amounts as money."""
    typed = raw.select(
        clean_text("line_id").alias("order_line_id"),
        clean_text("order_id").alias("order_id"),
        clean_text("product_id").alias("product_id"),
        parse_whole_number("quantity").alias("quantity"),
        parse_money("unit_price").alias("unit_price"),
        parse_money("line_discount").alias("line_discount_amount"),
        parse_money("line_total").alias("line_total_amount"),
        parse_utc_time("updated_at").alias("updated_at"),
        *_lineage(raw),
    )
    columns = [
        "order_line_id", "order_id", "product_id", "quantity", "unit_price",
        "line_discount_amount", "line_total_amount", "updated_at",
    ]
    hashed = [
        "order_line_id", "order_id", "product_id", "quantity", "unit_price",
        "line_discount_amount", "line_total_amount",
    ]
    return _finish(typed, columns, hashed)


def stg_inventory(raw: DataFrame) -> DataFrame:
    """Inventory snapshot rows: real dates only, location upper-cased, whole-number quantities."""
    typed = raw.select(
        parse_date("snapshot_date").alias("snapshot_date"),
        _upper("location_id").alias("location_id"),
        clean_text("product_id").alias("product_id"),
        parse_whole_number("on_hand_qty").alias("on_hand_qty"),
        parse_whole_number("reserved_qty").alias("reserved_qty"),
        parse_whole_number("available_qty").alias("available_qty"),
        parse_utc_time("source_updated_at").alias("source_updated_at"),
        *_lineage(raw),
    )
    columns = [
        "snapshot_date", "location_id", "product_id", "on_hand_qty", "reserved_qty",
        "available_qty", "source_updated_at",
    ]
    hashed = [
        "snapshot_date", "location_id", "product_id", "on_hand_qty", "reserved_qty",
        "available_qty",
    ]
    return _finish(typed, columns, hashed)


def stg_fulfilments(raw: DataFrame) -> DataFrame:
    """Parcel rows: location upper-cased, whole-number quantity, times in UTC."""
    typed = raw.select(
        clean_text("fulfilment_id").alias("fulfilment_id"),
        clean_text("line_id").alias("order_line_id"),
        _upper("location_id").alias("location_id"),
        parse_whole_number("quantity").alias("quantity"),
        parse_utc_time("fulfilled_at").alias("fulfilled_at"),
        parse_utc_time("updated_at").alias("updated_at"),
        *_lineage(raw),
    )
    hashed = ["fulfilment_id", "order_line_id", "location_id", "quantity", "fulfilled_at"]
    return _finish(typed, [*hashed, "updated_at"], hashed)


STAGING = {
    "customers": stg_customers,
    "products": stg_products,
    "order_headers": stg_order_headers,
    "order_lines": stg_order_lines,
    "inventory": stg_inventory,
}
