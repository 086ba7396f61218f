"""Sales line, order and inventory snapshot facts.

Each fact row points at the dimension version in effect when the business event
happened (order time, or stock time), or at ``UNKNOWN~0`` when none is. Revenue is the
line total as delivered; cost comes from the matched product version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.asof import as_of_join
from quayside.operators.merge import stamp
from quayside.plans.dimensions import UNKNOWN_KEY

ORDER_LINE_COLUMNS = [
    "order_line_id", "order_id", "order_date", "ordered_at", "customer_key", "product_key",
    "customer_id", "product_id", "order_status", "is_cancelled", "currency_code", "quantity",
    "unit_price", "gross_amount", "discount_amount", "net_amount", "cost_amount",
    "margin_amount", "_source_loaded_at",
]
ORDER_COLUMNS = [
    "order_id", "order_date", "ordered_at", "customer_key", "customer_id", "order_status",
    "is_cancelled", "currency_code", "source_system", "subtotal_amount", "discount_amount",
    "tax_amount", "shipping_amount", "total_amount", "line_count", "units",
    "lines_gross_amount", "lines_discount_amount", "lines_net_amount", "is_reconciled",
    "_source_loaded_at",
]
INVENTORY_COLUMNS = [
    "inventory_snapshot_id", "snapshot_date", "location_id", "product_key", "product_id",
    "on_hand_qty", "reserved_qty", "available_qty", "on_hand_value_at_cost",
    "source_updated_at", "_source_loaded_at",
]
# What the facts read of current lines and headers.
LINE_INPUTS = [
    "order_line_id", "order_id", "product_id", "quantity", "unit_price", "line_discount_amount",
    "line_total_amount", "_loaded_at",
]
HEADER_INPUTS = [
    "order_id", "customer_id", "ordered_at", "order_status", "currency_code", "source_system",
    "subtotal_amount", "discount_amount", "tax_amount", "shipping_amount", "total_amount", "_loaded_at",
]


def _known_versions(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col(dim.columns[0]) != UNKNOWN_KEY)


def _version_in_effect(rows: DataFrame, dim: DataFrame | None, key: str, at: F.Column, take: list[str],
                       hot: DataFrame | None) -> DataFrame:
    """Join the version in effect at ``at``, or fill its columns with NULL when ``dim`` is None."""
    if dim is None:
        return rows.withColumns({f"__d_{c}": F.lit(None).cast("string") for c in take})
    return as_of_join(rows, _known_versions(dim), key, at, key, take, hot=hot)


def _is_cancelled(status: F.Column) -> F.Column:
    return F.coalesce(status == "CANCELLED", F.lit(False))


def fct_order_lines(
    lines_current: DataFrame,
    orders_current: DataFrame,
    dim_customer: DataFrame | None,
    dim_product: DataFrame | None,
    at: dt.datetime,
    hot_customers: DataFrame | None = None,
    hot_products: DataFrame | None = None,
) -> DataFrame:
    """One row per current order line, with its header and the versions at order time.

    ``hot_customers`` / ``hot_products`` (from ``operators.asof.hot_keys``) name keys whose
    lines are split across tasks in the as-of joins. A dimension that is None is not joined, and
    the columns that need it are absent.
    """
    headers = orders_current.select(
        F.col("order_id").alias("__h_order_id"),
        F.col("customer_id"),
        F.col("ordered_at"),
        F.col("order_status"),
        F.col("currency_code"),
        F.col("_loaded_at").alias("__h_loaded_at"),
    )
    lines = lines_current.select(
        "order_line_id", "order_id", "product_id", "quantity", "unit_price",
        "line_discount_amount", "line_total_amount", F.col("_loaded_at").alias("__l_loaded_at"),
    )
    with_header = lines.join(headers, lines["order_id"] == headers["__h_order_id"], "left").drop(
        "__h_order_id"
    )
    order_time = F.col("ordered_at")
    with_customer = _version_in_effect(
        with_header, dim_customer, "customer_id", order_time, ["customer_key"], hot_customers
    )
    with_product = _version_in_effect(
        with_customer, dim_product, "product_id", order_time, ["product_key", "unit_cost"], hot_products
    )
    cost = F.col("quantity") * F.col("__d_unit_cost")
    net = F.col("line_total_amount")
    out = with_product.select(
        "order_line_id",
        "order_id",
        F.to_date("ordered_at").alias("order_date"),
        "ordered_at",
        F.coalesce(F.col("__d_customer_key"), F.lit(UNKNOWN_KEY)).alias("customer_key"),
        F.coalesce(F.col("__d_product_key"), F.lit(UNKNOWN_KEY)).alias("product_key"),
        "customer_id",
        "product_id",
        "order_status",
        _is_cancelled(F.col("order_status")).alias("is_cancelled"),
        "currency_code",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("gross_amount"),
        F.col("line_discount_amount").alias("discount_amount"),
        net.alias("net_amount"),
        cost.alias("cost_amount"),
        (net - cost).alias("margin_amount"),
        F.greatest("__l_loaded_at", "__h_loaded_at").alias("_source_loaded_at"),
    )
    absent = ["customer_key"] if dim_customer is None else []
    if dim_product is None:
        absent += ["product_key", "cost_amount", "margin_amount"]
    return stamp(out.drop(*absent), at)


def line_rollups(lines_current: DataFrame) -> DataFrame:
    """Per ``order_id``: line count, units and line money sums, and the latest line load.

    Aggregated before any join, combined map-side, so an order with many lines costs one
    partial row per map task.
    """
    return lines_current.filter(F.col("order_id").isNotNull()).groupBy(
        F.col("order_id").alias("__r_order_id")
    ).agg(
        F.count(F.lit(1)).alias("__line_count"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_gross_amount"),
        F.sum("line_discount_amount").alias("lines_discount_amount"),
        F.sum("line_total_amount").alias("lines_net_amount"),
        F.max("_loaded_at").alias("__lines_loaded_at"),
    )


def fct_orders(
    orders_current: DataFrame,
    lines_current: DataFrame,
    dim_customer: DataFrame | None,
    at: dt.datetime,
    hot_customers: DataFrame | None = None,
) -> DataFrame:
    """One row per current order header, with line roll-ups and the customer version at order time.

    Without ``dim_customer`` no customer is joined, and ``customer_key`` is absent.
    """
    rollups = line_rollups(lines_current)
    joined = orders_current.join(
        rollups, orders_current["order_id"] == rollups["__r_order_id"], "left"
    ).drop("__r_order_id")
    with_customer = _version_in_effect(
        joined, dim_customer, "customer_id", F.col("ordered_at"), ["customer_key"], hot_customers
    )
    reconciled = F.coalesce(
        (F.col("subtotal_amount") - F.col("discount_amount")) == F.col("lines_net_amount"),
        F.lit(False),
    )
    out = with_customer.select(
        "order_id",
        F.to_date("ordered_at").alias("order_date"),
        "ordered_at",
        F.coalesce(F.col("__d_customer_key"), F.lit(UNKNOWN_KEY)).alias("customer_key"),
        "customer_id",
        "order_status",
        _is_cancelled(F.col("order_status")).alias("is_cancelled"),
        "currency_code",
        "source_system",
        "subtotal_amount",
        "discount_amount",
        "tax_amount",
        "shipping_amount",
        "total_amount",
        F.coalesce(F.col("__line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "units",
        "lines_gross_amount",
        "lines_discount_amount",
        "lines_net_amount",
        reconciled.alias("is_reconciled"),
        F.greatest("_loaded_at", "__lines_loaded_at").alias("_source_loaded_at"),
    )
    return stamp(out if dim_customer is not None else out.drop("customer_key"), at)


def order_headers(orders_current: DataFrame) -> DataFrame:
    """The columns of the order fact that its header alone gives."""
    return orders_current.withColumns({
        "order_date": F.to_date("ordered_at"), "is_cancelled": _is_cancelled(F.col("order_status")),
    })


def stock_time() -> F.Column:
    """Instant a stock row describes: its source time, else the end of its snapshot day."""
    end_of_day = F.col("snapshot_date").cast("timestamp_ntz") + F.expr(
        "INTERVAL '23:59:59' HOUR TO SECOND"
    )
    return F.coalesce(F.col("source_updated_at"), end_of_day)


def fct_inventory_snapshot(
    inventory_current: DataFrame, dim_product: DataFrame, at: dt.datetime,
    hot_products: DataFrame | None = None,
) -> DataFrame:
    """One row per current stock row, with the product version in effect and value at cost."""
    with_product = _version_in_effect(
        inventory_current, dim_product, "product_id", stock_time(), ["product_key", "unit_cost"], hot_products
    )
    out = with_product.select(
        "inventory_snapshot_id",
        "snapshot_date",
        "location_id",
        F.coalesce(F.col("__d_product_key"), F.lit(UNKNOWN_KEY)).alias("product_key"),
        "product_id",
        "on_hand_qty",
        "reserved_qty",
        "available_qty",
        (F.col("on_hand_qty") * F.col("__d_unit_cost")).alias("on_hand_value_at_cost"),
        "source_updated_at",
        F.col("_loaded_at").alias("_source_loaded_at"),
    )
    return stamp(out, at)
