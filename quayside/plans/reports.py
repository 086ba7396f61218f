"""Sales, order and inventory reports over the gold tables.

"Active" means not cancelled. Revenue always comes from lines (``net_amount``), never
from the header subtotal. Inventory is semi-additive: quantities are summed across
locations and products of one snapshot date, never across dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _active() -> Column:
    return ~F.col("is_cancelled")


def _cancelled() -> Column:
    return F.col("is_cancelled")

LOW_STOCK_THRESHOLD = 20
TOP_N = 5


def active_sum(measure: str | Column) -> Column:
    """Sum of a measure over active lines, counting cancelled lines as 0 (NULL terms ignored)."""
    value = F.col(measure) if isinstance(measure, str) else measure
    return F.sum(F.when(_active(), value).otherwise(F.lit(0)))


def distinct_orders(condition: Column) -> Column:
    return F.countDistinct(F.when(condition, F.col("order_id")))


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; 0 when the denominator is 0; NULL when either is NULL."""
    return (
        F.when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
        .when(denominator == 0, F.lit(0.0))
        .otherwise(numerator.cast("double") / denominator.cast("double"))
    )


def rpt_daily_sales(fct_order_lines: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily sales by brand and category at time of sale.

    Lines attach to their product version (unknown-member lines land under brand and
    category 'Unknown') and to the calendar (days outside it get NULL week and month).
    Order counts are distinct orders and so are not additive across brands.
    """
    products = dim_product.select(
        F.col("product_key").alias("__p_key"), "brand", "category"
    )
    dates = dim_date.select(F.col("date_day"), "iso_week_number", "month_start_date")
    lines = fct_order_lines.join(
        products, fct_order_lines["product_key"] == products["__p_key"], "left"
    ).join(dates, F.col("order_date") == F.col("date_day"), "left")
    grouped = lines.groupBy("order_date", "iso_week_number", "month_start_date", "brand", "category").agg(
        distinct_orders(_active()).alias("order_count"),
        distinct_orders(_cancelled()).alias("cancelled_order_count"),
        active_sum("quantity").alias("units_sold"),
        active_sum("gross_amount").alias("gross_sales_amount"),
        active_sum("discount_amount").alias("discount_amount"),
        active_sum("net_amount").alias("net_sales_amount"),
        active_sum("cost_amount").alias("cost_amount"),
        active_sum("margin_amount").alias("gross_margin_amount"),
        F.sum(F.when(_cancelled(), F.col("net_amount")).otherwise(F.lit(0))).alias("cancelled_net_amount"),
    )
    return grouped.select(
        "order_date", "iso_week_number", "month_start_date", "brand", "category", "order_count",
        "cancelled_order_count", "units_sold", "gross_sales_amount", "discount_amount",
        "net_sales_amount", "cost_amount", "gross_margin_amount",
        _ratio(F.col("gross_margin_amount"), F.col("net_sales_amount")).alias("gross_margin_pct"),
        "cancelled_net_amount",
    )


def latest_snapshot(stock: DataFrame) -> DataFrame:
    """Stock rows on the greatest snapshot date of the whole table.

    The maximum is a one-row aggregate broadcast as a constant. A location that skipped
    that date is absent.
    """
    newest = stock.agg(F.max("snapshot_date").alias("__latest"))
    return stock.join(
        F.broadcast(newest), F.col("snapshot_date") == F.col("__latest"), "inner"
    ).drop("__latest")


def rpt_inventory_position(fct_inventory_snapshot: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every stock row at the latest snapshot date with its product version's attributes."""
    return stock_position(latest_snapshot(fct_inventory_snapshot), dim_product)


def stock_position(rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rows of the stock fact with their product version's attributes."""
    products = dim_product.select(
        F.col("product_key").alias("__p_key"),
        F.col("product_id").alias("__p_id"),
        "sku", "product_name", "brand", "category",
        F.col("is_active").alias("is_product_active"),
        "unit_cost",
    )
    joined = rows.join(products, rows["product_key"] == products["__p_key"], "left")
    return joined.select(
        "snapshot_date", "location_id", F.col("__p_id").alias("product_id"), "sku",
        "product_name", "brand", "category", "is_product_active", "on_hand_qty",
        "reserved_qty", "available_qty", "unit_cost", "on_hand_value_at_cost",
    )


def daily_sales_summary(fct_order_lines: DataFrame) -> DataFrame:
    """Per order date: active and cancelled orders, units, money sums and average order value."""
    grouped = fct_order_lines.groupBy("order_date").agg(
        distinct_orders(_active()).alias("orders"),
        distinct_orders(_cancelled()).alias("cancelled_orders"),
        active_sum("quantity").alias("units"),
        active_sum("gross_amount").alias("gross_sales"),
        active_sum("discount_amount").alias("discounts"),
        active_sum("net_amount").alias("net_sales"),
        active_sum("margin_amount").alias("gross_margin"),
    )
    average = F.when(F.col("orders") == 0, F.lit(0)).otherwise(
        F.round(F.col("net_sales") / F.col("orders"), 2)
    )
    return grouped.select(
        "order_date", "orders", "cancelled_orders", "units", "gross_sales", "discounts",
        "net_sales", "gross_margin", average.cast("decimal(38,2)").alias("avg_order_value"),
    ).orderBy(F.col("order_date").asc_nulls_last())


def sales_by_brand_category(daily: DataFrame) -> DataFrame:
    """Roll daily sales up to brand and category; margin percent to one place."""
    grouped = daily.groupBy("brand", "category").agg(
        F.sum("units_sold").alias("units"),
        F.sum("net_sales_amount").alias("net_sales"),
        F.sum("gross_margin_amount").alias("gross_margin"),
    )
    pct = F.when(F.col("net_sales") == 0, F.lit(0)).otherwise(
        F.round(F.col("gross_margin") * 100 / F.col("net_sales"), 1)
    )
    return grouped.select(
        "brand", "category", "units", "net_sales", "gross_margin",
        pct.cast("decimal(38,1)").alias("margin_pct"),
    ).orderBy(F.col("net_sales").desc_nulls_last())


def orders_by_status(fct_orders: DataFrame) -> DataFrame:
    """Per order status: orders, line net, tax, shipping, totals and orders reconciled to lines."""
    return fct_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines_net_amount").alias("line_net_sales"),
        F.sum("tax_amount").alias("tax"),
        F.sum("shipping_amount").alias("shipping"),
        F.sum("total_amount").alias("order_totals"),
        F.count_if(F.coalesce(F.col("is_reconciled"), F.lit(False))).alias("orders_reconciled_to_lines"),
    ).orderBy(F.col("order_status").asc_nulls_last())


def _sorted_text_list(values: Column) -> Column:
    """Distinct non-NULL values, sorted ascending, as text joined by ', '."""
    return F.array_join(F.transform(F.array_sort(F.collect_set(values)), lambda x: x.cast("string")), ", ")


def customer_tier_then_vs_now(fct_order_lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer: tiers held when ordering against the tier today, on active lines."""
    then = dim_customer.select(
        F.col("customer_key").alias("__h_key"),
        F.col("customer_id").alias("__h_id"),
        F.col("loyalty_tier").alias("__h_tier"),
    )
    now = dim_customer.filter(F.col("is_current")).select(
        F.col("customer_id").alias("__c_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer"),
        F.col("loyalty_tier").alias("tier_today"),
    )
    lines = fct_order_lines.filter(_active()).select("customer_id", "customer_key", "order_id", "net_amount")
    joined = lines.join(then, lines["customer_key"] == then["__h_key"], "inner").join(
        now, F.col("__h_id") == F.col("__c_id"), "inner"
    )
    return joined.groupBy("customer_id", "customer", "tier_today").agg(
        _sorted_text_list(F.col("__h_tier")).alias("tier_when_ordered"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("net_amount").alias("net_sales"),
    ).select(
        "customer_id", "customer", "tier_when_ordered", "tier_today", "orders", "net_sales"
    ).orderBy(F.col("net_sales").desc_nulls_last())


def top_products(fct_order_lines: DataFrame, dim_product: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` products with the highest active net sales, with every distinct price sold at.

    Ranked by net sales (NULL last), ties broken by product id, name and brand. The
    ordered limit runs as a distributed top-k: each partition keeps its best ``n``.
    """
    products = dim_product.select(
        F.col("product_key").alias("__p_key"), "product_id", "product_name", "brand"
    )
    lines = fct_order_lines.filter(_active()).select("product_key", "quantity", "net_amount", "unit_price")
    joined = lines.join(products, lines["product_key"] == products["__p_key"], "inner")
    grouped = joined.groupBy("product_id", "product_name", "brand").agg(
        F.sum("quantity").alias("units"),
        F.sum("net_amount").alias("net_sales"),
        _sorted_text_list(F.col("unit_price")).alias("prices_sold_at"),
    )
    return grouped.orderBy(
        F.col("net_sales").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("brand").asc_nulls_last(),
    ).limit(n)


def inventory_by_location(position: DataFrame) -> DataFrame:
    """Stock per (snapshot date, location) at the latest snapshot."""
    return position.groupBy("snapshot_date", "location_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("on_hand_qty").alias("on_hand"),
        F.sum("reserved_qty").alias("reserved"),
        F.sum("available_qty").alias("available"),
        F.sum("on_hand_value_at_cost").alias("value_at_cost"),
    ).orderBy(F.col("location_id").asc_nulls_last())


def inventory_by_brand_category(position: DataFrame) -> DataFrame:
    """Stock per brand and category at the latest snapshot, highest value at cost first."""
    return position.groupBy("brand", "category").agg(
        F.sum("on_hand_qty").alias("on_hand"),
        F.sum("available_qty").alias("available"),
        F.sum("on_hand_value_at_cost").alias("value_at_cost"),
    ).orderBy(F.col("value_at_cost").desc_nulls_last())


def inventory_movement(stock: DataFrame) -> DataFrame:
    """Rows at the latest snapshot that are new or whose on-hand changed since the previous one.

    The previous on-hand of each (location, product) is its row with the next earlier
    snapshot date, found with a grouped ``max_by`` over earlier rows (combined map-side)
    instead of a window over every date.
    """
    fact = stock.select("snapshot_date", "location_id", "product_id", "on_hand_qty")
    newest = fact.agg(F.max("snapshot_date").alias("__latest"))
    tagged = fact.crossJoin(F.broadcast(newest))
    current_rows = tagged.filter(F.col("snapshot_date") == F.col("__latest"))
    previous = (
        tagged.filter(F.col("snapshot_date") < F.col("__latest"))
        .groupBy("location_id", "product_id")
        .agg(F.max_by("on_hand_qty", "snapshot_date").alias("on_hand_previous"))
    )
    joined = current_rows.join(previous, ["location_id", "product_id"], "left")
    moved = F.col("on_hand_previous").isNull() | (
        F.col("on_hand_qty").isNotNull() & (F.col("on_hand_qty") != F.col("on_hand_previous"))
    )
    return joined.filter(moved).select(
        "snapshot_date", "location_id", "product_id", "on_hand_previous",
        F.col("on_hand_qty").alias("on_hand"),
        (F.col("on_hand_qty") - F.col("on_hand_previous")).alias("change"),
    ).orderBy(
        F.col("change").asc_nulls_first(), F.col("product_id").asc_nulls_last(),
        F.col("location_id").asc_nulls_last(),
    )


def stock_attention(position: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Inactive products (whatever their stock), or available stock under ``threshold``."""
    inactive = F.coalesce(~F.col("is_product_active"), F.lit(False))
    low = F.coalesce(F.col("available_qty") < threshold, F.lit(False))
    reason = F.when(inactive, F.lit("inactive product still holding stock")).otherwise(
        F.lit(f"low stock (under {threshold} available)")
    )
    return position.filter(inactive | low).select(
        "location_id", "product_id", "product_name", "brand", "is_product_active",
        "available_qty", reason.alias("reason"),
    ).orderBy(F.col("reason").asc_nulls_last(), F.col("available_qty").asc_nulls_last())


def subtotal_convention(fct_orders: DataFrame) -> DataFrame:
    """For discounted orders: is the header subtotal gross of discount, net of it, or neither."""
    discounted = F.coalesce(F.col("discount_amount") != 0, F.lit(False)) | F.coalesce(
        F.col("lines_discount_amount") != 0, F.lit(False)
    )
    label = (
        F.when(F.col("subtotal_amount") == F.col("lines_gross_amount"), F.lit("subtotal is gross"))
        .when(F.col("subtotal_amount") == F.col("lines_net_amount"), F.lit("subtotal is net"))
        .otherwise(F.lit("matches neither"))
    )
    return fct_orders.filter(discounted).select(
        "order_id", "subtotal_amount", "discount_amount", "lines_gross_amount",
        "lines_discount_amount", "lines_net_amount", label.alias("subtotal_convention"),
        "is_reconciled",
    ).orderBy("subtotal_convention", "order_id")


def trace_record(raw_order_headers: DataFrame, order_ids: Sequence[str] | DataFrame) -> DataFrame:
    """Every raw version of the given order ids (exact text match), with file, row and load time.

    ``order_ids`` is a list of ids or a one-column DataFrame of ids (semi-joined, so an
    id list of any size stays distributed).
    """
    cols = ["order_id", "status", "total", "updated_at", "_source_file_name",
            "_source_file_row_number", "_loaded_at"]
    if isinstance(order_ids, DataFrame):
        ids = order_ids.select(F.col(order_ids.columns[0]).alias("order_id")).distinct()
        rows = raw_order_headers.join(ids, "order_id", "left_semi")
    else:
        rows = raw_order_headers.filter(F.col("order_id").isin(list(order_ids)))
    return rows.select(*cols).orderBy("order_id", "_loaded_at", "_source_file_row_number")


def layer_row_counts(raw: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Rows received per raw feed against rows kept in gold, per entity."""
    from quayside.plans.dimensions import UNKNOWN_KEY

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    specs = [
        ("order headers", raw["order_headers"], gold["fct_orders"], "one row per order, latest version"),
        ("order lines", raw["order_lines"], gold["fct_order_lines"], "one row per line, latest version"),
        ("inventory", raw["inventory"], gold["fct_inventory_snapshot"], "one row per date, location and product"),
        ("customers", raw["customers"],
         gold["dim_customer"].filter(F.col("customer_key") != UNKNOWN_KEY),
         "one row per customer version (a new version only on a real change)"),
        ("products", raw["products"],
         gold["dim_product"].filter(F.col("product_key") != UNKNOWN_KEY),
         "one row per product version (a new version only on a real change)"),
    ]
    parts = [
        count_of(r, "rows_received").crossJoin(count_of(g, "rows_in_gold")).select(
            F.lit(entity).alias("entity"), "rows_received", "rows_in_gold", F.lit(rule).alias("gold_rule")
        )
        for entity, r, g, rule in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_history(raw: dict[str, DataFrame]) -> DataFrame:
    """Every loaded file per feed with its delivery date, load instant and row count."""
    from quayside.functions.typing import delivery_date_from_name

    parts = [
        df.select(F.lit(feed).alias("feed"), "_source_file_name", "_loaded_at")
        for feed, df in raw.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("feed", "_source_file_name").agg(
        F.max("_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("row_count")
    ).select(
        "feed", "_source_file_name",
        delivery_date_from_name("_source_file_name").alias("delivery_date"),
        "loaded_at", "row_count",
    ).orderBy("loaded_at", "_source_file_name")


def customers_as_of(dim_customer: DataFrame, at: Column) -> DataFrame:
    """The customer version in effect at instant ``at`` (highest version if windows overlap)."""
    from quayside.plans.dimensions import UNKNOWN_KEY

    in_effect = dim_customer.filter(
        (F.col("customer_key") != UNKNOWN_KEY)
        & (F.col("effective_from") <= at)
        & (at < F.col("effective_to"))
    )
    best = in_effect.groupBy("customer_id").agg(
        F.max_by(
            F.struct("customer_key", "version_number", "loyalty_tier", "state_code", "is_active",
                     "effective_from", "effective_to"),
            "version_number",
        ).alias("v")
    )
    return best.select("customer_id", "v.*")


def sales_by_source_system(fct_orders: DataFrame) -> DataFrame:
    """Per order date and source system: active orders, units, line net sales, average order value.

    Revenue is the net of the order's lines, never the header subtotal.
    """
    active = fct_orders.filter(~F.col("is_cancelled"))
    grouped = active.groupBy("order_date", "source_system").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        F.sum("lines_net_amount").alias("net_sales"),
    )
    average = F.when(F.col("orders") == 0, F.lit(0)).otherwise(F.round(F.col("net_sales") / F.col("orders"), 2))
    return grouped.select(
        "order_date", "source_system", "orders", "units", "net_sales",
        average.cast("decimal(38,2)").alias("avg_order_value"),
    ).orderBy(F.col("order_date").asc_nulls_last(), F.col("source_system").asc_nulls_last())


def late_arriving_orders(stg_order_headers: DataFrame, orders_current: DataFrame) -> DataFrame:
    """Orders whose header first arrived in a delivery after their order date, with the delay.

    The first arrival is the earliest delivery date of any row received for the order; the
    order date is that of its current version. Measures how late the order feed runs.
    """
    first = stg_order_headers.filter(F.col("order_id").isNotNull() & F.col("delivery_date").isNotNull()) \
        .groupBy("order_id").agg(F.min("delivery_date").alias("first_delivery_date"))
    current = orders_current.select("order_id", F.to_date("ordered_at").alias("order_date"))
    joined = current.join(first, "order_id", "inner")
    delay = F.datediff("first_delivery_date", "order_date")
    return joined.select("order_id", "order_date", "first_delivery_date", delay.alias("delay_days")) \
        .filter(F.col("delay_days") >= 1)
