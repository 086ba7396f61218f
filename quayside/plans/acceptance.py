"""End-to-end acceptance checks of a built warehouse.

Each check compares an expected value, derived independently from the raw or staged
feeds, with the actual value in the gold tables or reports, both as text. A NULL actual
fails. The checks cover new and changed records (one gold row per key, latest version
kept), duplicates (collapsed, and flagged), no double counting (report totals equal fact
totals), conventions (cancelled lines excluded from net sales, one current version per
key), and replays (a delivery applied again leaves every table as it was).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import quality, reports
from quayside.plans.dimensions import UNKNOWN_KEY


def _scalar(df: DataFrame, expr: Column) -> DataFrame:
    return df.agg(expr.cast("string").alias("v"))


def _check(requirement: str, name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    e = expected.withColumnRenamed("v", "expected")
    a = actual.withColumnRenamed("v", "actual")
    status = F.when(F.col("actual").isNotNull() & F.col("expected").eqNullSafe(F.col("actual")), F.lit("PASS")).otherwise(F.lit("FAIL"))
    return e.crossJoin(a).select(
        F.lit(requirement).alias("requirement"), F.lit(name).alias("check_name"),
        "expected", "actual", status.alias("status"))


# When a row was written, which a replay may change.
STAMPS = {"_inserted_at", "_updated_at", "_loaded_at"}


def fingerprint(table: DataFrame) -> str:
    """Row count and sum of row hashes of a table, whatever the order of its rows and columns; stamps don't count."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in sorted(table.columns) if c not in STAMPS]
    total = F.coalesce(F.sum(F.xxhash64(*values).cast("decimal(38,0)")), F.lit(0))
    return table.agg(F.concat(F.count(F.lit(1)), F.lit(" rows, "), total).alias("v")).first()["v"]


def replay_checks(spark: SparkSession, before: dict[str, str], after: dict[str, str]) -> DataFrame:
    """Compare the fingerprints of tables before and after a delivery was applied again."""
    rows = [("replay", f"{name} is unchanged", was, after.get(name), "PASS" if was == after.get(name) else "FAIL")
            for name, was in before.items()]
    return spark.createDataFrame(rows, "requirement string, check_name string, expected string, actual string, status string")


def acceptance_checks(w) -> DataFrame:
    """``(requirement, check_name, expected, actual, status)`` for a ``Warehouse``."""
    lines, orders, inv = w.fct_order_lines, w.fct_orders, w.fct_inventory_snapshot
    count = F.count(F.lit(1))
    checks = [
        _check("new records", "every received order line id is in the line fact once",
               _scalar(w.stg_order_lines, F.countDistinct("order_line_id")), _scalar(lines, count)),
        _check("new records", "every received order id is in the order fact once",
               _scalar(w.stg_order_headers, F.countDistinct("order_id")), _scalar(orders, count)),
        _check("new records", "every received stock key is in the inventory fact once",
               _scalar(w.stg_inventory.filter(F.col("snapshot_date").isNotNull() & F.col("location_id").isNotNull()
                                              & F.col("product_id").isNotNull()),
                       F.countDistinct("snapshot_date", "location_id", "product_id")),
               _scalar(inv, count)),
        _check("changed records", "order fact keeps each order's latest header total",
               _scalar(w.orders_current, F.sum("total_amount")), _scalar(orders, F.sum("total_amount"))),
        _check("changed records", "each customer has exactly one current version",
               _scalar(w.customers_history, F.countDistinct("customer_id")),
               _scalar(w.dim_customer.filter(F.col("is_current") & (F.col("customer_key") != UNKNOWN_KEY)), count)),
        _check("changed records", "each product has exactly one current version",
               _scalar(w.products_history, F.countDistinct("product_id")),
               _scalar(w.dim_product.filter(F.col("is_current") & (F.col("product_key") != UNKNOWN_KEY)), count)),
        _check("duplicates", "exact header duplicates collapse to one gold row per order",
               _scalar(w.stg_order_headers.filter(F.col("order_id").isNotNull()), F.countDistinct("order_id")),
               _scalar(orders, F.countDistinct("order_id"))),
        _check("duplicates", "repeated change-feed versions are flagged",
               _scalar(w.stg_order_headers.groupBy("order_id", "_record_hash", "updated_at").count()
                       .filter(F.col("count") > 1).union(
                           w.stg_order_lines.groupBy("order_line_id", "_record_hash", "updated_at").count()
                           .filter(F.col("count") > 1)), count),
               _scalar(quality.dq_duplicate_record_received(
                   w.stg_order_headers, w.stg_order_lines, w.stg_customers, w.stg_products, w.stg_inventory)
                   .filter(F.col("entity").isin("order_header", "order_line")), count)),
        _check("unexpected data", "unmatched lines stay in the fact on the unknown member",
               _scalar(w.order_lines_current, count), _scalar(lines, count)),
        _check("no double counting", "daily report net equals active line net",
               _scalar(lines.filter(~F.col("is_cancelled")), F.sum("net_amount")),
               _scalar(reports.daily_sales_summary(lines), F.sum("net_sales"))),
        _check("no double counting", "brand report net equals active line net",
               _scalar(lines.filter(~F.col("is_cancelled")), F.sum("net_amount")),
               _scalar(reports.rpt_daily_sales(lines, w.dim_product, w.dim_date), F.sum("net_sales_amount"))),
        _check("no double counting", "stock on hand by location equals the latest snapshot",
               _scalar(reports.latest_snapshot(inv), F.sum("on_hand_qty")),
               _scalar(reports.inventory_by_location(reports.rpt_inventory_position(inv, w.dim_product)), F.sum("on_hand"))),
        _check("conventions", "cancelled lines are excluded from net sales",
               _scalar(lines, F.sum(F.when(~F.col("is_cancelled"), F.col("net_amount")))),
               _scalar(reports.daily_sales_summary(lines), F.sum("net_sales"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
