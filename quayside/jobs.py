"""Runnable jobs: each takes a session and the folder holding the raw feed tables.

Every job reads the whole raw tables (``raw_customers.parquet`` ... ``raw_inventory.parquet``
under ``root``) and returns a DataFrame; nothing is collected. Jobs that store tables
write beneath the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import (
    acceptance,
    approx,
    build,
    constraints,
    current,
    deliveries,
    facts,
    history,
    incremental,
    planning,
    quality,
    reports,
    restatements,
)
from quayside.plans.staging import stg_fulfilments
from quayside.plans.store import TableStore
from quayside.plans.warehouse import DERIVED_MODELS, Warehouse
from quayside.session import apply_settings, concurrently
from quayside.sources import inspection
from quayside.sources.feeds import read_raw


def warehouse(spark: SparkSession, root: str, **kwargs) -> Warehouse:
    apply_settings(spark)
    return Warehouse.from_root(spark, root, **kwargs)


# Staging ---------------------------------------------------------------------------------
def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed and hashed customer snapshot rows."""
    return warehouse(spark, root).stg_customers


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed and hashed product snapshot rows."""
    return warehouse(spark, root).stg_products


def stg_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed and hashed order header rows."""
    return warehouse(spark, root).stg_order_headers


def stg_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed and hashed order line rows."""
    return warehouse(spark, root).stg_order_lines


def stg_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed and hashed inventory snapshot rows."""
    return warehouse(spark, root).stg_inventory


# Current state and history ---------------------------------------------------------------
def orders_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every order header."""
    return warehouse(spark, root).orders_current


def order_lines_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every order line."""
    return warehouse(spark, root).order_lines_current


def inventory_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot date, location and product."""
    return warehouse(spark, root).inventory_current


def customers_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 customer history."""
    return warehouse(spark, root).customers_history


def products_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 product history."""
    return warehouse(spark, root).products_history


def snapshot_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Customer and product keys missing from the latest snapshot delivery."""
    w = warehouse(spark, root)
    return history.deleted_snapshot_keys(w.stg_customers, w.stg_products)


def customers_as_of(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Customer versions in effect at ``at``.

    By default ``at`` is the start of the latest customer delivery day, i.e. the state the
    warehouse held just before the newest snapshot arrived.
    """
    w = warehouse(spark, root)
    if at is None:
        newest = w.stg_customers.agg(F.max("delivery_date").alias("d"))
        instant = newest.select(F.col("d").cast("timestamp_ntz").alias("t"))
        dim = w.dim_customer.crossJoin(F.broadcast(instant))
        return reports.customers_as_of(dim, F.col("t"))
    return reports.customers_as_of(w.dim_customer, F.lit(at).cast("timestamp_ntz"))


def _published(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write a table to a new store and return it as stored."""
    return TableStore(spark, label=name, dates={}).write(name, table)


# Dimensions and facts --------------------------------------------------------------------
def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with join windows and the unknown member."""
    return _published(spark, "dim_customer", warehouse(spark, root).dim_customer)


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with join windows and the unknown member."""
    return _published(spark, "dim_product", warehouse(spark, root).dim_product)


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Locations seen in inventory with their first snapshot date."""
    return _published(spark, "dim_location", warehouse(spark, root).dim_location)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension."""
    return warehouse(spark, root).dim_date


def fct_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales line fact."""
    return _published(spark, "fct_order_lines", warehouse(spark, root).fct_order_lines)


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact."""
    return _published(spark, "fct_orders", warehouse(spark, root).fct_orders)


def fct_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Inventory snapshot fact."""
    return _published(spark, "fct_inventory_snapshot", warehouse(spark, root).fct_inventory_snapshot)


# Reports ---------------------------------------------------------------------------------
def rpt_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales by brand and category."""
    w = warehouse(spark, root)
    return reports.rpt_daily_sales(w.lines_with(products=True), w.dim_product, w.dim_date)


def rpt_inventory_position(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows at the latest snapshot date with product attributes."""
    w = warehouse(spark, root)
    latest = reports.latest_snapshot(w.inventory_current)
    return reports.stock_position(facts.fct_inventory_snapshot(latest, w.dim_product, w.at), w.dim_product)


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order date sales summary."""
    return reports.daily_sales_summary(warehouse(spark, root).lines_with(products=True))


def sales_by_brand_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales rolled up to brand and category."""
    return reports.sales_by_brand_category(rpt_daily_sales(spark, root))


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders, money and reconciliation per order status."""
    return reports.orders_by_status(warehouse(spark, root).orders_with_lines())


def customer_tier_then_vs_now(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty tiers when ordering against the tier today."""
    w = warehouse(spark, root)
    return reports.customer_tier_then_vs_now(w.lines_with(customers=True), w.dim_customer)


def top_products(spark: SparkSession, root: str, n: int = reports.TOP_N) -> DataFrame:
    """Top products by active net sales."""
    w = warehouse(spark, root)
    return reports.top_products(w.lines_with(products=True), w.dim_product, n)


def inventory_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Stock per location at the latest snapshot."""
    return reports.inventory_by_location(rpt_inventory_position(spark, root))


def inventory_by_brand_category(spark: SparkSession, root: str) -> DataFrame:
    """Stock per brand and category at the latest snapshot."""
    return reports.inventory_by_brand_category(rpt_inventory_position(spark, root))


def inventory_movement(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows that moved since their previous snapshot."""
    return reports.inventory_movement(warehouse(spark, root).inventory_current)


def stock_attention(spark: SparkSession, root: str,
                    threshold: int = reports.LOW_STOCK_THRESHOLD) -> DataFrame:
    """Inactive or low stock at the latest snapshot."""
    return reports.stock_attention(rpt_inventory_position(spark, root), threshold)


def subtotal_convention(spark: SparkSession, root: str) -> DataFrame:
    """Subtotal convention of each discounted order."""
    return reports.subtotal_convention(warehouse(spark, root).orders_with_lines())


def trace_record(spark: SparkSession, root: str, order_ids: list[str] | None = None) -> DataFrame:
    """Raw versions of the given orders; by default of every order received in more than one version."""
    w = warehouse(spark, root)
    if order_ids is None:
        changed = w.orders_current.filter(F.col("_version_count") > 1).select("order_id")
        return reports.trace_record(w.raw("order_headers"), changed)
    return reports.trace_record(w.raw("order_headers"), order_ids)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows received against gold rows kept, per entity."""
    w = warehouse(spark, root, materialize=DERIVED_MODELS).prepared()
    feeds = ["customers", "products", "order_headers", "order_lines", "inventory"]
    gold = {n: w.gold(n) for n in ["fct_orders", "fct_order_lines", "fct_inventory_snapshot",
                                   "dim_customer", "dim_product"]}
    return reports.layer_row_counts({f: w.raw(f) for f in feeds}, gold)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Loaded files per feed."""
    w = warehouse(spark, root)
    feeds = ["customers", "products", "order_headers", "order_lines", "inventory"]
    return reports.load_history({f: w.raw(f) for f in feeds})


# Data quality ----------------------------------------------------------------------------
def dq_duplicate_record_received(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once."""
    w = warehouse(spark, root)
    return quality.dq_duplicate_record_received(
        w.stg_order_headers, w.stg_order_lines, w.stg_customers, w.stg_products, w.stg_inventory)


def dq_missing_or_invalid_value(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with blank or unparseable required fields."""
    w = warehouse(spark, root)
    return quality.dq_missing_or_invalid_value(w.stg_order_headers, w.stg_order_lines, w.stg_inventory)


def dq_order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose total does not add up."""
    return quality.dq_order_total_mismatch(warehouse(spark, root).orders_current)


def dq_line_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose total does not add up."""
    return quality.dq_line_total_mismatch(warehouse(spark, root).order_lines_current)


def dq_inventory_available_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current stock rows whose available quantity does not add up."""
    return quality.dq_inventory_available_mismatch(warehouse(spark, root).inventory_current)


def dq_header_lines_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders not reconciled to their lines."""
    return quality.dq_header_lines_mismatch(warehouse(spark, root).orders_with_lines())


def dq_header_subtotal_inconsistent(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose subtotal matches neither line gross nor line net."""
    return quality.dq_header_subtotal_inconsistent(warehouse(spark, root).orders_with_lines())


def dq_unknown_dimension_member(spark: SparkSession, root: str) -> DataFrame:
    """Facts attached to the unknown member."""
    w = warehouse(spark, root)
    return quality.dq_unknown_dimension_member(w.fct_order_lines, w.fct_inventory_snapshot)


def dq_order_before_customer_created(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed before their customer was created."""
    w = warehouse(spark, root)
    return quality.dq_order_before_customer_created(w.order_headers(), w.dim_customer)


def dq_cancelled_order_with_amount(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled orders that keep a non-zero total."""
    return quality.dq_cancelled_order_with_amount(warehouse(spark, root).order_headers())


def dq_deleted_in_source(spark: SparkSession, root: str) -> DataFrame:
    """Current versions missing from the latest snapshot."""
    w = warehouse(spark, root)
    return quality.dq_deleted_in_source(w.dim_customer, w.dim_product)


def dq_issues(spark: SparkSession, root: str) -> DataFrame:
    """All data-quality issues in one ordered list."""
    issues = quality.dq_issues(warehouse(spark, root))
    return quality.in_order(_published(spark, "dq_issues", issues))


def dq_summary(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts for the eleven checks."""
    return quality.dq_summary(quality.dq_issues(warehouse(spark, root)))


# Table constraints -----------------------------------------------------------------------
def check_one_current_version(spark: SparkSession, root: str) -> DataFrame:
    """History keys without exactly one current version."""
    return constraints.check_one_current_version(warehouse(spark, root))


def check_valid_period(spark: SparkSession, root: str) -> DataFrame:
    """History versions with an empty or reversed window."""
    return constraints.check_valid_period(warehouse(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in identifying columns."""
    return constraints.not_null_violations(warehouse(spark, root))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values."""
    return constraints.unique_violations(warehouse(spark, root, materialize=DERIVED_MODELS).prepared())


def accepted_values_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged values outside accepted lists."""
    return constraints.accepted_values_violations(warehouse(spark, root))


def relationship_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys without a dimension parent."""
    return constraints.relationship_violations(warehouse(spark, root, materialize=DERIVED_MODELS).prepared())


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per declared model test."""
    return constraints.constraint_report(warehouse(spark, root, materialize=DERIVED_MODELS).prepared())


# Full build and incremental refresh --------------------------------------------------------
_REFRESH_RUNS: dict[tuple, tuple] = {}


def _raw_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = warehouse(spark, root)
    return {f: w.raw(f) for f in incremental.FEEDS}


def _refresh_run(spark: SparkSession, root: str, fact: str | None = None):
    """All refresh points applied in order, once per session and state of the raw files.

    Files that were appended or written anew start a new run. If only one ``fact`` is asked for, the
    refreshes are limited to it and the dimensions that it refers to, unless all tables are there already.
    """
    raw = _raw_feeds(spark, root)
    newest = F.max("_metadata.file_modification_time"), F.count("*")
    key = (spark.sparkContext.applicationId, root, *[tuple(df.agg(*newest).first()) for df in raw.values()])
    if fact and key not in _REFRESH_RUNS:
        key, tables = (*key, fact), [*incremental.REFERS_TO[fact], fact]
    else:
        tables = incremental.GOLD_TABLES
    if key not in _REFRESH_RUNS:
        _REFRESH_RUNS[key] = incremental.run_refreshes(spark, raw, tables=tables)
    return _REFRESH_RUNS[key]


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild: write dimensions, facts, reports, quality results; enforce constraints."""
    _, counts = build.build_warehouse(spark, _raw_feeds(spark, root))
    return counts


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Apply every load date as one refresh; report rows inserted and updated per table."""
    _, counts = _refresh_run(spark, root)
    return incremental.merge_report(spark, counts)


def incremental_fct_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line fact as stored after every refresh."""
    store, _ = _refresh_run(spark, root, "fct_order_lines")
    return store.read("fct_order_lines")


def incremental_fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact as stored after every refresh."""
    store, _ = _refresh_run(spark, root, "fct_orders")
    return store.read("fct_orders")


def incremental_fct_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Inventory fact as stored after every refresh."""
    store, _ = _refresh_run(spark, root, "fct_inventory_snapshot")
    return store.read("fct_inventory_snapshot")


def incremental_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension merged at every customer load date."""
    return incremental.run_dimension_refreshes(spark, _raw_feeds(spark, root), "dim_customer", "customers")


def incremental_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension merged at every product load date."""
    return incremental.run_dimension_refreshes(spark, _raw_feeds(spark, root), "dim_product", "products")


def dimension_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys the last refresh writes."""
    return incremental.dimension_changed_rows(spark, _raw_feeds(spark, root))


def fact_high_water_delta(spark: SparkSession, root: str) -> DataFrame:
    """Line facts above the previous refresh's high-water mark."""
    return incremental.fact_high_water_delta(spark, _raw_feeds(spark, root))


def unknown_member_repair(spark: SparkSession, root: str) -> DataFrame:
    """Unknown-member lines retried by the last refresh."""
    return incremental.unknown_member_repair(spark, _raw_feeds(spark, root))


def merge_upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    """Keyed upsert of the last refresh's orders into the previous order fact."""
    return incremental.merge_upsert_orders(spark, _raw_feeds(spark, root))


def incremental_customers_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer history refreshed for the keys the last load touches."""
    return incremental.incremental_customers_history(spark, _raw_feeds(spark, root))


def incremental_drift_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose incremental and full-rebuild values differ."""
    return incremental.drift(*concurrently([lambda: incremental_fct_order_lines(spark, root),
                                            lambda: fct_order_lines(spark, root)]))


# Approximate aggregates ------------------------------------------------------------------
def approx_daily_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active orders and customers per day."""
    return approx.approx_daily_distinct_orders(warehouse(spark, root).lines_with())


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order value quantiles per day."""
    return approx.approx_order_value_quantiles(warehouse(spark, root).lines_with())


def acceptance_checks(spark: SparkSession, root: str) -> DataFrame:
    """Expected against actual counts and totals of a full build."""
    return acceptance.acceptance_checks(warehouse(spark, root, materialize=DERIVED_MODELS))


# Further reports -------------------------------------------------------------------------
def sales_by_source_system(spark: SparkSession, root: str) -> DataFrame:
    """Daily active orders and line net sales per source system."""
    return reports.sales_by_source_system(warehouse(spark, root).orders_with_lines())


def late_arriving_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders first delivered after their order date, with the delay in days."""
    w = warehouse(spark, root)
    return reports.late_arriving_orders(w.stg_order_headers, w.orders_current)


def stock_cover(spark: SparkSession, root: str, days: int = planning.COVER_DAYS) -> DataFrame:
    """Days that each product's stock lasts at its recent sales pace."""
    w = warehouse(spark, root)
    return planning.stock_cover(w.lines_with(), w.inventory_current, days)


def shipping_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with units still to send, or sent in excess."""
    w = warehouse(spark, root)
    parcels = current.fulfilments_current(stg_fulfilments(read_raw(spark, root, "fulfilments")))
    return planning.shipping_backlog(w.lines_with(), parcels)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of customers and how many of them order again."""
    return planning.customer_retention(warehouse(spark, root).orders_with_lines())


def delivery_monitor(spark: SparkSession, root: str) -> DataFrame:
    """What every feed delivered on each day, missing deliveries included."""
    w = warehouse(spark, root)
    return deliveries.delivery_monitor({
        "customers": w.stg_customers, "products": w.stg_products, "order_headers": w.stg_order_headers,
        "order_lines": w.stg_order_lines, "inventory": w.stg_inventory})


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products found in the same orders, with how much more often than by chance."""
    bought = _published(spark, "baskets", planning.baskets(warehouse(spark, root).lines_with()))
    return planning.products_bought_together(bought)


def reconcile_stock_to_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stock movements that the parcels sent from each location don't explain."""
    w = warehouse(spark, root)
    parcels = current.fulfilments_current(stg_fulfilments(read_raw(spark, root, "fulfilments")))
    return planning.reconcile_stock_to_sales(w.inventory_current, parcels, w.order_lines_current)


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each load day changed the net sales reported for a day."""
    w = warehouse(spark, root)
    return restatements.sales_restatements(w.stg_order_lines, w.stg_order_headers)


# Deliveries ------------------------------------------------------------------------------
def check_landed_files(spark: SparkSession, root: str, landing_dir: str | None = None) -> DataFrame:
    """Whether to load, skip or reject each landed file, and how it differs from its feed.

    Reads the files in ``landing_dir``, or else the lines kept in the table ``landing_files``.
    """
    raw = _raw_feeds(spark, root)
    lines = (inspection.landed_lines(spark, landing_dir) if landing_dir
             else spark.read.parquet(f"{root.rstrip('/')}/landing_files.parquet"))
    loaded = [rows.select(F.lit(feed).alias("feed"), "_source_file_name").distinct() for feed, rows in raw.items()]
    return inspection.check_files(lines, reduce(DataFrame.unionByName, loaded))


def quarantine_rejected_values(spark: SparkSession, root: str) -> DataFrame:
    """Write the delivered values that fail typing to a table of rejects, and return it."""
    return _published(spark, "rejected_values", inspection.rejected_values(_raw_feeds(spark, root)))
