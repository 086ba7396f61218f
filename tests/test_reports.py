"""Reports over a few made-up facts, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from quayside.operators.constraints import repeated_keys, rows_without_parent
from quayside.plans import quality, reports

MON, TUE = dt.date(2025, 6, 2), dt.date(2025, 6, 3)


def values(df):
    """The rows in order, decimals as plain numbers."""
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()]


def money(*names):
    return "".join(f", {name} decimal(12,2)" for name in names)


def table(spark, schema, rows):
    return spark.createDataFrame(
        [tuple(Decimal(str(v)) if isinstance(v, float) else v for v in row) for row in rows], schema)


@pytest.fixture(scope="module")
def lines(spark):
    return table(spark, "order_line_id string, order_id string, order_date date, customer_key string, "
                 "customer_id string, product_key string, is_cancelled boolean, quantity bigint"
                 + money("unit_price", "gross_amount", "discount_amount", "net_amount", "cost_amount",
                         "margin_amount"), [
        ("L1", "O1", MON, "C1~1", "C1", "P1~1", False, 2, 10.0, 20.0, 0.0, 20.0, 12.0, 8.0),
        ("L2", "O1", MON, "C1~1", "C1", "P2~1", False, 1, 5.0, 5.0, 1.0, 4.0, 2.0, 2.0),
        ("L3", "O2", MON, "C1~2", "C1", "P1~1", True, 1, 10.0, 10.0, 0.0, 10.0, 6.0, 4.0),
        ("L4", "O3", TUE, "C2~1", "C2", "P1~2", False, 3, 9.0, 27.0, 0.0, 27.0, 18.0, 9.0),
        # A line whose order never arrived, of an unknown product.
        ("L5", "O4", None, "UNKNOWN~0", None, "UNKNOWN~0", False, 1, 3.0, 3.0, None, 3.0, None, None),
    ])


@pytest.fixture(scope="module")
def products(spark):
    return table(spark, "product_key string, product_id string, sku string, product_name string, brand string, "
                 "category string, is_active boolean, unit_cost decimal(12,2)", [
        ("P1~1", "P1", "s1", "Tent", "North", "Camp", True, 6.0),
        ("P1~2", "P1", "s1", "Tent", "South", "Camp", True, 6.0),
        ("P2~1", "P2", "s2", "Mat", "North", "Camp", False, 2.0),
        ("UNKNOWN~0", "UNKNOWN", None, "Unknown", "Unknown", "Unknown", None, None),
    ])


@pytest.fixture(scope="module")
def orders(spark):
    return table(spark, "order_id string, order_date date, order_status string, source_system string, "
                 "is_cancelled boolean, line_count bigint, units bigint, is_reconciled boolean"
                 + money("subtotal_amount", "discount_amount", "tax_amount", "shipping_amount", "total_amount",
                         "lines_gross_amount", "lines_discount_amount", "lines_net_amount"), [
        ("O1", MON, "PAID", "WEB", False, 2, 3, True, 25.0, 1.0, 2.0, 3.0, 29.0, 25.0, 1.0, 24.0),
        ("O2", MON, "CANCELLED", "WEB", True, 1, 1, True, 10.0, 0.0, 0.0, 0.0, 10.0, 10.0, 0.0, 10.0),
        ("O3", TUE, "PAID", "APP", False, 1, 3, False, 27.0, 2.0, 0.0, 0.0, 25.0, 29.0, 2.0, 27.0),
        ("O6", TUE, None, "APP", False, 0, None, False, 7.0, 1.0, 0.0, 0.0, 7.0, None, None, None),
        ("O7", TUE, "PAID", "APP", False, 1, 1, True, 8.0, 0.0, 0.0, 0.0, 8.0, 9.0, 1.0, 7.0),
    ])


@pytest.fixture(scope="module")
def stock(spark):
    return table(spark, "snapshot_date date, location_id string, product_key string, product_id string, "
                 "on_hand_qty bigint, reserved_qty bigint, available_qty bigint, on_hand_value_at_cost decimal(12,2)", [
        (MON, "A", "P1~1", "P1", 30, 0, 30, 180.0), (MON, "A", "P2~1", "P2", 4, 0, 4, 8.0),
        (TUE, "A", "P1~1", "P1", 30, 5, 25, 180.0), (TUE, "A", "P2~1", "P2", 1, 0, 1, 2.0),
        (TUE, "B", "P1~2", "P1", 12, 2, 10, 72.0),
    ])


def test_daily_sales_leave_cancelled_lines_out(lines):
    assert values(reports.daily_sales_summary(lines)) == [
        (MON, 1, 1, 3, 25, 1, 24, 10, 24), (TUE, 1, 0, 3, 27, 0, 27, 9, 27),
        (None, 1, 0, 1, 3, None, 3, None, 3)]


def test_sales_by_day_and_brand_at_the_time_of_sale(spark, lines, products):
    dates = table(spark, "date_day date, iso_week_number int, month_start_date date",
                  [(day, 23, dt.date(2025, 6, 1)) for day in (MON, TUE)])
    daily = reports.rpt_daily_sales(lines, products, dates)
    june = dt.date(2025, 6, 1)
    assert sorted(values(daily), key=lambda r: -r[10]) == [
        (TUE, 23, june, "South", "Camp", 1, 0, 3, 27, 0, 27, 18, 9, pytest.approx(9 / 27), 0),
        (MON, 23, june, "North", "Camp", 1, 1, 3, 25, 1, 24, 14, 10, pytest.approx(10 / 24), 10),
        (None, None, None, "Unknown", "Unknown", 1, 0, 1, 3, None, 3, None, None, None, 0)]
    assert values(reports.sales_by_brand_category(daily)) == [
        ("South", "Camp", 3, 27, 9, 33.3), ("North", "Camp", 3, 24, 10, 41.7),
        ("Unknown", "Unknown", 1, 3, None, None)]


def test_top_products(lines, products):
    assert values(reports.top_products(lines, products, 2)) == [
        ("P1", "Tent", "South", 3, 27, "9.00"), ("P1", "Tent", "North", 2, 20, "10.00")]


def test_tier_when_ordering_against_the_tier_today(spark, lines):
    customers = table(spark, "customer_key string, customer_id string, first_name string, last_name string, "
                      "loyalty_tier string, is_current boolean", [
        ("C1~1", "C1", "Ann", "Lee", "Silver", False), ("C1~2", "C1", "Ann", "Lee", "Gold", True),
        ("C2~1", "C2", "Bo", "Ray", "Bronze", True)])
    assert values(reports.customer_tier_then_vs_now(lines, customers)) == [
        ("C2", "Bo Ray", "Bronze", "Bronze", 1, 27), ("C1", "Ann Lee", "Silver", "Gold", 1, 24)]


def test_orders_by_status_and_by_source(orders):
    assert values(reports.orders_by_status(orders)) == [
        ("CANCELLED", 1, 10, 0, 0, 10, 1), ("PAID", 3, 58, 2, 3, 62, 2), (None, 1, None, 0, 0, 7, 0)]
    assert values(reports.sales_by_source_system(orders)) == [
        (MON, "WEB", 1, 3, 24, 24), (TUE, "APP", 3, 4, 34, 11.33)]


def test_subtotals_are_gross_net_or_neither(orders):
    found = reports.subtotal_convention(orders).select("order_id", "subtotal_convention")
    assert values(found) == [("O6", "matches neither"), ("O7", "matches neither"),
                             ("O1", "subtotal is gross"), ("O3", "subtotal is net")]


def test_stock_reports_use_the_latest_snapshot(stock, products):
    position = reports.rpt_inventory_position(stock, products)
    assert values(reports.inventory_by_location(position)) == [(TUE, "A", 2, 31, 5, 26, 182), (TUE, "B", 1, 12, 2, 10, 72)]
    assert values(reports.inventory_by_brand_category(position)) == [
        ("North", "Camp", 31, 26, 182), ("South", "Camp", 12, 10, 72)]
    assert values(reports.stock_attention(position)) == [
        ("A", "P2", "Mat", "North", False, 1, "inactive product still holding stock"),
        ("B", "P1", "Tent", "South", True, 10, "low stock (under 20 available)")]
    assert values(reports.inventory_movement(stock)) == [
        (TUE, "B", "P1", None, 12, None), (TUE, "A", "P2", 4, 1, -3)]


def test_issues_of_orders(orders):
    found = quality.raise_issues(orders, quality.order_total_issues() + quality.order_fact_issues())
    assert sorted(values(found.select("check_name", "record_key", "detail"))) == [
        ("cancelled_order_with_amount", "O2", "status CANCELLED but total 10.00 retained; excluded from net sales"),
        ("header_lines_mismatch", "O3", "subtotal - discount = 25.00 but lines net = 27.00"),
        ("header_lines_mismatch", "O6", "subtotal - discount = 6.00 but lines net = no lines"),
        ("header_subtotal_inconsistent", "O7",
         "subtotal 8.00 matches neither lines gross 9.00 nor lines net 7.00; "
         "header discount 0.00 vs line discounts 1.00"),
        ("order_total_mismatch", "O6", "total 7.00 <> subtotal - discount + tax + shipping = 6.00")]


def test_orders_before_their_customer_and_customers_gone(spark):
    noon = dt.datetime(2025, 6, 2, 12)
    placed = table(spark, "order_id string, customer_id string, ordered_at timestamp_ntz", [
        ("O1", "C1", noon), ("O2", "C2", noon), ("O3", "C9", noon), ("O4", None, noon), ("O5", "C2", None)])
    customers = table(spark, "customer_id string, version_number int, created_at timestamp_ntz, is_current boolean, "
                      "is_deleted_in_source boolean", [
        ("C1", 1, noon, True, True), ("C2", 1, noon + dt.timedelta(hours=1), False, True),
        ("C2", 2, noon, True, False)])
    early = quality.dq_order_before_customer_created(placed, customers)
    assert values(early.select("record_key", "detail")) == [
        ("O2", "ordered_at 2025-06-02 12:00:00 is before customer C2 created_at 2025-06-02 13:00:00")]
    gone = quality.raise_issues(customers, quality.deleted_issues("customer", "customer_id"))
    assert values(gone.select("record_key")) == [("C1",)]


def test_summary_lists_checks_without_issues(spark):
    found = table(spark, "check_name string", [("line_total_mismatch",)] * 2 + [("deleted_in_source",)])
    counts = {r.check_name: r.issue_count for r in quality.dq_summary(found).collect()}
    assert len(counts) == 11 and sum(counts.values()) == 3 and counts["line_total_mismatch"] == 2


def test_repeated_keys_and_missing_parents(spark, lines, products, stock):
    twice = lines.union(lines.filter("order_line_id = 'L2'"))
    repeated = repeated_keys([(twice, "lines", "order_line_id"), (products, "products", "product_key"),
                              (lines, "lines", "customer_id")])
    assert sorted(values(repeated)) == [("lines", "customer_id", "C1", 3), ("lines", "order_line_id", "L2", 2)]
    known = products.filter("product_key <> 'P1~2'")
    found = rows_without_parent(
        [(lines, "lines", "order_line_id", {"product_key": ("products", "product_key"),
                                            "customer_id": ("people", "id")}),
         (stock, "stock", "location_id", {"product_key": ("products", "product_key")})],
        [(known, "products", "product_key"), (spark.createDataFrame([("C1",), (None,)], "id string"), "people", "id")])
    assert sorted(values(found)) == [
        ("lines", "customer_id", "people.id", "L4", "C2"), ("lines", "product_key", "products.product_key", "L4", "P1~2"),
        ("stock", "product_key", "products.product_key", "B", "P1~2")]


def test_facts_of_unknown_members(spark, lines, stock):
    sold = lines.selectExpr("order_line_id", "customer_key", "customer_id", "product_key", "'P8' product_id")
    kept = stock.selectExpr("concat(location_id, product_id) inventory_snapshot_id", "product_id",
                            "if(location_id = 'B', 'UNKNOWN~0', product_key) product_key")
    found = quality.dq_unknown_dimension_member(sold, kept)
    assert sorted(values(found.select("entity", "record_key", "detail"))) == [
        ("inventory", "BP1", "no match for product P1"),
        ("order_line", "L5", "no match for customer <null>, product P8")]
