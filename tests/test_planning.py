"""Planning reports over made-up orders, stock and parcels, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from quayside.plans import planning
from quayside.plans.current import fulfilments_current
from quayside.plans.staging import stg_fulfilments
from quayside.sources.feeds import raw_schema


def day(n):
    return dt.date(2025, 6, n)


def rows(df):
    return [tuple(r) for r in df.collect()]


LINES = ("order_line_id string, order_id string, product_id string, order_date date, is_cancelled boolean, "
         "quantity bigint")


def test_stock_cover_counts_seven_days_back_from_the_latest_snapshot(spark):
    stock = spark.createDataFrame(
        [(day(9), "P1", 500), (day(10), "P1", 20), (day(10), "P1", 8), (day(10), "P2", 5), (day(10), "P3", None),
         (day(10), None, 9)],
        "snapshot_date date, product_id string, available_qty bigint")
    lines = spark.createDataFrame([
        ("L1", "O1", "P1", day(4), False, 10), ("L2", "O1", "P1", day(10), False, 4),
        ("L3", "O2", "P1", day(3), False, 99), ("L4", "O2", "P1", day(11), False, 99),
        ("L5", "O3", "P1", day(5), True, 99), ("L6", "O3", "P9", day(5), False, 7),
        ("L7", "O4", None, day(5), False, 7), ("L8", "O5", "P2", None, False, 7)], LINES)
    assert rows(planning.stock_cover(lines, stock)) == [
        ("P9", 0, 7, 0.0), ("P1", 28, 14, 14.0), ("P2", 5, 0, None), ("P3", 0, 0, None)]
    assert rows(planning.stock_cover(lines, stock.limit(0))) == []


def test_shipping_backlog(spark):
    loaded = dt.datetime(2025, 6, 5, 6)

    def parcel(n, key, line, quantity, sent, updated="2025-06-03T00:00:00Z"):
        return key, line, "wh_a", quantity, sent, updated, "fulfilments/fulfilments_2025-06-04_s000.csv", n, loaded

    first, second = "2025-06-02T10:00:00Z", "2025-06-03T10:00:00Z"
    raw = spark.createDataFrame([
        parcel(1, "F1", "L1", "2", first), parcel(2, "F2", "L1", "1", second),
        # The latest version of a parcel counts: this one was recalled.
        parcel(3, "F3", "L2", "3", first), parcel(4, "F3", "L2", "0", second, "2025-06-04T00:00:00Z"),
        parcel(5, "F4", "L3", "1", first), parcel(6, "F5", "L9", "2", first), parcel(7, "F6", "", "4", second),
        parcel(8, "", "L1", "50", first), parcel(9, "F7", "L5", "many", first)], raw_schema("fulfilments"))
    lines = spark.createDataFrame([
        ("L1", "O1", "P1", day(1), False, 3), ("L2", "O1", "P2", day(1), False, 3), ("L3", "O2", "P1", day(1), True, 1),
        ("L4", "O2", "P1", day(1), True, 1), ("L5", "O3", "P1", day(1), False, None)], LINES)
    found = planning.shipping_backlog(lines, fulfilments_current(stg_fulfilments(raw)))
    at_first, at_second = dt.datetime(2025, 6, 2, 10), dt.datetime(2025, 6, 3, 10)
    assert sorted(rows(found), key=lambda r: r[0] or "") == [
        (None, None, None, None, None, 0, 4, -4, at_second),
        ("L2", "O1", "P2", day(1), False, 3, 0, 3, None),
        ("L3", "O2", "P1", day(1), True, 0, 1, -1, at_first),
        ("L5", "O3", "P1", day(1), False, None, 0, None, None),
        ("L9", None, None, None, None, 0, 2, -2, at_first)]


def test_customer_retention_lists_weeks_without_orders(spark):
    orders = spark.createDataFrame([
        ("C1", day(2), False, Decimal(10)), ("C1", day(8), False, Decimal(5)), ("C2", day(3), False, None),
        ("C1", day(17), False, Decimal(7)), ("C3", day(9), False, Decimal(1)), ("C3", day(1), True, Decimal(9)),
        (None, day(2), False, Decimal(9)), ("C4", None, False, Decimal(9))],
        "customer_id string, order_date date, is_cancelled boolean, lines_net_amount decimal(12,2)")
    assert sorted(rows(planning.customer_retention(orders))) == [
        (day(2), 0, 2, 2, 1.0, Decimal(15)), (day(2), 1, 2, 0, 0.0, Decimal(0)), (day(2), 2, 2, 1, 0.5, Decimal(7)),
        (day(9), 0, 1, 1, 1.0, Decimal(1)), (day(9), 1, 1, 0, 0.0, Decimal(0))]


def test_products_bought_together_count_once_per_order(spark):
    lines = spark.createDataFrame([
        ("L1", "O1", "P1", day(1), False, 3), ("L2", "O1", "P2", day(1), False, 3), ("L3", "O1", "P1", day(1), False, 1),
        ("L4", "O2", "P2", None, False, 1), ("L5", "O2", "P1", None, False, 1), ("L6", "O2", "p1", None, False, 1),
        ("L7", "O3", "P2", day(1), False, 1), ("L8", "O4", "P3", day(1), False, 1), ("L9", "O5", "P1", day(1), True, 1),
        ("L10", "O5", "P2", day(1), True, 1), ("L11", None, "P1", day(1), False, 1), ("L12", None, "P2", day(1), False, 1),
        ("L13", "O4", None, day(1), False, 1)], LINES)
    found = planning.products_bought_together(planning.baskets(lines))
    assert sorted(rows(found)) == [
        ("P1", "P2", 2, 2, 3, 4 * 2 / 6), ("P1", "p1", 1, 2, 1, 2.0), ("P2", "p1", 1, 3, 1, 4 / 3)]
    assert rows(planning.products_bought_together(planning.baskets(lines.limit(0)))) == []


def test_stock_is_reconciled_to_parcels_since_the_previous_snapshot(spark):
    stock = spark.createDataFrame([
        (day(1), "A", "P1", 10), (day(2), "A", "P1", 7), (day(5), "A", "P1", None), (day(6), "A", "P1", 1),
        (day(3), "B", "P1", 4)], "snapshot_date date, location_id string, product_id string, on_hand_qty bigint")
    lines = spark.createDataFrame([("L1", "P1"), ("L2", "P2"), ("L3", None)], "order_line_id string, product_id string")

    def at(n):
        return dt.datetime(2025, 6, n, 23, 59)

    parcels = spark.createDataFrame([
        ("L1", "A", 2, at(2)), ("L1", "A", 1, at(2)), ("L1", "A", None, at(2)), ("L1", "A", 4, at(3)), ("L1", "A", 5, at(5)),
        # Before or on the first snapshot, after the last, and without a date, product or place.
        ("L1", "A", 100, at(1)), ("L1", "A", 200, at(7)), ("L1", "A", 400, None), ("L1", "B", 0, at(3)),
        ("L2", "A", 3, at(2)), ("L3", "A", 6, at(2)), ("L9", "A", 7, at(2)), (None, None, 8, at(2))],
        "order_line_id string, location_id string, quantity bigint, fulfilled_at timestamp_ntz")
    found = rows(planning.reconcile_stock_to_sales(stock, parcels, lines))
    assert sorted(found, key=str) == sorted([
        (day(1), "A", "P1", 10, None, 0, None), (day(2), "A", "P1", 7, 10, 3, 0), (day(5), "A", "P1", None, 7, 9, None),
        (day(6), "A", "P1", 1, None, 0, None), (day(3), "B", "P1", 4, None, 0, None),
        (None, "A", "P1", None, None, 700, None), (None, "B", "P1", None, None, 0, None),
        (None, "A", "P2", None, None, 3, None), (None, "A", None, None, None, 13, None),
        (None, None, None, None, None, 8, None)], key=str)
