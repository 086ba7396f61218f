"""The delivery monitor over made-up deliveries, with results worked out by hand."""

import datetime as dt

from quayside.plans.deliveries import delivery_monitor

FIELDS = "string, _record_hash string, delivery_date date, _source_file_name string, _loaded_at timestamp_ntz"


def day(n):
    return dt.date(2025, 6, n)


def loaded(n):
    return dt.datetime(2025, 6, n, 6)


def test_new_changed_repeated_and_missing_deliveries(spark):
    # Contents are 32 hexadecimal digits, as in staged rows.
    one, two, three = "f" * 32, "0123456789abcdef" * 2, "8" + "0" * 31
    customers = spark.createDataFrame([
        ("C1", one, day(1), "a1", loaded(2)), ("C1", one, day(1), "a1", loaded(2)), ("C2", one, day(1), "a2", loaded(3)),
        (None, one, day(1), "a1", loaded(2)),
        # Day 2 is missing. C1 now has two contents, C2 is repeated in two files, C3 is new.
        ("C1", one, day(3), "a3", loaded(4)), ("C1", two, day(3), "a3", loaded(4)), ("C2", one, day(3), "a3", loaded(4)),
        ("C2", one, day(3), "a4", loaded(4)), ("C3", three, day(3), "a3", loaded(4)),
        # The same two contents again, in another order; C3 has changed.
        ("C1", two, day(4), "a5", loaded(5)), ("C1", one, day(4), "a5", loaded(5)), ("C3", two, day(4), "a5", loaded(5)),
        ("C9", one, None, "undated", loaded(5))], "customer_id " + FIELDS)
    products = spark.createDataFrame([("P1", one, day(4), "p", loaded(5))], "product_id " + FIELDS)
    found = delivery_monitor({"customers": customers, "products": products}).collect()
    assert sorted(tuple(r) for r in found if r.rows_received) == [
        ("customers", day(1), 2, 4, 2, 0, 0, loaded(3)), ("customers", day(3), 2, 5, 1, 1, 1, loaded(4)),
        ("customers", day(4), 1, 3, 0, 1, 1, loaded(5)), ("products", day(4), 1, 1, 1, 0, 0, loaded(5))]
    assert sorted(tuple(r) for r in found if not r.rows_received) == [
        ("customers", day(2), 0, 0, 0, 0, 0, None), *[("products", day(n), 0, 0, 0, 0, 0, None) for n in (1, 2, 3)]]
    assert delivery_monitor({"products": products.limit(0)}).collect() == []
