"""Small made-up raw feeds over three load days, built for tests."""

import datetime as dt

from quayside.sources.feeds import raw_schema


def load(day):
    return dt.datetime(2025, 6, day + 1, 6, 0)


def made_up_raw(spark):
    # Everything here is made up for the tests.
    customers = [
        ("C1", "a@x", "Ann", "Lee", "wa", "us", "2025-01-01T00:00:00Z", "2025-01-01T00:00:00Z", "Silver", "true",
         "customers/customers_2025-06-01_s000.csv", 1, load(1)),
        ("C1", "a@x", "Ann", "Lee", "wa", "us", "2025-01-01T00:00:00Z", "2025-06-02T09:00:00Z", "Gold", "true",
         "customers/customers_2025-06-02_s000.csv", 1, load(2)),
        ("C1", "a@x", "Ann", "Lee", "wa", "us", "2025-01-01T00:00:00Z", "2025-06-02T09:00:00Z", "Gold", "true",
         "customers/customers_2025-06-03_s000.csv", 1, load(3)),
    ]
    products = [
        ("P1", "sku1", "Tent", "Outdoor", "Brand", "10.00", "6.00", "1", "2025-01-01T00:00:00Z",
         "products/products_2025-06-01_s000.csv", 1, load(1)),
        ("P1", "sku1", "Tent", "Outdoor", "Brand", "10.00", "6.00", "1", "2025-01-01T00:00:00Z",
         "products/products_2025-06-02_s000.csv", 1, load(2)),
        ("P1", "sku1", "Tent", "Outdoor", "Brand", "10.00", "6.00", "1", "2025-01-01T00:00:00Z",
         "products/products_2025-06-03_s000.csv", 1, load(3)),
        ("P2", "sku2", "Mat", "Outdoor", "Brand", "5.00", "2.00", "1", "2025-01-01T00:00:00Z",
         "products/products_2025-06-03_s000.csv", 2, load(3)),
    ]
    headers = [
        ("O1", "C1", "2025-06-01T10:00:00Z", "PAID", "USD", "20.00", "0.00", "1.00", "0.00", "21.00",
         "2025-06-01T10:00:00Z", "WEB", "order_headers/order_headers_2025-06-01_s000.csv", 1, load(1)),
        ("O2", "C1", "2025-06-02T10:00:00Z", "PAID", "USD", "5.00", "0.00", "0.00", "0.00", "5.00",
         "2025-06-02T10:00:00Z", "WEB", "order_headers/order_headers_2025-06-02_s000.csv", 1, load(2)),
        ("O1", "C1", "2025-06-01T10:00:00Z", "cancelled", "USD", "20.00", "0.00", "1.00", "0.00", "21.00",
         "2025-06-03T08:00:00Z", "WEB", "order_headers/order_headers_2025-06-03_s000.csv", 1, load(3)),
        ("O1", "C1", "2025-06-01T10:00:00Z", "cancelled", "USD", "20.00", "0.00", "1.00", "0.00", "21.00",
         "2025-06-03T08:00:00Z", "WEB", "order_headers/order_headers_2025-06-03_s000.csv", 2, load(3)),
    ]
    lines = [
        ("L1", "O1", "P1", "2", "10.00", "0.00", "20.00", "2025-06-01T10:00:00Z",
         "order_lines/order_lines_2025-06-01_s000.csv", 1, load(1)),
        ("L2", "O2", "P2", "1", "5.00", "0.00", "5.00", "2025-06-02T10:00:00Z",
         "order_lines/order_lines_2025-06-02_s000.csv", 1, load(2)),
        ("L3", "O9", "P1", "2.5", "10.00", "", "25.00", "",
         "order_lines/order_lines_2025-06-02_s000.csv", 2, load(2)),
    ]
    inventory = [
        ("2025-06-01", " wh_a ", "P1", "5", "1", "4", "2025-06-01T23:30:00Z",
         "inventory/inventory_2025-06-01_s000.csv", 1, load(1)),
        ("2025-06-02", "WH_A", "P2", "3", "0", "3", "",
         "inventory/inventory_2025-06-02_s000.csv", 1, load(2)),
    ]
    data = {"customers": customers, "products": products, "order_headers": headers,
            "order_lines": lines, "inventory": inventory}
    return {feed: spark.createDataFrame(rows, raw_schema(feed)) for feed, rows in data.items()}
