"""Checks of landed files and delivered values over made-up lines, with results worked out by hand."""

import datetime as dt

from quayside.sources import inspection
from quayside.sources.feeds import FEED_COLUMNS, raw_schema

LINES = "file_path string, line_number bigint, line string"
HEADER = ",".join(FEED_COLUMNS["inventory"])


def test_each_file_is_loaded_skipped_or_rejected(spark):
    files = {
        "inventory/inventory_2025-06-16_s000.csv": [HEADER, "1,2,3,4,5,6,7", "1,2,3", '"a,b",2,3,4,5,6,7,8', ""],
        # Another order and case, one column missing and two unknown.
        "inventory/inventory_2025-02-30.csv": [
            'Product_ID,"Extra, new",location_id,on_hand_qty,reserved_qty,available_qty,source_updated_at,Note', "1,2"],
        "products/late.csv": [",".join(FEED_COLUMNS["products"]), 'P1,"open', 'P1,"a"b,3', 'P1,a"b"'],
        "customers/customers_2025-06-16.csv": ['customer_id,"email', "C1,x"],
        "orders/orders_2025-06-16.csv": ["a,b"],
        "inventory/inventory_2025-06-15.csv": [HEADER, '"'],
    }
    lines = spark.createDataFrame(
        [(path, n, line) for path, content in files.items() for n, line in enumerate(content, 1)], LINES)
    loaded = spark.createDataFrame(
        [("inventory", "inventory/inventory_2025-06-15.csv")] * 2 + [("inventory", "products/late.csv")],
        "feed string, _source_file_name string")
    found = {r.file_path: tuple(r)[1:] for r in inspection.check_files(lines, loaded).collect()}
    arrived = dt.date(2025, 6, 16)
    assert found == {
        "inventory/inventory_2025-06-16_s000.csv": ("inventory", arrived, False, "", "", 4, 0, 2, 1, "load"),
        "inventory/inventory_2025-02-30.csv": (
            "inventory", None, False, "Extra, new, Note", "snapshot_date", 1, 0, 1, 0, "load"),
        "products/late.csv": ("products", None, False, "", "", 3, 2, 1, 0, "reject"),
        "customers/customers_2025-06-16.csv": ("customers", arrived, False, None, None, 1, 1, None, None, "reject"),
        "orders/orders_2025-06-16.csv": ("orders", arrived, False, None, None, 0, 0, 0, 0, "reject"),
        "inventory/inventory_2025-06-15.csv": (
            "inventory", dt.date(2025, 6, 15), True, "", "", 1, 1, 0, 0, "skip"),
    }
    assert inspection.check_files(lines.limit(0), loaded).collect() == []


def test_files_in_a_folder_are_read_as_lines(spark, tmp_path):
    folder = tmp_path / "inventory"
    folder.mkdir()
    (folder / "inventory_2025-06-16 a+b.csv").write_text(f"{HEADER}\n1,2\n")
    lines = inspection.landed_lines(spark, str(tmp_path)).orderBy("line_number").collect()
    assert [tuple(r) for r in lines] == [
        ("inventory/inventory_2025-06-16 a+b.csv", 1, HEADER), ("inventory/inventory_2025-06-16 a+b.csv", 2, "1,2")]


def test_rejected_values(spark):
    loaded = dt.datetime(2025, 6, 2, 6)
    inventory = spark.createDataFrame([
        ("2025-06-31", "WH_A", "P1", " 5 ", "two", "1,000", "2025-06-01T23:30:00Z", "i", 1, loaded),
        ("2025-06-01", "WH_A", "P1", "2.5", "", None, "  ", "i", 2, loaded),
        ("2025-06-01", "WH_A", "P1", "1", "1", " x ", "yesterday", "i", 3, loaded),
        ("2025-06-01", "WH_A", "P1", "1", "1", " x ", "2025-06-01 10:00:00", "i", 3, loaded)], raw_schema("inventory"))
    products = spark.createDataFrame([
        ("P1", "s", "Tent", "", "", "1,234.50", "99999999999.00", "maybe", "2025-06-01T10:00:00+02:00", "p", 1, loaded)],
        raw_schema("products"))
    found = [tuple(r) for r in inspection.rejected_values({"inventory": inventory, "products": products}).collect()]
    assert sorted(found) == [
        ("inventory", "i", 1, "available_qty", "1,000", "number"), ("inventory", "i", 1, "reserved_qty", "two", "number"),
        ("inventory", "i", 1, "snapshot_date", "2025-06-31", "date"), ("inventory", "i", 3, "available_qty", " x ", "number"),
        ("inventory", "i", 3, "available_qty", " x ", "number"), ("inventory", "i", 3, "source_updated_at", "yesterday", "time"),
        ("products", "p", 1, "is_active", "maybe", "boolean"), ("products", "p", 1, "list_price", "1,234.50", "money"),
        ("products", "p", 1, "unit_cost", "99999999999.00", "money")]
