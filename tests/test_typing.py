import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions import (
    clean_text, delivery_date_from_name, parse_bool, parse_date, parse_money, parse_utc_time,
    parse_whole_number, record_hash,
)


def _eval(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text(spark):
    assert _eval(spark, clean_text, ["  a ", "", "   ", None, "\tb"]) == ["a", None, None, None, "\tb"]


def test_parse_money(spark):
    got = _eval(spark, parse_money, ["12.34", " 12.30 ", "1,234.50", "12.345", "-2.5", "abc", "123456789012.00", "7", ".5", ""])
    assert got == [Decimal("12.34"), Decimal("12.30"), None, Decimal("12.35"), Decimal("-2.50"), None, None,
                   Decimal("7.00"), Decimal("0.50"), None]


def test_parse_whole_number(spark):
    assert _eval(spark, parse_whole_number, ["2", "2.5", " 3 ", "3,000", "two", "-2.5", None]) == [2, 3, 3, None, None, -3, None]


def test_parse_bool(spark):
    got = _eval(spark, parse_bool, ["TRUE", "true", "on", "1", "Yes", "y", "t", "FALSE", "off", "0", "No", "n", "f", "maybe", None])
    assert got == [True] * 7 + [False] * 6 + [None, None]


def test_parse_utc_time(spark):
    got = _eval(spark, parse_utc_time, [
        "2025-06-02T10:00:00Z", "2025-06-02T10:00:00+02:00", "2025-06-02 10:00:00",
        "2025-06-02T10:00:00.5Z", "2025-06-31T10:00:00Z", "2030", "10:00:00", "2025-06-02",
    ])
    assert got == [
        dt.datetime(2025, 6, 2, 10), dt.datetime(2025, 6, 2, 8), dt.datetime(2025, 6, 2, 10),
        dt.datetime(2025, 6, 2, 10, 0, 0, 500000), None, None, None, None,
    ]


def test_dates(spark):
    assert _eval(spark, parse_date, ["2025-06-02", "2025-06-31", "2025-6-2", " 2025-06-03 "]) == [
        dt.date(2025, 6, 2), None, None, dt.date(2025, 6, 3)]
    assert _eval(spark, delivery_date_from_name, [
        "orders/orders_2025-06-05_s000.csv", "fix/correction.csv", "a_2025-13-01_2025-06-01.csv"]) == [
        dt.date(2025, 6, 5), None, None]


def test_record_hash_null_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "<x>"), (None, "a")], "p string, q string")
    hashes = [r[0] for r in df.select(record_hash("p", "q")).collect()]
    assert hashes[0] == hashes[1]
    assert len({hashes[0], hashes[2], hashes[3]}) == 3
