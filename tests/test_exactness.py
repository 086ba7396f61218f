import datetime as dt
from decimal import Decimal

import pytest

from quayside import jobs
from quayside.functions.typing import parse_money, parse_utc_time, record_hash
from quayside.operators.merge import merge_upsert
from quayside.plans import reports
from quayside.session import shared_dir


def test_different_rows_have_different_hashes(spark):
    rows = [("a||b", "c"), ("a", "b||c"), (None, "x"), ("<null>", "x"), ("-", "x"), ("1:a", ""), ("", "1:a")]
    hashes = spark.createDataFrame(rows, "a string, b string").select(record_hash("a", "b")).collect()
    assert len({r[0] for r in hashes}) == len(rows)


def test_text_with_a_final_line_break_is_no_number_or_time(spark):
    row = spark.createDataFrame([("12.5\n", "2025-06-02T10:00:00Z\n")], "m string, t string")
    assert tuple(row.select(parse_money("m"), parse_utc_time("t")).first()) == (None, None)


def test_margin_is_rounded_once(spark):
    schema = "brand string, category string, units_sold int, net_sales_amount decimal(38,2), gross_margin_amount decimal(38,2)"
    daily = spark.createDataFrame([("b", "c", 1, Decimal(100_000_000), Decimal(12_349_996))], schema)
    assert str(reports.sales_by_brand_category(daily).first().margin_pct) == "12.3"


def test_merge_takes_one_row_per_key_and_keeps_named_columns(spark):
    at = dt.datetime(2025, 6, 2)
    old = merge_upsert(None, spark.createDataFrame([(1, "a", "x")], "k int, v string, first string"), ["k"], at)
    delta = spark.createDataFrame([(1, "b", "y"), (2, "c", "z"), (2, "c", "z")], "k int, v string, first string")
    merged = merge_upsert(old.drop("__merge_action"), delta, ["k"], at, keep=["_inserted_at", "first"])
    assert sorted(tuple(r) for r in merged.select("k", "v", "first").collect()) == [
        (1, "b", "x"), (2, "c", "z")
    ]


def test_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())


@pytest.mark.parametrize(("name", "key"), [("dim_product", "product_key"), ("fct_orders", "order_id")])
def test_published_tables_have_one_row_per_key(spark, small_root, name, key):
    stored = getattr(jobs, name)(spark, small_root)
    assert stored.inputFiles() and stored.count() == stored.select(key).distinct().count()
