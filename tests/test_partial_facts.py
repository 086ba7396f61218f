import datetime as dt
import os

from pyspark.sql import functions as F

from quayside import jobs
from quayside.operators.asof import as_of_join, hot_keys


def test_rows_without_a_key_are_spread_and_kept(spark):
    day = dt.datetime(2025, 1, 1)
    facts = spark.createDataFrame(
        [(i, None if i % 10 else "a", day) for i in range(200)], "id int, k string, at timestamp_ntz")
    versions = spark.createDataFrame(
        [("a", 1, dt.datetime(1900, 1, 1), dt.datetime(9999, 1, 1), "x")],
        "k string, version_number int, effective_from timestamp_ntz, effective_to timestamp_ntz, name string")
    joined = as_of_join(facts, versions, "k", F.col("at"), "k", ["name"], hot=hot_keys(facts, "k", 5), salts=4)
    assert {r.id: r["__d_name"] for r in joined.collect()} == {i: None if i % 10 else "x" for i in range(200)}


def test_reports_read_only_the_feeds_they_need(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")

    def feeds(report):
        return {name for path in report.inputFiles() for name in path.split("/") if name.startswith("raw_")}

    assert feeds(jobs.dq_cancelled_order_with_amount(spark, root)) == {"raw_order_headers.parquet"}
    assert feeds(jobs.inventory_movement(spark, root)) == {"raw_inventory.parquet"}
    assert "raw_customers.parquet" not in feeds(jobs.daily_sales_summary(spark, root))
