"""Conformed dimensions: customer and product versions, locations, and the calendar.

Customer and product dimensions hold every type 2 version with a join window that
covers all time: version 1 is effective from 1900-01-01, and the open version until
9999-12-31. An ``UNKNOWN~0`` member catches facts whose version is not found, so facts
are never dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.typing import record_hash
from quayside.operators.merge import stamp

UNKNOWN_KEY = "UNKNOWN~0"
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_NAME = "Unknown"
WINDOW_START = dt.datetime(1900, 1, 1)
WINDOW_END = dt.datetime(9999, 12, 31)

CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "version_number", "first_name", "last_name", "email",
    "state_code", "country_code", "loyalty_tier", "is_active", "created_at", "valid_from",
    "valid_to", "effective_from", "effective_to", "is_current", "is_deleted_in_source",
]
PRODUCT_COLUMNS = [
    "product_key", "product_id", "version_number", "sku", "product_name", "brand", "category",
    "list_price", "unit_cost", "is_active", "valid_from", "valid_to", "effective_from",
    "effective_to", "is_current", "is_deleted_in_source",
]


def _ntz(value: dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def _join_window(history: DataFrame) -> DataFrame:
    return history.withColumn(
        "effective_from",
        F.when(F.col("version_number") == 1, _ntz(WINDOW_START)).otherwise(F.col("valid_from")),
    ).withColumn("effective_to", F.coalesce(F.col("valid_to"), _ntz(WINDOW_END)))


def _unknown_member(template: DataFrame, values: dict) -> DataFrame:
    spark = template.sparkSession
    row = spark.range(1).select(
        *[
            (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in template.schema.fields
        ]
    )
    return row


def scd2_dimension(history: DataFrame, key_col: str, version_id: str, columns: list[str],
                   unknown: dict, at: dt.datetime) -> DataFrame:
    """Dimension rows from a type 2 history: join windows, the unknown member and a row hash."""
    versions = _join_window(history.withColumnRenamed(version_id, key_col)).select(*columns)
    member = _unknown_member(
        versions,
        {
            key_col: UNKNOWN_KEY,
            "version_number": 0,
            "valid_from": WINDOW_START,
            "effective_from": WINDOW_START,
            "effective_to": WINDOW_END,
            "is_current": True,
            "is_deleted_in_source": False,
            **unknown,
        },
    )
    rows = versions.unionByName(member)
    return stamp(rows.withColumn("_row_hash", record_hash(*columns)), at)


def dim_customer(customers_history: DataFrame, at: dt.datetime) -> DataFrame:
    """Customer dimension keyed by ``customer_key`` (``customer_id~version``)."""
    return scd2_dimension(
        customers_history, "customer_key", "customer_version_id", CUSTOMER_COLUMNS,
        {"customer_id": UNKNOWN_ID, "first_name": UNKNOWN_NAME, "last_name": UNKNOWN_NAME}, at,
    )


def dim_product(products_history: DataFrame, at: dt.datetime) -> DataFrame:
    """Product dimension keyed by ``product_key`` (``product_id~version``)."""
    return scd2_dimension(
        products_history, "product_key", "product_version_id", PRODUCT_COLUMNS,
        {"product_id": UNKNOWN_ID, "product_name": UNKNOWN_NAME, "brand": UNKNOWN_NAME,
         "category": UNKNOWN_NAME}, at,
    )


def dim_location(inventory_current: DataFrame, at: dt.datetime) -> DataFrame:
    """One row per warehouse seen in inventory, with its first snapshot date."""
    rows = inventory_current.groupBy("location_id").agg(
        F.min("snapshot_date").alias("first_snapshot_date")
    )
    return stamp(rows.withColumn("_row_hash", record_hash("location_id", "first_snapshot_date")), at)


DATE_COLUMNS = [
    "date_day", "year_number", "quarter_number", "month_number", "month_name",
    "month_start_date", "iso_week_number", "day_of_month", "iso_day_of_week", "day_name",
    "is_weekend",
]


CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar from ``start`` to ``end`` inclusive, with ISO week and weekday (1 = Monday).

    Month and day names are three-letter abbreviations; ISO days 6 and 7 are the weekend.
    """
    days = (end - start).days + 1
    base = spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )
    iso_dow = F.weekday("date_day") + 1
    return base.select(
        "date_day",
        F.year("date_day").alias("year_number"),
        F.quarter("date_day").alias("quarter_number"),
        F.month("date_day").alias("month_number"),
        F.date_format("date_day", "MMM").alias("month_name"),
        F.trunc("date_day", "month").alias("month_start_date"),
        F.weekofyear("date_day").alias("iso_week_number"),
        F.dayofmonth("date_day").alias("day_of_month"),
        iso_dow.alias("iso_day_of_week"),
        F.date_format("date_day", "EEE").alias("day_name"),
        (iso_dow >= 6).alias("is_weekend"),
    )

