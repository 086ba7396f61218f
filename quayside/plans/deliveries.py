"""Monitoring of the daily deliveries: what came, what is missing, and how much of it was new."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEYS = {
    "customers": ["customer_id"], "products": ["product_id"], "order_headers": ["order_id"],
    "order_lines": ["order_line_id"], "inventory": ["snapshot_date", "location_id", "product_id"],
}


def _records(feed: str, staged: DataFrame) -> DataFrame:
    """One row per distinct content of a record in one file, with how often the file holds it."""
    keys = RECORD_KEYS[feed]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return staged.filter(F.col("delivery_date").isNotNull()).groupBy(
        F.lit(feed).alias("feed"), "delivery_date", F.col("_source_file_name").alias("file"),
        F.when(complete, F.to_json(F.struct(*keys))).alias("record"), F.col("_record_hash").alias("content"),
    ).agg(F.count(F.lit(1)).alias("n"), F.max("_loaded_at").alias("loaded"))


def delivery_monitor(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and calendar day: files, rows, and records that are new, changed or merely repeated.

    ``staged`` maps each feed to its staged rows. A record is compared with the latest earlier
    delivery that holds it, by the set of contents that either day brought: it is repeated if
    the sets are equal. Contents are combined into one fingerprint per record and day, so no
    list of them is ever gathered. Days on which a feed brought nothing are listed with zeros.
    """
    received = reduce(DataFrame.unionByName, [_records(feed, rows) for feed, rows in staged.items()])
    # The same content counts once a day, in whatever number of files.
    contents = received.filter(F.col("record").isNotNull()).select(
        "feed", "delivery_date", "record", "content").distinct()
    halves = [F.conv(F.substring("content", start, 16), 16, -10).cast("bigint") for start in (1, 17)]
    records = contents.groupBy("feed", "delivery_date", "record").agg(
        F.struct(F.count(F.lit(1)), *[F.bit_xor(half) for half in halves]).alias("seen"))
    earlier = F.lag("seen").over(Window.partitionBy("feed", "record").orderBy("delivery_date"))
    known = records.withColumn("earlier", earlier).groupBy(
        "feed", "delivery_date").agg(
            F.count_if(F.col("earlier").isNull()).alias("new_keys"),
            F.count_if(F.col("earlier") != F.col("seen")).alias("changed_keys"),
            F.count_if(F.col("earlier") == F.col("seen")).alias("repeated_keys"))
    totals = received.groupBy("feed", "delivery_date", "file").agg(
        F.sum("n").alias("n"), F.max("loaded").alias("loaded")).groupBy("feed", "delivery_date").agg(
            F.count("file").alias("files"), F.sum("n").alias("rows_received"), F.max("loaded").alias("last_loaded_at"))
    # From here on there is one row per feed and day.
    span = totals.agg(F.min("delivery_date").alias("first"), F.max("delivery_date").alias("last"))
    calendar = span.filter(F.col("first").isNotNull()).select(
        F.explode(F.array(*[F.lit(feed) for feed in staged])).alias("feed"), "first", "last",
    ).select("feed", F.explode(F.sequence("first", "last")).alias("delivery_date"))
    day = ["feed", "delivery_date"]
    counts = ["files", "rows_received", "new_keys", "changed_keys", "repeated_keys"]
    return calendar.join(totals, day, "left").join(known, day, "left").select(
        *day, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "last_loaded_at")
