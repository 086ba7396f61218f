"""Reports for those who send the files: what is wrong with a landed file, and which delivered values can't be read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.typing import (
    clean_text,
    delivery_date_from_name,
    parse_bool,
    parse_date,
    parse_money,
    parse_utc_time,
    parse_whole_number,
)
from quayside.sources.feeds import FEED_COLUMNS
from quayside.sources.ingest import count_fields, has_broken_quote, numbered_lines, relative_name, unquoted_fields

PARSERS = {"time": parse_utc_time, "date": parse_date, "boolean": parse_bool, "money": parse_money,
           "number": parse_whole_number}
# Source fields that aren't plain text, in whichever feeds have them.
TYPED_FIELDS = {
    "time": ["created_at", "updated_at", "order_ts", "source_updated_at"],
    "date": ["snapshot_date"],
    "boolean": ["is_active"],
    "money": ["list_price", "unit_cost", "subtotal", "discount", "tax", "shipping", "total", "unit_price",
              "line_discount", "line_total"],
    "number": ["quantity", "on_hand_qty", "reserved_qty", "available_qty"],
}


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines of the files in a landing folder: ``file_path`` (feed and file name), ``line_number`` from 1, ``line``."""
    return numbered_lines(spark, landing_dir).select(
        relative_name(F.col("file_path")).alias("file_path"), (F.col("line_index") + 1).alias("line_number"), "line")


def check_files(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per landed file: how its header and rows differ from the feed's, and what a load should do with it.

    ``lines`` has the columns of ``landed_lines``; ``loaded`` lists ``feed`` and
    ``_source_file_name`` of the files loaded before. A file is skipped if it was loaded,
    rejected if a quoted field isn't closed properly or no feed has its folder's name, and
    else loaded. Lines are first counted by their number of fields, so a long file costs no
    task more than others.
    """
    header = F.when(F.col("line_number") == 1, F.col("line"))
    broken = has_broken_quote(F.col("line"))
    shapes = lines.groupBy(
        "file_path", header.alias("header"), broken.alias("broken"),
        F.when(~broken, count_fields(F.col("line"))).alias("fields"),
    ).agg(F.count(F.lit(1)).alias("n"))
    headers = shapes.filter(F.col("header").isNotNull()).select(
        "file_path", F.when(~F.col("broken"), unquoted_fields(F.col("header"))).alias("names"))
    data = F.col("header").isNull()

    def counted(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    width = F.size("names")
    known_header = F.col("names").isNotNull()
    files = shapes.join(headers, "file_path", "left").groupBy("file_path", "names").agg(
        counted(data).alias("data_rows"), counted(F.col("broken")).alias("bad_lines"),
        F.when(known_header, counted(data & (F.col("fields") < width))).alias("short_rows"),
        F.when(known_header, counted(data & (F.col("fields") > width))).alias("long_rows"),
    ).withColumn("feed", F.split("file_path", "/")[0])
    declared = F.create_map(*[
        part for feed, columns in FEED_COLUMNS.items()
        for part in (F.lit(feed), F.array(*[F.lit(c) for c in columns]))])[F.col("feed")]
    unknown = F.when(declared.isNotNull(), F.filter(
        "names", lambda name: ~F.array_contains(declared, F.lower(F.trim(name)))))
    missing = F.array_except(declared, F.transform("names", lambda name: F.lower(F.trim(name))))
    before = loaded.select("feed", F.col("_source_file_name").alias("file_path"), F.lit(True).alias("seen")).distinct()
    action = F.when(F.col("already_loaded"), "skip").when(
        (F.col("bad_lines") > 0) | declared.isNull(), "reject").otherwise("load")
    return files.join(before, ["feed", "file_path"], "left").withColumn(
        "already_loaded", F.coalesce("seen", F.lit(False))
    ).select(
        "file_path", "feed", delivery_date_from_name("file_path").alias("delivery_date"), "already_loaded",
        F.array_join(unknown, ", ").alias("unknown_columns"), F.array_join(missing, ", ").alias("missing_columns"),
        "data_rows", "bad_lines", "short_rows", "long_rows", action.alias("action"))


def _rejected(feed: str, raw: DataFrame) -> DataFrame:
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(kind).alias("expected_type"),
                 (clean_text(c).isNotNull() & PARSERS[kind](c).isNull()).alias("rejected"))
        for kind, fields in TYPED_FIELDS.items() for c in fields if c in FEED_COLUMNS[feed]]
    found = F.explode(F.filter(F.array(*cells), lambda cell: cell["rejected"])).alias("cell")
    return raw.select(F.lit(feed).alias("feed"), "_source_file_name", "_source_file_row_number", found).select(
        "feed", "_source_file_name", "_source_file_row_number", "cell.column_name", "cell.value", "cell.expected_type")


def rejected_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every delivered value that isn't blank and yet has no meaning as its field's type, with its file and row.

    Each raw table is read once; nothing is shuffled.
    """
    return reduce(DataFrame.unionByName, [_rejected(feed, rows) for feed, rows in raw.items()])
