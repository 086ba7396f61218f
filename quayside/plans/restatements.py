"""How later deliveries change net sales that were already reported for a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEFORE_ALL = "0001-01-01"
# Which delivered row is the current version of a record: the greatest in these columns, NULL being the least.
VERSION_ORDER = ["updated_at", "_loaded_at", "_source_file_row_number", "_source_file_name"]


def states_by_load_day(staged: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The current version of each record after every load day that brought it: ``since`` that day, up to ``until``.

    Rows of a day are reduced to the latest before they are shuffled, so a record has at most one
    row per load day, however often it was sent.
    """
    ranked = F.struct(*VERSION_ORDER, F.struct(*columns).alias("row"))
    daily = staged.filter(F.col(key).isNotNull()).groupBy(key, F.to_date("_loaded_at").alias("since")).agg(
        F.max(ranked).alias("latest"))
    in_order = Window.partitionBy(key).orderBy("since")
    return daily.select(
        key, "since", F.lead("since").over(in_order).alias("until"),
        F.max("latest").over(in_order.rowsBetween(Window.unboundedPreceding, 0))["row"].alias("row"),
    ).select(key, "since", "until", *[F.col("row")[c].alias(c) for c in columns])


def _line_states(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Day, cancellation and net sales of every line from each load day that may have changed them."""
    orders = states_by_load_day(headers, "order_id", ["ordered_at", "order_status"])
    first = orders.groupBy("order_id").agg(F.min("since").alias("until"))
    # Before its header arrives an order is known by its lines alone.
    not_yet = first.select("order_id", F.lit(BEFORE_ALL).cast("date").alias("since"), "until",
                           F.lit(None).cast("timestamp_ntz").alias("ordered_at"),
                           F.lit(None).cast("string").alias("order_status"))
    o = orders.unionByName(not_yet).alias("o")
    n = states_by_load_day(lines, "order_line_id", ["order_id", "line_total_amount"]).alias("n")
    overlap = (F.col("n.order_id") == F.col("o.order_id")) & (
        F.col("o.until").isNull() | (F.col("n.since") < F.col("o.until"))) & (
        F.col("n.until").isNull() | (F.col("o.since") < F.col("n.until")))
    cancelled = F.coalesce(F.col("o.order_status") == "CANCELLED", F.lit(False))
    return n.join(o, overlap, "left").select(
        "order_line_id", F.greatest("n.since", "o.since").alias("since"),
        F.struct(
            F.to_date("o.ordered_at").alias("order_date"), cancelled.alias("is_cancelled"),
            F.when(cancelled, F.lit(0)).otherwise(F.coalesce("line_total_amount", F.lit(0))).alias("sales"),
        ).alias("state"))


def sales_restatements(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per load day and order date: net sales reported before and after, and what made the difference.

    ``lines`` and ``headers`` are staged rows. A line counts as added when it is new, as cancelled when
    its cancellation changed, and else as corrected, also when it moved to another day. Each line
    is followed through its own few versions, so the work grows with the rows delivered and not with
    the number of load days times all lines.
    """
    previous = F.lag("state").over(Window.partitionBy("order_line_id").orderBy("since"))
    steps = _line_states(lines, headers).withColumn("previous", previous)
    kind = F.when(F.col("previous").isNull(), "added").when(
        F.col("previous.is_cancelled") != F.col("state.is_cancelled"), "cancelled").otherwise("corrected")

    def entry(state: str, sign: int):
        return F.struct(F.col(f"{state}.order_date").alias("order_date"), F.lit(sign).alias("lines"),
                        (F.col(f"{state}.sales") * sign).cast("decimal(13,2)").alias("amount"))

    entries = F.when(F.col("previous").isNull(), F.array(entry("state", 1))).otherwise(
        F.array(entry("previous", -1), entry("state", 1)))
    kinds = ["added", "cancelled", "corrected"]
    moved = steps.select(F.col("since").alias("refresh_date"), kind.alias("kind"), F.explode(entries).alias("e"))
    day = ["refresh_date", "order_date"]
    changes = moved.groupBy("refresh_date", F.col("e.order_date").alias("order_date")).agg(
        F.sum("e.lines").alias("lines"),
        *[F.sum(F.when(F.col("kind") == k, F.col("e.amount")).otherwise(F.lit(0))).cast("decimal(22,2)").alias(k)
          for k in kinds])
    # From here on there is one row per load day and order date, also for days without a change.
    loads = lines.select(F.to_date("_loaded_at").alias("d")).union(headers.select(F.to_date("_loaded_at"))).distinct()
    every_load = F.broadcast(loads.agg(F.collect_set("d").alias("loads")))
    unchanged = changes.select("order_date").distinct().crossJoin(every_load).select(
        F.explode("loads").alias("refresh_date"), "order_date", F.lit(0).cast("bigint").alias("lines"),
        *[F.lit(0).cast("decimal(22,2)").alias(k) for k in kinds])
    listed = changes.unionByName(unchanged).groupBy(*day).agg(*[F.sum(c).alias(c) for c in ["lines", *kinds]])
    so_far = Window.partitionBy("order_date").orderBy("refresh_date").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("added") + F.col("cancelled") + F.col("corrected")
    reported = listed.withColumns({
        "change": change, "lines_after": F.sum("lines").over(so_far), "net_after": F.sum(change).over(so_far)})
    held = (F.col("lines_after") > 0) | (F.col("lines_after") - F.col("lines") > 0)
    amounts = {"net_before": F.col("net_after") - F.col("change"), **{c: F.col(c) for c in [*kinds, "net_after"]}}
    return reported.filter(held).select(*day, *[a.cast("decimal(22,2)").alias(c) for c, a in amounts.items()])
