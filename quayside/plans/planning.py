"""Reports for those who buy, ship and plan: stock cover, open shipments and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COVER_DAYS = 7


def stock_cover(lines: DataFrame, stock: DataFrame, days: int = COVER_DAYS) -> DataFrame:
    """How many days the available stock of each product lasts at the sales pace of the last ``days``.

    The last day is that of the latest stock snapshot. A product with stock but no sales has a
    NULL cover, and a sold-out one still on sale a cover of 0. Stock and sales are stacked and
    summed in one shuffle, so a product that holds a large share of them costs no more than others.
    """
    newest = F.broadcast(stock.agg(F.max("snapshot_date").alias("__day")))
    in_stock = stock.join(newest, F.col("snapshot_date") == F.col("__day")).select(
        "product_id", F.col("available_qty").alias("available"), F.lit(0).cast("bigint").alias("sold"))
    active = lines.filter(~F.col("is_cancelled")).select("product_id", "order_date", "quantity")
    sold = active.join(
        newest, (F.col("order_date") <= F.col("__day")) & (F.col("order_date") > F.date_sub("__day", days))
    ).select("product_id", F.lit(0).cast("bigint").alias("available"), F.col("quantity").alias("sold"))
    totals = in_stock.unionByName(sold).filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.coalesce("available", F.lit(0))).alias("available_qty"),
        F.sum(F.coalesce("sold", F.lit(0))).alias("units_sold"),
    )
    pace = F.col("units_sold").cast("double") / F.lit(float(days))
    return totals.withColumn(
        "days_of_cover", F.when(F.col("units_sold") > 0, F.col("available_qty").cast("double") / pace)
    ).orderBy(F.col("days_of_cover").asc_nulls_last(), "product_id")


def shipping_backlog(lines: DataFrame, parcels: DataFrame) -> DataFrame:
    """Order lines whose shipped units differ from the units due.

    A cancelled line is due nothing. ``units_open`` is negative when too much was sent, and NULL
    when the ordered quantity is unknown. Parcels for a line that isn't known, or for none, are
    listed as a line that is due nothing.
    """
    sent = parcels.groupBy(F.col("order_line_id").alias("__line")).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("__shipped"),
        F.max(F.when(F.col("quantity") > 0, F.col("fulfilled_at"))).alias("last_shipped_at"),
    )
    ordered = lines.select("order_line_id", "order_id", "product_id", "order_date", "is_cancelled", "quantity")
    known = F.col("order_line_id").isNotNull()
    due = F.when(~known | F.col("is_cancelled"), F.lit(0)).otherwise(F.col("quantity"))
    joined = ordered.join(sent, F.col("order_line_id") == F.col("__line"), "full").select(
        F.coalesce("order_line_id", "__line").alias("order_line_id"), "order_id", "product_id", "order_date",
        "is_cancelled", due.cast("bigint").alias("units_due"),
        F.coalesce("__shipped", F.lit(0)).cast("bigint").alias("units_shipped"), "last_shipped_at",
    ).withColumn("units_open", F.col("units_due") - F.col("units_shipped"))
    return joined.filter(F.col("units_open").isNull() | (F.col("units_open") != 0)).select(
        "order_line_id", "order_id", "product_id", "order_date", "is_cancelled", "units_due", "units_shipped",
        "units_open", "last_shipped_at")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a week, how many order again in each later week.

    Orders are first summed by customer and week, so a customer's history is at most one row a
    week. Weeks in which none of a cohort ordered are listed with zeros, up to the latest order.
    """
    weekly = orders.filter(
        ~F.col("is_cancelled") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).groupBy("customer_id", F.to_date(F.date_trunc("week", "order_date")).alias("week")).agg(
        F.sum(F.coalesce("lines_net_amount", F.lit(0))).alias("net"))
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    active = weekly.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active"), F.sum("net").alias("net"))
    # From here on there is one row per pair of weeks, however many customers there are.
    by_week = Window.partitionBy("cohort_week").orderBy("week")
    after_last = F.date_add(F.max("week").over(Window.partitionBy()), 7)
    spans = active.withColumns({
        "cohort_customers": F.first("active").over(by_week),
        "next_week": F.coalesce(F.lead("week").over(by_week), after_last),
    })
    weeks = F.sequence("week", F.date_sub("next_week", 7), F.expr("INTERVAL 7 DAYS"))
    listed = spans.withColumn("listed", F.explode(weeks))
    ordered = F.col("listed") == F.col("week")
    active_customers = F.when(ordered, F.col("active")).otherwise(F.lit(0)).cast("bigint")
    return listed.select(
        "cohort_week", (F.datediff("listed", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "cohort_customers", active_customers.alias("active_customers"),
        (active_customers.cast("double") / F.col("cohort_customers")).alias("retention"),
        F.when(ordered, F.col("net")).otherwise(F.lit(0)).cast("decimal(32,2)").alias("net_sales"),
    )


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct products of every order that isn't cancelled."""
    return lines.filter(
        ~F.col("is_cancelled") & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).select("order_id", "product_id").distinct()


def products_bought_together(bought: DataFrame) -> DataFrame:
    """For each pair of products of ``baskets``: orders that hold both, and how much more often than by chance.

    Pairs are made within one order only and are counted before they are shuffled. ``lift`` is 1 for two
    products that meet as often as their own shares of the orders suggest.
    """
    pairs = bought.withColumnRenamed("product_id", "product_a").join(
        bought.withColumnRenamed("product_id", "product_b"), "order_id"
    ).filter(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = F.broadcast(bought.agg(F.countDistinct("order_id").alias("total")))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(
        orders.toDF("product_b", "orders_b"), "product_b"
    ).crossJoin(total).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("total") / expected).alias("lift"))


def reconcile_stock_to_sales(stock: DataFrame, parcels: DataFrame, lines: DataFrame) -> DataFrame:
    """Per stock row: the change since the previous snapshot, the units sent since then, and what they don't explain.

    ``stock``, ``parcels`` and ``lines`` are current rows. Parcels without a place, product or date, and
    those before the first or after the last snapshot, are listed per location and product without a
    date, so that all units sent appear once. Parcels are summed by day first, so a location and product
    have at most two rows per day, however many parcels were sent.
    """
    sent = parcels.join(lines.select("order_line_id", "product_id"), "order_line_id", "left").groupBy(
        "location_id", "product_id", F.to_date("fulfilled_at").alias("day")
    ).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    counted = stock.select("location_id", "product_id", F.col("snapshot_date").alias("day"),
                           F.col("on_hand_qty").alias("on_hand"), F.lit(True).alias("is_stock"))
    place = Window.partitionBy("location_id", "product_id")
    snapshot = F.when(F.col("is_stock"), F.col("day"))
    # Rows of the same day are part of the frame, so a parcel counts in that day's snapshot.
    following = place.orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    dated = counted.unionByName(sent, allowMissingColumns=True).withColumns({
        "next": F.min(snapshot).over(following), "first": F.min(snapshot).over(place)})
    explained_by = F.when(F.col("is_stock"), F.col("day")).when(
        F.col("day").isNotNull() & (F.col("next") > F.col("first")), F.col("next"))
    rows = dated.groupBy("location_id", "product_id", explained_by.alias("snapshot_date")).agg(
        F.max("on_hand").alias("on_hand"), F.sum(F.coalesce("units", F.lit(0))).alias("units_shipped"))
    # The row without a date comes first and has no stock, so the first snapshot has none before it.
    earlier = F.lag("on_hand").over(place.orderBy(F.col("snapshot_date").asc_nulls_first()))
    return rows.withColumn("on_hand_previous", earlier).select(
        "snapshot_date", "location_id", "product_id", "on_hand", "on_hand_previous", "units_shipped",
        (F.col("on_hand") - F.col("on_hand_previous") + F.col("units_shipped")).alias("unexplained"))
