"""Incremental refresh of the gold tables, one refresh point at a time.

A refresh point is a UTC load date; at point ``p`` the raw feeds hold exactly the rows
loaded by the end of ``p``. Each refresh:

1. recomputes the dimensions and merges only keys that are new or whose ``_row_hash``
   changed (nothing is deleted; renumbered version keys stay);
2. computes the facts against the *stored* dimensions and merges only rows loaded after
   the stored high-water mark, plus rows stored on the unknown member, which are retried
   so that a late dimension repairs them;
3. appends calendar days after the stored maximum;
4. runs the error-severity tests of the new tables and publishes them only if all pass.

Merges keep ``_inserted_at`` and restamp ``_updated_at``. Each merged table becomes a new
version, so replaying a refresh point changes nothing. Facts are stored by date, and only
the dates that a refresh touches are written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.asof import hot_keys
from quayside.operators.history import scd2_from_snapshots
from quayside.operators.merge import changed_rows, high_water_mark, merge_upsert
from quayside.plans import constraints, current, facts, staging
from quayside.plans.dimensions import UNKNOWN_KEY
from quayside.plans.history import CUSTOMER_HISTORY_COLUMNS
from quayside.plans.store import MERGE_ACTION, TableStore
from quayside.plans.warehouse import GOLD_KEYS, GOLD_TABLES, Warehouse, utc_now
from quayside.session import apply_settings, concurrently, new_run_dir

DIMENSIONS = ["dim_customer", "dim_product", "dim_location"]
FACTS = ["fct_order_lines", "fct_orders", "fct_inventory_snapshot"]
# Columns that put a stored fact on the unknown member, so it is retried next refresh.
UNKNOWN_COLUMNS = {
    "fct_order_lines": ["customer_key", "product_key"],
    "fct_orders": ["customer_key"],
    "fct_inventory_snapshot": ["product_key"],
}
FEEDS = ["customers", "products", "order_headers", "order_lines", "inventory"]
# The dimensions that each fact refers to, and the feeds that a fact or dimension is computed from.
REFERS_TO = {
    "fct_order_lines": ["dim_customer", "dim_product", "dim_date"],
    "fct_orders": ["dim_customer", "dim_date"],
    "fct_inventory_snapshot": ["dim_product", "dim_location", "dim_date"],
}
COMPUTED_FROM = {
    "dim_customer": ["customers"], "dim_product": ["products"], "dim_location": ["inventory"], "dim_date": [],
    "fct_order_lines": ["order_headers", "order_lines"], "fct_orders": ["order_headers", "order_lines"],
    "fct_inventory_snapshot": ["inventory"],
}


def refresh_points(raw: dict[str, DataFrame], feeds: Sequence[str] = FEEDS) -> list[dt.date]:
    """Distinct UTC load dates over the given feeds, in order (a short list: one per load day)."""
    dates = None
    for f in feeds:
        d = raw[f].select(F.to_date("_loaded_at").alias("d")).distinct()
        dates = d if dates is None else dates.union(d)
    return [r.d for r in dates.distinct().orderBy("d").collect()]


@dataclass
class MergeCount:
    """What one merge wrote. ``actions`` reads the merged version lazily: counting runs only
    when a report asks for it, and all merges of a run are counted in one job."""

    refresh_date: dt.date
    table_name: str
    actions: DataFrame | None = None

    def counted(self) -> DataFrame:
        if self.actions is None:
            spark = SparkSession.getActiveSession()
            return spark.createDataFrame([(self.refresh_date, self.table_name, 0, 0)], REPORT_SCHEMA)
        return self.actions.agg(
            F.count_if(F.col(MERGE_ACTION) == "insert").alias("rows_inserted"),
            F.count_if(F.col(MERGE_ACTION) == "update").alias("rows_updated"),
        ).select(F.lit(self.refresh_date).alias("refresh_date"), F.lit(self.table_name).alias("table_name"),
                 "rows_inserted", "rows_updated")

    @property
    def rows_inserted(self) -> int:
        return self.counted().collect()[0].rows_inserted

    @property
    def rows_updated(self) -> int:
        return self.counted().collect()[0].rows_updated


REPORT_SCHEMA = "refresh_date date, table_name string, rows_inserted bigint, rows_updated bigint"


def _merge_and_store(store: TableStore, name: str, delta: DataFrame, at: dt.datetime,
                     point: dt.date) -> MergeCount:
    return MergeCount(point, name, store.merge(name, delta, GOLD_KEYS[name], at).select(MERGE_ACTION))


def _fact_delta(name: str, computed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Fact rows loaded after the stored high-water mark, or stored on the unknown member."""
    if stored is None:
        return computed
    key = GOLD_KEYS[name][0]
    mark = high_water_mark(stored)
    unknown = F.lit(False)
    for c in UNKNOWN_COLUMNS[name]:
        unknown = unknown | (F.col(c) == UNKNOWN_KEY)
    retry = stored.filter(unknown).select(F.col(key).alias("__retry_key"))
    flagged = computed.crossJoin(F.broadcast(mark)).join(
        retry, computed[key] == retry["__retry_key"], "left")
    return flagged.filter(
        (F.col("_source_loaded_at") > F.col("__high_water")) | F.col("__retry_key").isNotNull()
    ).drop("__high_water", "__retry_key")


def refresh_dimensions(w: Warehouse, store: TableStore, point: dt.date,
                       names: Sequence[str] = DIMENSIONS) -> list[MergeCount]:
    """Merge the dimensions computed by ``w`` (the models at ``point``) into the store."""
    at = w.at
    deltas = {name: changed_rows(w.gold(name), store.read(name), GOLD_KEYS[name]) for name in names}
    return concurrently([
        (lambda n=name: _merge_and_store(store, n, deltas[n], at, point)) for name in names
    ])


def refresh_calendar(spark: SparkSession, store: TableStore, point: dt.date, at: dt.datetime) -> MergeCount:
    """Append calendar days after the stored maximum.

    The calendar's range is fixed, so once this store holds it a refresh adds nothing.
    """
    if store.has("dim_date") and store.holds_fixed_calendar:
        return MergeCount(point, "dim_date")
    computed = Warehouse(spark, {}, at=at).dim_date
    stored = store.read("dim_date")
    store.holds_fixed_calendar = True
    if stored is not None:
        newest = stored.agg(F.max("date_day").alias("__max_day"))
        computed = computed.crossJoin(F.broadcast(newest)).filter(
            F.col("__max_day").isNull() | (F.col("date_day") > F.col("__max_day"))).drop("__max_day")
    return _merge_and_store(store, "dim_date", computed, at, point)


def refresh_facts(w: Warehouse, store: TableStore, point: dt.date) -> list[MergeCount]:
    """Merge the facts computed at ``point`` against the stored dimensions."""
    at = w.at
    w = w.with_stored({n: store.read(n) for n in DIMENSIONS if store.has(n)})
    out = []
    for name in FACTS:
        delta = _fact_delta(name, w.gold(name), store.read(name))
        out.append(_merge_and_store(store, name, delta, at, point))
    return out


def _retry_keys(stored: DataFrame, name: str) -> DataFrame:
    unknown = F.lit(False)
    for c in UNKNOWN_COLUMNS[name]:
        unknown = unknown | (F.col(c) == UNKNOWN_KEY)
    return stored.filter(unknown).select(GOLD_KEYS[name][0])


def _keys(*parts: DataFrame) -> DataFrame:
    out = reduce(DataFrame.union, parts)
    return out.filter(F.col(out.columns[0]).isNotNull()).distinct()


def touched_records(w: Warehouse, store: TableStore, point: dt.date,
                    tables: Sequence[str] = GOLD_TABLES) -> dict[str, DataFrame]:
    """Store the current lines, order headers and stock rows that the facts of ``point`` are computed from.

    A fact can only change if one of its own rows arrived on ``point``, or if it is stored on the
    unknown member. Only the delivered rows of those records are reduced to their latest version;
    an order counts with all its lines. A fact that isn't stored yet needs all records. Records that
    no fact among ``tables`` is computed from are left out.
    """
    headers, lines, stock = w.stg_order_headers, w.stg_order_lines, w.stg_inventory
    new_headers, new_lines, new_stock = (rows.filter(F.col("_loaded_at") >= F.lit(point).cast("timestamp"))
                                         for rows in (headers, lines, stock))
    work = f"{store.root}/touched/{point}-{uuid.uuid4().hex[:8]}"

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return w.spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    def sales() -> dict[str, DataFrame]:
        stored = {name: store.read(name) for name in ("fct_order_lines", "fct_orders") if name in tables}
        complete = all(rows is not None for rows in stored.values())
        if not complete:
            lines_now, headers_now = lines, headers
            order_ids = headers.select("order_id").distinct()
        else:
            changed = [new_headers.select("order_id")]
            if "fct_orders" in stored:
                changed += [new_lines.select("order_id"), _retry_keys(stored["fct_orders"], "fct_orders")]
            order_ids = kept("order_ids", _keys(*changed))
            line_ids = [lines.join(order_ids, "order_id", "left_semi").select("order_line_id")]
            if "fct_order_lines" in stored:
                line_ids += [new_lines.select("order_line_id"), _retry_keys(stored["fct_order_lines"], "fct_order_lines")]
            lines_now = lines.join(_keys(*line_ids), "order_line_id", "left_semi")
        lines_now = kept("lines", current.latest_version(lines_now, "order_line_id", facts.LINE_INPUTS))
        if complete:
            needed = [order_ids, lines_now.select("order_id")] if "fct_order_lines" in stored else [order_ids]
            headers_now = headers.join(_keys(*needed), "order_id", "left_semi")
        headers_now = kept("orders", current.latest_version(headers_now, "order_id", facts.HEADER_INPUTS))
        return {"lines": lines_now, "orders": headers_now,
                "whole_orders": headers_now.join(order_ids, "order_id", "left_semi")}

    def stock_rows() -> dict[str, DataFrame]:
        stored = store.read("fct_inventory_snapshot")
        rows = stock
        if stored is not None:
            ids = kept("stock_ids", _keys(new_stock.select(current.inventory_snapshot_id().alias("inventory_snapshot_id")),
                                          _retry_keys(stored, "fct_inventory_snapshot")))
            # An id begins with its date: only rows of the few dates concerned are compared by id.
            dates = ids.select(F.substring_index("inventory_snapshot_id", "~", 1).alias("date")).distinct()
            rows = stock.join(F.broadcast(dates), F.date_format("snapshot_date", "yyyy-MM-dd") == F.col("date"), "left_semi")
            rows = rows.withColumn("inventory_snapshot_id", current.inventory_snapshot_id()).join(
                ids, "inventory_snapshot_id", "left_semi").select(*stock.columns)
        return {"stock": kept("stock", current.inventory_current(rows))}

    needed = [sales] if {"fct_order_lines", "fct_orders"} & set(tables) else []
    found = concurrently([*needed, *([stock_rows] if "fct_inventory_snapshot" in tables else [])])
    return {name: rows for part in found for name, rows in part.items()}


def refresh_touched_facts(store: TableStore, point: dt.date, at: dt.datetime,
                          touched: dict[str, DataFrame], tables: Sequence[str] = GOLD_TABLES) -> list[MergeCount]:
    """Merge the facts of the ``touched`` records against the stored dimensions.

    The high-water and retry filter selects exactly the rows that a full recomputation would merge.
    """
    customers, products = store.read("dim_customer"), store.read("dim_product")

    def computed(name: str) -> DataFrame:
        if name == "fct_inventory_snapshot":
            stock = touched["stock"]
            return facts.fct_inventory_snapshot(stock, products, at, hot_products=hot_keys(stock, "product_id"))
        lines, orders = touched["lines"], touched["orders"]
        hot_customers = hot_keys(orders, "customer_id")
        if name == "fct_order_lines":
            return facts.fct_order_lines(lines, orders, customers, products, at, hot_customers=hot_customers,
                                         hot_products=hot_keys(lines, "product_id"))
        return facts.fct_orders(touched["whole_orders"], lines, customers, at, hot_customers=hot_customers)

    return concurrently([
        (lambda n=name: _merge_and_store(store, n, _fact_delta(n, computed(n), store.read(n)), at, point))
        for name in FACTS if name in tables
    ])


def merge_refresh(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, point: dt.date,
                  at: dt.datetime, touched_only: bool = True,
                  staged: dict[str, DataFrame] | None = None,
                  tables: Sequence[str] = GOLD_TABLES) -> list[MergeCount]:
    """Merge the changes of one refresh into ``store``: dimensions, calendar, then facts against the stored dimensions.

    By default only facts of touched records are computed (``touched_only``); otherwise every
    fact is computed from all rows loaded by ``point``. Both merge the same rows. ``staged``
    holds the feeds' staged rows if they are stored already. With ``touched_only``, the refresh can be
    limited to some ``tables``: facts with all dimensions that they refer to.
    """
    w = Warehouse(spark, raw, at=at, loaded_through=point, staged=staged)
    if not touched_only:
        return [*refresh_dimensions(w, store, point), refresh_calendar(spark, store, point, at),
                *refresh_facts(w, store, point)]
    dimensions, calendar, touched = concurrently([
        lambda: refresh_dimensions(w, store, point, [name for name in DIMENSIONS if name in tables]),
        lambda: refresh_calendar(spark, store, point, at),
        lambda: touched_records(w, store, point, tables)])
    return [*dimensions, calendar, *refresh_touched_facts(store, point, at, touched, tables)]


def apply_refresh(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore,
                  point: dt.date, at: dt.datetime | None = None, touched_only: bool = True,
                  enforce: bool = True, staged: dict[str, DataFrame] | None = None,
                  tables: Sequence[str] = GOLD_TABLES) -> list[MergeCount]:
    """Merge one refresh, test the new tables and publish them.

    The new tables stay unpublished until they pass their error-severity tests. If one
    fails, ``ConstraintFailure`` is raised and the store keeps the tables it had; apply the
    corrected ``point`` again before any later one. ``enforce=False`` skips the tests.
    """
    at = at or utc_now()
    draft = store.draft()
    counts = merge_refresh(spark, raw, draft, point, at, touched_only, staged, tables)
    if enforce:
        _test(spark, raw, draft, at, tables)
    store.publish(draft)
    return counts


def _test(spark: SparkSession, raw: dict[str, DataFrame], draft: TableStore, at: dt.datetime, tables: Sequence[str]) -> None:
    """Raise ``ConstraintFailure`` if a table of ``draft`` fails an error-severity test."""
    models = Warehouse(spark, raw, at=at, stored={name: draft.read(name) for name in tables})
    constraints.enforce(constraints.constraint_report(models, tables))


def stage_by_load_day(spark: SparkSession, raw: dict[str, DataFrame], folder: str,
                      feeds: Sequence[str] = FEEDS) -> dict[str, DataFrame]:
    """Write the staged rows of ``feeds`` once, in one folder per load day, so that each refresh reads only what it needs."""

    def stage(feed: str) -> DataFrame:
        rows = staging.STAGING[feed](raw[feed])
        days = rows.withColumn("__day", F.to_date("_loaded_at")).hint("rebalance", F.col("__day"))
        days.write.partitionBy("__day").parquet(f"{folder}/{feed}")
        return spark.read.parquet(f"{folder}/{feed}").select(*rows.columns)

    return dict(zip(feeds, concurrently([(lambda f=feed: stage(f)) for feed in feeds])))


def run_refreshes(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore | None = None,
                  points: Sequence[dt.date] | None = None, touched_only: bool = True,
                  tables: Sequence[str] = GOLD_TABLES) -> tuple[TableStore, list[MergeCount]]:
    """Apply every refresh point in order, to all gold tables or to ``tables``; return the store and what each merge wrote.

    The tables of a refresh are tested while the next one is merged. Each is published only once its own
    tests have passed; if one fails, the store keeps the tables of the refresh before it.
    """
    apply_settings(spark)
    store = store or TableStore(spark, label="incremental")
    points = refresh_points(raw) if points is None else points
    feeds = [feed for feed in FEEDS if any(feed in COMPUTED_FROM[name] for name in tables)]
    staged = stage_by_load_day(spark, raw, new_run_dir(spark, "staged"), feeds)
    counts: list[MergeCount] = []
    draft, publishing = store, None

    def publish(tested: TableStore, at: dt.datetime) -> None:
        _test(spark, raw, tested, at, tables)
        store.publish(tested)

    with ThreadPoolExecutor(max_workers=1) as pool:
        for point in points:
            at, draft = utc_now(), draft.draft()
            counts.extend(merge_refresh(spark, raw, draft, point, at, touched_only, staged, tables))
            if publishing:
                publishing.result()
            publishing = pool.submit(publish, draft, at)
        if publishing:
            publishing.result()
    return store, counts


def merge_report(spark: SparkSession, counts: Sequence[MergeCount]) -> DataFrame:
    """``(refresh_date, table_name, rows_inserted, rows_updated)`` per refresh and table."""
    parts = [c.counted() for c in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("refresh_date").cast("date"), "table_name",
                      F.col("rows_inserted").cast("bigint"), F.col("rows_updated").cast("bigint")
                      ).orderBy("refresh_date", "table_name")


def run_dimension_refreshes(spark: SparkSession, raw: dict[str, DataFrame], name: str, feed: str) -> DataFrame:
    """Merge one dimension at every load date of its own feed; return the stored dimension."""
    store = TableStore(spark, label=f"incremental-{name}")
    for point in refresh_points(raw, [feed]):
        refresh_dimensions(Warehouse(spark, raw, at=utc_now(), loaded_through=point), store, point, [name])
    return store.read(name)


# Comparisons between the last two refresh points -------------------------------------------
def last_two_points(raw: dict[str, DataFrame]) -> tuple[dt.date, dt.date]:
    points = refresh_points(raw)
    if len(points) < 2:
        raise ValueError("need at least two refresh points")
    return points[-2], points[-1]


def dimension_changed_rows(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys new at the last point, or whose content changed since the one before."""
    q, p = last_two_points(raw)
    before, after = Warehouse(spark, raw, loaded_through=q), Warehouse(spark, raw, loaded_through=p)
    parts = []
    for dim, key, label in [("dim_customer", "customer_key", "customer"), ("dim_product", "product_key", "product")]:
        new = after.gold(dim).select(F.col(key).alias("record_key"), F.col("_row_hash").alias("__new"))
        old = before.gold(dim).select(F.col(key).alias("record_key"), F.col("_row_hash").alias("__old"))
        joined = new.join(old, "record_key", "left")
        change = F.when(F.col("__old").isNull(), F.lit("new")).when(
            F.col("__old") != F.col("__new"), F.lit("changed"))
        parts.append(joined.select(F.lit(label).alias("dimension"), "record_key", change.alias("change"))
                     .filter(F.col("change").isNotNull()))
    return parts[0].unionByName(parts[1])


def fact_high_water_delta(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Line fact rows at the last point loaded strictly after the previous point's maximum."""
    q, p = last_two_points(raw)
    before = Warehouse(spark, raw, loaded_through=q).fct_order_lines
    after = Warehouse(spark, raw, loaded_through=p).fct_order_lines
    mark = high_water_mark(before).withColumnRenamed("__high_water", "high_water_mark")
    return after.select("order_line_id", "_source_loaded_at").crossJoin(F.broadcast(mark)).filter(
        F.col("_source_loaded_at") > F.col("high_water_mark"))


def unknown_member_repair(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Lines on the unknown member at the previous point, with their keys at the last point."""
    q, p = last_two_points(raw)
    before = Warehouse(spark, raw, loaded_through=q).fct_order_lines
    after = Warehouse(spark, raw, loaded_through=p).fct_order_lines
    old = before.filter((F.col("customer_key") == UNKNOWN_KEY) | (F.col("product_key") == UNKNOWN_KEY)).select(
        "order_line_id", F.col("customer_key").alias("old_customer_key"),
        F.col("product_key").alias("old_product_key"))
    new = after.select("order_line_id", F.col("customer_key").alias("new_customer_key"),
                       F.col("product_key").alias("new_product_key"))
    resolved = (F.col("new_customer_key") != UNKNOWN_KEY) & (F.col("new_product_key") != UNKNOWN_KEY)
    return old.join(new, "order_line_id", "inner").select(
        "order_line_id", "old_customer_key", "old_product_key", "new_customer_key", "new_product_key",
        resolved.alias("resolved"))


def merge_upsert_orders(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Upsert the last point's new orders into the previous point's stored order fact.

    The target is stamped at the end of the previous point, the delta at the end of the
    last one; matched keys keep the target's ``_inserted_at``.
    """
    q, p = last_two_points(raw)
    stamp_a = dt.datetime.combine(q + dt.timedelta(days=1), dt.time())
    stamp_b = dt.datetime.combine(p + dt.timedelta(days=1), dt.time())
    store = TableStore(spark, label="merge-orders")
    target = store.write("fct_orders", Warehouse(spark, raw, at=stamp_a, loaded_through=q).fct_orders)
    computed = Warehouse(spark, raw, at=stamp_b, loaded_through=p).fct_orders
    mark = high_water_mark(target)
    delta = computed.crossJoin(F.broadcast(mark)).filter(
        F.col("_source_loaded_at") > F.col("__high_water")).drop("__high_water")
    merged = merge_upsert(target, delta, ["order_id"], stamp_b).drop(MERGE_ACTION)
    return store.write("fct_orders", merged)


def incremental_customers_history(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Customer history refreshed by recomputing only the keys the last load date touches.

    The history before the last load date is stored first. Keys present in the last
    date's rows are recomputed from all their rows; every other key keeps its stored
    versions and only has its deletion flag re-evaluated against the new latest delivery.
    """
    from quayside.plans.staging import stg_customers

    points = refresh_points(raw, ["customers"])
    last = points[-1]
    stg_all = stg_customers(raw["customers"])
    loaded_day = F.to_date("_loaded_at")
    store = TableStore(spark, label="customers-history")
    before = store.write(
        "customers_history",
        scd2_from_snapshots(stg_all.filter(loaded_day < F.lit(last)), "customer_id", "customer_version_id")
        .select(*CUSTOMER_HISTORY_COLUMNS),
    )
    arriving = stg_all.filter((loaded_day == F.lit(last)) & F.col("customer_id").isNotNull())
    touched = arriving.select("customer_id").distinct()
    latest = before.agg(F.max("last_seen_delivery_date").alias("__old")).crossJoin(
        arriving.agg(F.max("delivery_date").alias("__new"))
    ).select(F.greatest("__old", "__new").alias("__latest_delivery"))
    recomputed = scd2_from_snapshots(
        stg_all.join(touched, "customer_id", "left_semi"), "customer_id", "customer_version_id",
        latest_delivery=latest,
    ).select(*CUSTOMER_HISTORY_COLUMNS)
    kept = before.join(touched, "customer_id", "left_anti").crossJoin(F.broadcast(latest))
    kept = kept.withColumn(
        "is_deleted_in_source",
        F.col("is_current") & F.coalesce(F.col("last_seen_delivery_date") < F.col("__latest_delivery"), F.lit(False)),
    ).select(*CUSTOMER_HISTORY_COLUMNS)
    return store.write("customers_history", kept.unionByName(recomputed))


def drift(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Line facts whose keys or money differ between the incremental store and a full rebuild."""
    compared = ["customer_key", "product_key", "order_id", "net_amount", "cost_amount"]
    a = full.select("order_line_id", *[F.col(c).alias(f"{c}_full") for c in compared],
                    F.lit(True).alias("__in_full"))
    b = incremental.select("order_line_id", *[F.col(c).alias(f"{c}_incremental") for c in compared],
                           F.lit(True).alias("__in_inc"))
    joined = a.join(b, "order_line_id", "full_outer")
    differs = F.col("__in_full").isNull() | F.col("__in_inc").isNull()
    for c in compared:
        differs = differs | ~F.col(f"{c}_full").eqNullSafe(F.col(f"{c}_incremental"))
    cols = ["order_line_id"]
    for c in compared:
        cols += [f"{c}_full", f"{c}_incremental"]
    return joined.filter(differs).select(*cols)
