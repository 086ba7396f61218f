"""The warehouse model graph: raw feeds to staging, current state, history, dimensions and facts.

``Warehouse`` exposes each model as a lazily built DataFrame. Nothing runs until an
action; Catalyst plans each requested output as one query, pruning the columns and
layers it does not need. A ``loaded_through`` date restricts every feed to the rows
loaded by the end of that UTC date, which is how a past refresh point is rebuilt.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.asof import hot_keys
from quayside.plans import current, dimensions, facts, history, staging
from quayside.session import concurrently, new_run_dir
from quayside.sources.feeds import read_raw

GOLD_TABLES = [
    "dim_customer", "dim_product", "dim_location", "dim_date", "fct_order_lines",
    "fct_orders", "fct_inventory_snapshot",
]
# Models built by joins, windows or aggregations: worth writing once when a job reads them
# many times. Staging models are typed projections of the raw scans; writing them would
# copy the whole input, so jobs recompute them with only the columns each use needs.
CURRENT_STATE = ["orders_current", "order_lines_current", "inventory_current"]
HISTORIES = ["customers_history", "products_history"]
DIMENSIONS = ["dim_customer", "dim_product", "dim_location", "dim_date"]
FACTS = ["fct_order_lines", "fct_orders", "fct_inventory_snapshot"]
# Each layer builds only on those before it.
MODEL_LAYERS = [[*CURRENT_STATE, *HISTORIES], DIMENSIONS, FACTS]
DERIVED_MODELS = frozenset(name for layer in MODEL_LAYERS for name in layer)
GOLD_KEYS = {
    "dim_customer": ["customer_key"],
    "dim_product": ["product_key"],
    "dim_location": ["location_id"],
    "dim_date": ["date_day"],
    "fct_order_lines": ["order_line_id"],
    "fct_orders": ["order_id"],
    "fct_inventory_snapshot": ["inventory_snapshot_id"],
}
# Facts are stored by date, so that a refresh rewrites only the dates it touches.
FACT_DATES = {"fct_order_lines": "order_date", "fct_orders": "order_date", "fct_inventory_snapshot": "snapshot_date"}


def utc_now() -> dt.datetime:
    """The current instant as a naive UTC datetime, used to stamp a load or refresh."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """All models over one set of raw feed tables.

    ``raw`` maps feed name to its raw DataFrame; ``from_root`` reads them from a folder.
    ``at`` is the instant stamped into ``_inserted_at`` / ``_updated_at`` of gold rows.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 at: dt.datetime | None = None, loaded_through: dt.date | None = None,
                 stored: dict[str, DataFrame] | None = None, cache: bool = False,
                 materialize: bool | frozenset[str] = False,
                 staged: dict[str, DataFrame] | None = None):
        self.spark = spark
        # Jobs that read the same models many times (quality checks, constraint reports)
        # keep each model in executor memory, spilling to disk, after its first use.
        self.cache = cache
        # Or write each model once as a table in the shared folder and read it back: later
        # uses scan stored files, and a lost executor never recomputes upstream models.
        # A set of model names writes only those models; the others are recomputed per use.
        self.materialize = materialize
        self._run_dir = new_run_dir(spark, "models") if materialize else None
        self._kept: list[DataFrame] = []
        self.at = at or utc_now()
        self.loaded_through = loaded_through
        self._raw = raw
        # Stored gold tables used instead of computing them: facts computed against the
        # stored dimensions (incremental refresh), or reports over a stored build.
        self._stored = stored or {}
        # Staged rows of the feeds, if they are stored already.
        self._staged = staged or {}

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kwargs) -> Warehouse:
        feeds = ["customers", "products", "order_headers", "order_lines", "inventory"]
        return cls(spark, {f: read_raw(spark, root, f) for f in feeds}, **kwargs)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self.materialize is True or (self.materialize and name in self.materialize):
            path = f"{self._run_dir}/{name}"
            df.write.parquet(path)
            stored = self.spark.read.parquet(path)
            self._kept.append(stored)
            return stored
        if not self.cache:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    def prepared(self) -> Warehouse:
        """Write the models to be stored now, those that don't build on each other as overlapping jobs."""
        for layer in MODEL_LAYERS:
            concurrently([(lambda n=name: getattr(self, n)) for name in layer
                          if self.materialize is True or name in (self.materialize or ())])
        return self

    def release(self) -> None:
        """Drop the cached models of this warehouse from executor memory."""
        for df in self._kept:
            if not self.materialize:
                df.unpersist()
        self._kept.clear()

    def with_stored(self, stored: dict[str, DataFrame]) -> Warehouse:
        """Same raw feeds and already built upstream models, but these gold tables as stored."""
        other = Warehouse(self.spark, self._raw, at=self.at, loaded_through=self.loaded_through,
                          stored={**self._stored, **stored}, cache=self.cache,
                          materialize=self.materialize, staged=self._staged)
        upstream = {k: v for k, v in self.__dict__.items()
                    if k.startswith(("stg_", "orders_current", "order_lines_current",
                                     "inventory_current", "customers_history", "products_history"))}
        other.__dict__.update(upstream)
        other._kept = self._kept
        return other

    def raw(self, feed: str) -> DataFrame:
        return self._loaded(self._raw[feed])

    def _loaded(self, rows: DataFrame) -> DataFrame:
        if self.loaded_through is None:
            return rows
        # A plain comparison of the column lets the scan skip files and row groups of later loads.
        return rows.filter(F.col("_loaded_at") < F.lit(self.loaded_through + dt.timedelta(days=1)).cast("timestamp"))

    def _stage(self, feed: str) -> DataFrame:
        return self._loaded(self._staged[feed]) if feed in self._staged else staging.STAGING[feed](self.raw(feed))

    # Staging -------------------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._keep(self._stage("customers"), "stg_customers")

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._keep(self._stage("products"), "stg_products")

    @cached_property
    def stg_order_headers(self) -> DataFrame:
        return self._keep(self._stage("order_headers"), "stg_order_headers")

    @cached_property
    def stg_order_lines(self) -> DataFrame:
        return self._keep(self._stage("order_lines"), "stg_order_lines")

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return self._keep(self._stage("inventory"), "stg_inventory")

    # Current state and history ---------------------------------------------------------
    @cached_property
    def orders_current(self) -> DataFrame:
        return self._keep(current.orders_current(self.stg_order_headers), "orders_current")

    @cached_property
    def order_lines_current(self) -> DataFrame:
        return self._keep(current.order_lines_current(self.stg_order_lines), "order_lines_current")

    @cached_property
    def inventory_current(self) -> DataFrame:
        return self._keep(current.inventory_current(self.stg_inventory), "inventory_current")

    @cached_property
    def customers_history(self) -> DataFrame:
        return self._keep(history.customers_history(self.stg_customers), "customers_history")

    @cached_property
    def products_history(self) -> DataFrame:
        return self._keep(history.products_history(self.stg_products), "products_history")

    # Dimensions --------------------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep(self._stored["dim_customer"] if "dim_customer" in self._stored else dimensions.dim_customer(
            self.customers_history, self.at
        ), "dim_customer")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep(self._stored["dim_product"] if "dim_product" in self._stored else dimensions.dim_product(
            self.products_history, self.at
        ), "dim_product")

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._keep(self._stored["dim_location"] if "dim_location" in self._stored else dimensions.dim_location(
            self.inventory_current, self.at
        ), "dim_location")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(self._stored["dim_date"] if "dim_date" in self._stored else dimensions.dim_date(self.spark), "dim_date")

    # Facts -------------------------------------------------------------------------------
    def _latest_orders(self) -> DataFrame:
        """What facts read of current orders: from the stored model, or else only these columns are reduced."""
        if self._is_kept("orders_current"):
            return self.orders_current
        return current.latest_version(self.stg_order_headers, "order_id", facts.HEADER_INPUTS)

    def _latest_lines(self) -> DataFrame:
        """What facts read of current order lines, likewise."""
        if self._is_kept("order_lines_current"):
            return self.order_lines_current
        return current.latest_version(self.stg_order_lines, "order_line_id", facts.LINE_INPUTS)

    @cached_property
    def fct_order_lines(self) -> DataFrame:
        return self._keep(self._stored["fct_order_lines"] if "fct_order_lines" in self._stored else facts.fct_order_lines(
            self._latest_lines(), self._latest_orders(), self.dim_customer, self.dim_product,
            self.at, hot_customers=self._hot("customer_id", "orders_current", "stg_order_headers"),
            hot_products=self._hot("product_id", "order_lines_current", "stg_order_lines"),
        ), "fct_order_lines")

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._keep(self._stored["fct_orders"] if "fct_orders" in self._stored else facts.fct_orders(
            self._latest_orders(), self._latest_lines(), self.dim_customer, self.at,
            hot_customers=self._hot("customer_id", "orders_current", "stg_order_headers"),
        ), "fct_orders")

    @cached_property
    def fct_inventory_snapshot(self) -> DataFrame:
        return self._keep(self._stored["fct_inventory_snapshot"] if "fct_inventory_snapshot" in self._stored else facts.fct_inventory_snapshot(
            self.inventory_current, self.dim_product, self.at,
            hot_products=self._hot("product_id", "inventory_current", "stg_inventory")), "fct_inventory_snapshot")

    # Facts for reports that read few of their columns -------------------------------------
    def _is_kept(self, name: str) -> bool:
        chosen = self.materialize is True or name in (self.materialize or ())
        return name in self._stored or self.cache or chosen

    def _hot(self, key: str, current: str, staged: str) -> DataFrame:
        """Hot values of ``key``, counted on the stored current rows, or else on all delivered ones."""
        return hot_keys(getattr(self, current if self._is_kept(current) else staged), key)

    def lines_with(self, customers: bool = False, products: bool = False) -> DataFrame:
        """The line fact, computed without the dimensions that aren't asked for."""
        if self._is_kept("fct_order_lines"):
            return self.fct_order_lines
        return facts.fct_order_lines(
            self._latest_lines(), self._latest_orders(), self.dim_customer if customers else None,
            self.dim_product if products else None, self.at,
            hot_customers=self._hot("customer_id", "orders_current", "stg_order_headers") if customers else None,
            hot_products=self._hot("product_id", "order_lines_current", "stg_order_lines") if products else None,
        )

    def orders_with_lines(self) -> DataFrame:
        """The order fact, computed without its customers."""
        if self._is_kept("fct_orders"):
            return self.fct_orders
        return facts.fct_orders(self._latest_orders(), self._latest_lines(), None, self.at)

    def order_headers(self) -> DataFrame:
        """The order fact, computed without its lines and customers."""
        return self.fct_orders if self._is_kept("fct_orders") else facts.order_headers(self.orders_current)

    def gold(self, name: str) -> DataFrame:
        return getattr(self, name)
