"""Data-quality checks: issues are reported as rows and never block a build.

Every check returns ``(check_name, severity, entity, record_key, detail)``. A check over
one table is a list of ``Issue`` specs (condition, key and detail expressions). When
several checks read the same table, ``dq_issues`` evaluates all their specs in one scan:
each row yields an array of the issues it raises, which is then exploded, instead of one
scan per check.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.render import money_text
from quayside.plans.current import inventory_snapshot_id
from quayside.plans.dimensions import UNKNOWN_KEY

ISSUE_COLUMNS = ["check_name", "severity", "entity", "record_key", "detail"]
SEVERITY_ORDER = ["error", "warn", "info"]

# The eleven checks: name, severity and a one-line description.
CHECKS = [
    ("duplicate_record_received", "warn",
     "The same record arrived more than once: identical change-feed versions, or a snapshot key twice in one file."),
    ("missing_or_invalid_value", "error",
     "A required header, line or inventory field is blank or failed to parse."),
    ("order_total_mismatch", "error",
     "Order total differs from subtotal minus discount plus tax plus shipping."),
    ("line_total_mismatch", "error",
     "Line total differs from quantity times unit price minus line discount."),
    ("inventory_available_mismatch", "error",
     "Available quantity differs from on hand minus reserved."),
    ("header_lines_mismatch", "warn",
     "Header subtotal minus discount does not equal the net of the order's lines, or the order has no lines."),
    ("header_subtotal_inconsistent", "warn",
     "Header subtotal equals neither the gross nor the net sum of the order's lines."),
    ("unknown_dimension_member", "warn",
     "A line or inventory fact points at the unknown member because no customer or product version matched."),
    ("order_before_customer_created", "warn",
     "The order was placed before the customer's first version says the customer was created."),
    ("cancelled_order_with_amount", "info",
     "A cancelled order still carries a non-zero total; it is excluded from net sales."),
    ("deleted_in_source", "info",
     "A current customer or product version is missing from the latest snapshot delivery."),
]


@dataclass
class Issue:
    """One kind of issue a table row can raise."""

    check_name: str
    severity: str
    entity: str
    condition: Callable[[], Column]
    record_key: Callable[[], Column]
    detail: Callable[[], Column]

    def as_struct(self) -> Column:
        return F.struct(
            F.lit(self.check_name).alias("check_name"),
            F.lit(self.severity).alias("severity"),
            F.lit(self.entity).alias("entity"),
            self.record_key().cast("string").alias("record_key"),
            self.detail().cast("string").alias("detail"),
        )


def raise_issues(df: DataFrame, issues: Sequence[Issue]) -> DataFrame:
    """Rows of ``df`` checked against every spec in one pass; one output row per issue raised."""
    if len(issues) == 1:
        issue = issues[0]
        return df.filter(F.coalesce(issue.condition(), F.lit(False))).select(issue.as_struct().alias("i")).select("i.*")
    candidates = F.array(*[
        F.when(F.coalesce(i.condition(), F.lit(False)), i.as_struct()) for i in issues
    ])
    return df.select(F.explode(F.array_compact(candidates)).alias("i")).select("i.*")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _file_row() -> Column:
    return F.concat(F.col("_source_file_name"), F.lit("#"), F.col("_source_file_row_number").cast("string"))


# Check specs by source table -------------------------------------------------------------
def _missing(entity: str, fields: Sequence[tuple[str, str]], key: Callable[[], Column]) -> Issue:
    def condition() -> Column:
        cond = F.lit(False)
        for _, col in fields:
            cond = cond | F.col(col).isNull()
        return cond

    def detail() -> Column:
        names = F.array_compact(F.array(*[F.when(F.col(col).isNull(), F.lit(name)) for name, col in fields]))
        return F.concat(F.lit("blank or invalid: "), F.array_join(names, ", "))

    return Issue("missing_or_invalid_value", "error", entity, condition, key, detail)


def header_field_issues() -> list[Issue]:
    fields = [("order_id", "order_id"), ("customer_id", "customer_id"), ("order_ts", "ordered_at"),
              ("status", "order_status"), ("total", "total_amount"), ("updated_at", "updated_at")]
    return [_missing("order_header", fields, lambda: F.coalesce(F.col("order_id"), _file_row()))]


def line_field_issues() -> list[Issue]:
    fields = [("line_id", "order_line_id"), ("order_id", "order_id"), ("product_id", "product_id"),
              ("quantity", "quantity"), ("unit_price", "unit_price"),
              ("line_total", "line_total_amount"), ("updated_at", "updated_at")]
    return [_missing("order_line", fields, lambda: F.coalesce(F.col("order_line_id"), _file_row()))]


def inventory_field_issues() -> list[Issue]:
    fields = [("snapshot_date", "snapshot_date"), ("location_id", "location_id"),
              ("product_id", "product_id"), ("on_hand_qty", "on_hand_qty"),
              ("reserved_qty", "reserved_qty"), ("available_qty", "available_qty")]
    return [_missing("inventory", fields, _file_row)]


def order_total_issues() -> list[Issue]:
    def computed() -> Column:
        return (F.col("subtotal_amount") - F.col("discount_amount") + F.col("tax_amount")
                + F.col("shipping_amount"))

    return [Issue(
        "order_total_mismatch", "error", "order_header",
        lambda: F.col("total_amount") != computed(),
        lambda: F.col("order_id"),
        lambda: F.concat(F.lit("total "), money_text("total_amount"),
                         F.lit(" <> subtotal - discount + tax + shipping = "), money_text(computed())),
    )]


def line_total_issues(total: str = "line_total_amount", discount: str = "line_discount_amount") -> list[Issue]:
    def computed() -> Column:
        return F.col("quantity") * F.col("unit_price") - F.col(discount)

    return [Issue(
        "line_total_mismatch", "error", "order_line",
        lambda: F.col(total) != computed(),
        lambda: F.col("order_line_id"),
        lambda: F.concat(F.lit("line_total "), money_text(total),
                         F.lit(" <> quantity * unit_price - line_discount = "), money_text(computed())),
    )]


def inventory_available_issues() -> list[Issue]:
    def computed() -> Column:
        return F.col("on_hand_qty") - F.col("reserved_qty")

    return [Issue(
        "inventory_available_mismatch", "error", "inventory",
        lambda: F.col("available_qty") != computed(),
        lambda: F.col("inventory_snapshot_id"),
        lambda: F.concat(F.lit("available "), F.col("available_qty").cast("string"),
                         F.lit(" <> on_hand - reserved = "), computed().cast("string")),
    )]


def order_fact_issues() -> list[Issue]:
    """Checks over ``fct_orders`` alone: reconciliation, subtotal convention, cancelled totals."""
    def net_of_header() -> Column:
        return F.col("subtotal_amount") - F.col("discount_amount")

    def lines_net() -> Column:
        return F.coalesce(money_text("lines_net_amount"), F.lit("no lines"))

    return [
        Issue(
            "header_lines_mismatch", "warn", "order",
            lambda: ~F.col("is_reconciled"),
            lambda: F.col("order_id"),
            lambda: F.concat(F.lit("subtotal - discount = "), money_text(net_of_header()),
                             F.lit(" but lines net = "), lines_net()),
        ),
        Issue(
            "header_subtotal_inconsistent", "warn", "order",
            lambda: (F.col("line_count") > 0)
            & (F.col("subtotal_amount") != F.col("lines_gross_amount"))
            & (F.col("subtotal_amount") != F.col("lines_net_amount")),
            lambda: F.col("order_id"),
            lambda: F.concat(
                F.lit("subtotal "), money_text("subtotal_amount"),
                F.lit(" matches neither lines gross "), money_text("lines_gross_amount"),
                F.lit(" nor lines net "), money_text("lines_net_amount"),
                F.lit("; header discount "), money_text("discount_amount"),
                F.lit(" vs line discounts "), money_text("lines_discount_amount"),
            ),
        ),
        Issue(
            "cancelled_order_with_amount", "info", "order",
            lambda: F.col("is_cancelled") & (F.col("total_amount") != 0),
            lambda: F.col("order_id"),
            lambda: F.concat(F.lit("status CANCELLED but total "), money_text("total_amount"),
                             F.lit(" retained; excluded from net sales")),
        ),
    ]


def _unknown_part(label: str, key_col: str, id_col: str) -> Column:
    return F.when(
        F.col(key_col) == UNKNOWN_KEY,
        F.concat(F.lit(f"{label} "), F.coalesce(F.col(id_col), F.lit("<null>"))),
    )


def line_unknown_issues() -> list[Issue]:
    return [Issue(
        "unknown_dimension_member", "warn", "order_line",
        lambda: (F.col("customer_key") == UNKNOWN_KEY) | (F.col("product_key") == UNKNOWN_KEY),
        lambda: F.col("order_line_id"),
        lambda: F.concat(F.lit("no match for "), F.array_join(F.array_compact(F.array(
            _unknown_part("customer", "customer_key", "customer_id"),
            _unknown_part("product", "product_key", "product_id"),
        )), ", ")),
    )]


def inventory_unknown_issues() -> list[Issue]:
    return [Issue(
        "unknown_dimension_member", "warn", "inventory",
        lambda: F.col("product_key") == UNKNOWN_KEY,
        lambda: F.col("inventory_snapshot_id"),
        lambda: F.concat(F.lit("no match for product "), F.coalesce(F.col("product_id"), F.lit("<null>"))),
    )]


def deleted_issues(entity: str, id_col: str) -> list[Issue]:
    return [Issue(
        "deleted_in_source", "info", entity,
        lambda: F.col("is_current") & F.col("is_deleted_in_source"),
        lambda: F.col(id_col),
        lambda: F.lit(f"missing from the latest {entity} snapshot"),
    )]


# Checks ----------------------------------------------------------------------------------
def dq_duplicate_record_received(stg_headers: DataFrame, stg_lines: DataFrame, stg_customers: DataFrame,
                                 stg_products: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Records delivered more than once.

    Change feeds: the same key, hash and ``updated_at`` in any files (the detail lists the
    files). Snapshot feeds: the same key twice in one file.
    """
    def versions(df: DataFrame, key: str, entity: str) -> DataFrame:
        g = df.groupBy(key, "_record_hash", "updated_at").agg(
            F.count(F.lit(1)).alias("n"),
            F.array_join(F.array_sort(F.collect_set("_source_file_name")), ", ").alias("files"),
        ).filter(F.col("n") > 1)
        return g.select(
            F.lit("duplicate_record_received").alias("check_name"), F.lit("warn").alias("severity"),
            F.lit(entity).alias("entity"), F.col(key).alias("record_key"),
            F.concat(F.col("n").cast("string"), F.lit(" identical rows in "), F.col("files")).alias("detail"),
        )

    def in_one_file(df: DataFrame, keys: list[str], key_expr: Column, entity: str) -> DataFrame:
        g = df.groupBy(*keys, "_source_file_name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        return g.select(
            F.lit("duplicate_record_received").alias("check_name"), F.lit("warn").alias("severity"),
            F.lit(entity).alias("entity"), key_expr.alias("record_key"),
            F.concat(F.col("n").cast("string"), F.lit(" rows in "), F.col("_source_file_name")).alias("detail"),
        )

    return _union([
        versions(stg_headers, "order_id", "order_header"),
        versions(stg_lines, "order_line_id", "order_line"),
        in_one_file(stg_customers, ["customer_id"], F.col("customer_id"), "customer"),
        in_one_file(stg_products, ["product_id"], F.col("product_id"), "product"),
        in_one_file(stg_inventory, ["snapshot_date", "location_id", "product_id"],
                    inventory_snapshot_id(), "inventory"),
    ])


def dq_missing_or_invalid_value(stg_headers: DataFrame, stg_lines: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Staged header, line and inventory rows with blank or unparseable required fields."""
    return _union([
        raise_issues(stg_headers, header_field_issues()),
        raise_issues(stg_lines, line_field_issues()),
        raise_issues(stg_inventory, inventory_field_issues()),
    ])


def dq_order_total_mismatch(orders_current: DataFrame) -> DataFrame:
    return raise_issues(orders_current, order_total_issues())


def dq_line_total_mismatch(order_lines_current: DataFrame) -> DataFrame:
    return raise_issues(order_lines_current, line_total_issues())


def dq_inventory_available_mismatch(inventory_current: DataFrame) -> DataFrame:
    return raise_issues(inventory_current, inventory_available_issues())


def _only(check: str) -> list[Issue]:
    return [i for i in order_fact_issues() if i.check_name == check]


def dq_header_lines_mismatch(fct_orders: DataFrame) -> DataFrame:
    return raise_issues(fct_orders, _only("header_lines_mismatch"))


def dq_header_subtotal_inconsistent(fct_orders: DataFrame) -> DataFrame:
    return raise_issues(fct_orders, _only("header_subtotal_inconsistent"))


def dq_cancelled_order_with_amount(fct_orders: DataFrame) -> DataFrame:
    return raise_issues(fct_orders, _only("cancelled_order_with_amount"))


def dq_unknown_dimension_member(fct_order_lines: DataFrame, fct_inventory_snapshot: DataFrame) -> DataFrame:
    return _union([
        raise_issues(fct_order_lines, line_unknown_issues()),
        raise_issues(fct_inventory_snapshot, inventory_unknown_issues()),
    ])


def with_customer_created(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders with the ``created_at`` of their customer's first version, NULL for unknown customers."""
    first = dim_customer.filter(F.col("version_number") == 1).select(
        F.col("customer_id").alias("__c_id"), "created_at"
    )
    return orders.join(first, orders["customer_id"] == first["__c_id"], "left").drop("__c_id")


def early_order_issues() -> list[Issue]:
    """The check over orders ``with_customer_created``."""
    def ts(c: str) -> Column:
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")

    return [Issue(
        "order_before_customer_created", "warn", "order",
        lambda: F.col("ordered_at") < F.col("created_at"),
        lambda: F.col("order_id"),
        lambda: F.concat(F.lit("ordered_at "), ts("ordered_at"), F.lit(" is before customer "),
                         F.col("customer_id"), F.lit(" created_at "), ts("created_at")),
    )]


def dq_order_before_customer_created(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders placed before their customer's first version was created."""
    return raise_issues(with_customer_created(fct_orders, dim_customer), early_order_issues())


def dq_deleted_in_source(dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    return _union([
        raise_issues(dim_customer, deleted_issues("customer", "customer_id")),
        raise_issues(dim_product, deleted_issues("product", "product_id")),
    ])


def severity_rank(col: str = "severity") -> Column:
    rank = F.lit(len(SEVERITY_ORDER))
    for i, s in reversed(list(enumerate(SEVERITY_ORDER))):
        rank = F.when(F.col(col) == s, F.lit(i)).otherwise(rank)
    return rank


def dq_issues(layers) -> DataFrame:
    """All issues that the eleven checks raise, in no particular order.

    ``layers`` is a ``Warehouse``. Every check on an order, an order line or a stock row is
    made in one pass over that table, which holds all the amounts as delivered.
    """
    w = layers
    orders = with_customer_created(w.orders_with_lines(), w.dim_customer)
    line_issues = line_total_issues("net_amount", "discount_amount") + line_unknown_issues()
    return _union([
        dq_duplicate_record_received(w.stg_order_headers, w.stg_order_lines, w.stg_customers,
                                     w.stg_products, w.stg_inventory),
        dq_missing_or_invalid_value(w.stg_order_headers, w.stg_order_lines, w.stg_inventory),
        raise_issues(orders, order_total_issues() + order_fact_issues() + early_order_issues()),
        raise_issues(w.fct_order_lines, line_issues),
        raise_issues(w.fct_inventory_snapshot, inventory_available_issues() + inventory_unknown_issues()),
        dq_deleted_in_source(w.dim_customer, w.dim_product),
    ]).select(*ISSUE_COLUMNS)


def in_order(issues: DataFrame) -> DataFrame:
    """Issues by severity, check and record key."""
    return issues.orderBy(severity_rank(), F.col("check_name"), F.col("record_key").asc_nulls_last())


def dq_summary(issues: DataFrame) -> DataFrame:
    """The eleven checks with severity, description and issue count, zeros included."""
    spark = issues.sparkSession
    catalogue = spark.createDataFrame(CHECKS, "check_name string, severity string, description string")
    counts = issues.groupBy(F.col("check_name").alias("__name")).agg(F.count(F.lit(1)).alias("__n"))
    joined = catalogue.join(F.broadcast(counts), catalogue["check_name"] == counts["__name"], "left")
    return joined.select(
        "check_name", "severity", "description",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("issue_count"),
    ).orderBy(severity_rank(), "check_name")
