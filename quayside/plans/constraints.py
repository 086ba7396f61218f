"""Tests of the warehouse models and the reports built from them.

What a table must satisfy follows from what it is. Its key is unique and never NULL, a
column that refers to another table finds its row there, a history has one current version
per record, and a delivered value that should be a number, date or flag could be read as one.
``constraint_report`` counts violations per test; a refresh fails on error-severity
violations in the tables it writes, and only reports warnings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.constraints import (
    current_version_counts,
    invalid_periods,
    null_counts,
    repeated_keys,
    rows_without_parent,
    unaccepted_values,
)
from quayside.plans.staging import LINEAGE
from quayside.plans.warehouse import GOLD_KEYS

ERROR, WARN = "error", "warn"
STAGED = ["stg_customers", "stg_products", "stg_order_headers", "stg_order_lines", "stg_inventory"]
HISTORIES = {"customers_history": "customer_id", "products_history": "product_id"}
KEYS = {
    "orders_current": "order_id", "order_lines_current": "order_line_id",
    "inventory_current": "inventory_snapshot_id", "customers_history": "customer_version_id",
    "products_history": "product_version_id", **{table: keys[0] for table, keys in GOLD_KEYS.items()},
}
FACTS = [table for table in GOLD_KEYS if table.startswith("fct_")]
# The table that a column of current state refers to, and the one that a fact's column refers to.
RECORD_OF = {"customer_id": "customers_history", "product_id": "products_history", "order_id": "orders_current"}
MEMBER_OF = {"customer_key": "dim_customer", "product_key": "dim_product", "location_id": "dim_location",
             "order_date": "dim_date", "snapshot_date": "dim_date"}
# What a dimension's rows are versions of.
VERSION_OF = {"dim_customer": "customer_id", "dim_product": "product_id"}

NOT_NULL_CHECKED = [
    ("stg_customers", "customer_id"), ("stg_products", "product_id"),
    ("stg_order_headers", "order_id"), ("stg_order_lines", "order_line_id"),
    ("stg_inventory", "snapshot_date"), ("stg_inventory", "location_id"),
    ("stg_inventory", "product_id"), ("fct_order_lines", "customer_key"),
    ("fct_order_lines", "product_key"), ("fct_orders", "customer_key"),
    ("fct_inventory_snapshot", "product_key"),
]
ACCEPTED_CHECKED = [
    ("stg_order_headers", "order_status", ("PAID", "CANCELLED")),
    ("stg_order_headers", "currency_code", ("USD",)),
    ("stg_customers", "loyalty_tier", ("Bronze", "Silver", "Gold")),
]


@dataclass(frozen=True)
class Test:
    """One test of a model's column; ``to`` is the parent table and column of a relationship."""

    model: str
    column: str
    kind: str
    severity: str = ERROR
    to: tuple[str, str] | None = None


def tests_of(models, tables: Iterable[str]) -> list[Test]:
    """The tests that ``tables`` have to pass, derived from their keys, references and column types."""
    tests: list[Test] = []
    for table in tables:
        types = dict(getattr(models, table).dtypes)
        if table in STAGED:
            required = {c for t, c in NOT_NULL_CHECKED if t == table} | {"delivery_date"}
            readable = {c for c, kind in types.items() if kind != "string" or c in RECORD_OF} - set(LINEAGE)
            tests += [Test(table, c, "not_null", ERROR if c in required else WARN)
                      for c in types if c in required | readable]
            tests += [Test(table, c, "accepted_values", WARN) for t, c, _ in ACCEPTED_CHECKED if t == table]
            continue
        key = KEYS[table]
        tests += [Test(table, key, "unique"), Test(table, key, "not_null")]
        if table in HISTORIES:
            tests += [Test(table, HISTORIES[table], "one_current_version"), Test(table, "valid_from", "valid_period"),
                      Test(table, HISTORIES[table], "not_null"), Test(table, "valid_from", "not_null")]
        elif table in FACTS:
            for column in types:
                if column in MEMBER_OF:
                    parent = MEMBER_OF[column]
                    tests.append(Test(table, column, "relationships", to=(parent, KEYS[parent])))
                    # An order may lack a readable date.
                    if column != "order_date":
                        tests.append(Test(table, column, "not_null"))
        elif table in VERSION_OF:
            tests.append(Test(table, VERSION_OF[table], "not_null"))
        elif table not in GOLD_KEYS:
            tests += [Test(table, c, "relationships", WARN, to=(RECORD_OF[c], c))
                      for c in types if c in RECORD_OF and c != key]
    return tests


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(models, tests: Sequence[Test]) -> list[DataFrame]:
    """Violations per (model, column, test), only for tests that have any, in as few passes as possible."""
    by_kind: dict[str, list[Test]] = {}
    for test in tests:
        by_kind.setdefault(test.kind, []).append(test)

    def counted(found: DataFrame, kind: str, violations=F.count(F.lit(1))) -> DataFrame:
        return found.groupBy("table_name", "column_name").agg(violations.cast("bigint").alias("violations")) \
            .withColumn("test", F.lit(kind))

    def labelled(found: DataFrame, test: Test) -> DataFrame:
        return found.withColumns({"table_name": F.lit(test.model), "column_name": F.lit(test.column)})

    parts = []
    if "not_null" in by_kind:
        columns = [(t.model, t.column) for t in by_kind["not_null"]]
        parts.append(counted(_null_counts(models, columns), "not_null", F.sum("null_rows")))
    if "unique" in by_kind:
        keys = [(getattr(models, t.model), t.model, t.column) for t in by_kind["unique"]]
        parts.append(counted(repeated_keys(keys), "unique", F.sum("occurrences")))
    if "relationships" in by_kind:
        links = [(t.model, t.column, *t.to) for t in by_kind["relationships"]]
        parts.append(counted(_without_parent(models, links), "relationships"))
    accepted = {(t, c): values for t, c, values in ACCEPTED_CHECKED}
    for t in by_kind.get("accepted_values", []):
        found = unaccepted_values(getattr(models, t.model), t.column, accepted[t.model, t.column])
        parts.append(counted(labelled(found, t), t.kind, F.sum("row_count")))
    for t in by_kind.get("one_current_version", []):
        parts.append(counted(labelled(current_version_counts(getattr(models, t.model), t.column), t), t.kind))
    for t in by_kind.get("valid_period", []):
        parts.append(counted(labelled(invalid_periods(getattr(models, t.model)), t), t.kind))
    return parts


def constraint_report(models, tables: Iterable[str] | None = None) -> DataFrame:
    """Violation count per test of ``tables`` (by default of every model), with severity and status.

    ``status`` is 'pass', 'warn' (a warn-severity test with violations) or 'fail' (an
    error-severity test with violations).
    """
    tests = tests_of(models, [*STAGED, *KEYS] if tables is None else tables)
    declared = models.spark.createDataFrame(
        [(t.model, t.column, t.kind, t.severity) for t in tests],
        "table_name string, column_name string, test string, severity string")
    # One row per test at most on either side.
    found = F.broadcast(_union(_counts(models, tests)))
    report = declared.join(found, ["table_name", "column_name", "test"], "left").select(
        F.col("table_name").alias("model"), "column_name", "test", "severity",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
    status = F.when(F.col("violations") == 0, F.lit("pass")).when(
        F.col("severity") == ERROR, F.lit("fail")).otherwise(F.lit("warn"))
    return report.withColumn("status", status).orderBy("model", "test", "column_name")


class ConstraintFailure(RuntimeError):
    """Raised when error-severity tests of written tables have violations."""


def enforce(report: DataFrame, models_written: Iterable[str] = tuple(GOLD_KEYS)) -> list:
    """Raise ``ConstraintFailure`` if any error-severity test of a written model fails.

    Returns the failing rows of the report (a small result: one row per declared test).
    """
    failing = report.filter(
        (F.col("status") == "fail") & F.col("model").isin(sorted(models_written))
    ).collect()
    if failing:
        names = ", ".join(f"{r.model}.{r.column_name} {r.test} ({r.violations})" for r in failing)
        raise ConstraintFailure(f"error-severity tests failed: {names}")
    return failing


def _null_counts(models, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """``(table_name, column_name, null_rows)`` of each column, from one aggregate per table."""
    tables: dict[str, list[str]] = {}
    for table, column in columns:
        tables.setdefault(table, []).append(column)
    return _union([
        null_counts(getattr(models, t), cols).select(F.lit(t).alias("table_name"), "column_name", "null_rows")
        for t, cols in tables.items()
    ]).filter(F.col("null_rows") > 0)


def not_null_violations(models) -> DataFrame:
    """NULL counts of identifying columns; only columns with at least one NULL."""
    return _null_counts(models, NOT_NULL_CHECKED)


def unique_violations(models) -> DataFrame:
    """Key values seen more than once in current-state, history and gold tables."""
    return repeated_keys([(getattr(models, table), table, key) for table, key in KEYS.items()])


def accepted_values_violations(models) -> DataFrame:
    """Staged values outside the accepted lists, per rule and value."""
    parts = [
        unaccepted_values(getattr(models, t), c, values).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count")
        for t, c, values in ACCEPTED_CHECKED
    ]
    return _union(parts)


def _without_parent(models, links: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Rows that refer to a missing row, over all ``(table, column, parent, parent column)`` at once."""
    children: dict[str, dict[str, tuple[str, str]]] = {}
    for child, column, parent, field in links:
        children.setdefault(child, {})[column] = (parent, field)
    parents = dict.fromkeys((parent, field) for _, _, parent, field in links)
    return rows_without_parent(
        [(getattr(models, child), child, KEYS[child], columns) for child, columns in children.items()],
        [(getattr(models, parent), parent, field) for parent, field in parents])


def relationship_violations(models) -> DataFrame:
    """Fact rows whose dimension key has no parent row."""
    links = [(fact, column, parent, KEYS[parent]) for fact in FACTS
             for column, parent in MEMBER_OF.items()
             if parent != "dim_date" and column in getattr(models, fact).columns]
    return _without_parent(models, links).select(
        F.concat("table_name", F.lit("."), "column_name", F.lit(" → "), "parent").alias("relationship"),
        "child_key", "missing_value")


def check_one_current_version(models) -> DataFrame:
    """History keys without exactly one current version."""
    return _union([
        current_version_counts(models.customers_history, "customer_id").select(
            F.lit("customer").alias("entity"), "record_key", "current_versions"),
        current_version_counts(models.products_history, "product_id").select(
            F.lit("product").alias("entity"), "record_key", "current_versions"),
    ])


def check_valid_period(models) -> DataFrame:
    """History versions whose validity window is empty or reversed."""
    return _union([
        invalid_periods(models.customers_history).select(
            F.lit("customer").alias("entity"), F.col("customer_version_id").alias("version_id"),
            "valid_from", "valid_to"),
        invalid_periods(models.products_history).select(
            F.lit("product").alias("entity"), F.col("product_version_id").alias("version_id"),
            "valid_from", "valid_to"),
    ])
