"""Reference SQL for comparisons between the last two refresh points.

A refresh point is a UTC load day; the relations are computed twice, over the rows loaded
by the previous point (suffix ``_q``) and by the last point (suffix ``_p``).
"""

from __future__ import annotations

from quayside.oracles import RAW_TABLES, load_day, relations_through

CUSTOMER_COMPARED = [
    "customer_id", "version_number", "first_name", "last_name", "email", "state_code", "country_code",
    "loyalty_tier", "is_active", "created_at", "valid_from", "valid_to", "effective_from", "effective_to",
    "is_current", "is_deleted_in_source",
]
PRODUCT_COMPARED = [
    "product_id", "version_number", "sku", "product_name", "brand", "category", "list_price", "unit_cost",
    "is_active", "valid_from", "valid_to", "effective_from", "effective_to", "is_current", "is_deleted_in_source",
]


def _points() -> list[str]:
    days = " UNION ".join(f"SELECT {load_day()} AS d FROM {t}" for t in sorted(RAW_TABLES) if t != "landing_files")
    return [
        f"load_days AS ({days})",
        "point_p AS (SELECT MAX(d) AS d FROM load_days)",
        "point_q AS (SELECT MAX(d) AS d FROM load_days WHERE d < (SELECT d FROM point_p))",
    ]


def _with(names: list[str]) -> str:
    ctes = _points()
    ctes += relations_through(names, "SELECT d FROM point_q", "_q")
    ctes += relations_through(names, "SELECT d FROM point_p", "_p")
    return "WITH " + ",\n".join(ctes) + "\n"


def _changed(label: str, rel: str, key: str, cols: list[str]) -> str:
    differs = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in cols)
    return (f"SELECT '{label}' AS dimension, n.{key} AS record_key, "
            f"CASE WHEN o.{key} IS NULL THEN 'new' ELSE 'changed' END AS change\n"
            f"FROM {rel}_p AS n LEFT JOIN {rel}_q AS o ON o.{key} = n.{key}\n"
            f"WHERE o.{key} IS NULL OR {differs}")


def dimension_changed_rows_sql() -> str:
    """Dimension keys new at the last point or changed since the previous one."""
    return _with(["customer_versions", "product_versions"]) + \
        _changed("customer", "customer_versions", "customer_key", CUSTOMER_COMPARED) + "\nUNION ALL\n" + \
        _changed("product", "product_versions", "product_key", PRODUCT_COMPARED)


def fact_high_water_delta_sql() -> str:
    """Line facts at the last point loaded after the previous point's newest load."""
    return _with(["order_line_facts"]) + (
        "SELECT f.order_line_id, f._source_loaded_at, m.high_water_mark\n"
        "FROM order_line_facts_p AS f,\n"
        "     (SELECT COALESCE(MAX(_source_loaded_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS high_water_mark\n"
        "      FROM order_line_facts_q) AS m\n"
        "WHERE f._source_loaded_at > m.high_water_mark")


def unknown_member_repair_sql() -> str:
    """Lines on the unknown member at the previous point with their keys at the last point."""
    return _with(["order_line_facts"]) + (
        "SELECT o.order_line_id, o.customer_key AS old_customer_key, o.product_key AS old_product_key,\n"
        "    n.customer_key AS new_customer_key, n.product_key AS new_product_key,\n"
        "    n.customer_key <> 'UNKNOWN~0' AND n.product_key <> 'UNKNOWN~0' AS resolved\n"
        "FROM order_line_facts_q AS o JOIN order_line_facts_p AS n ON n.order_line_id = o.order_line_id\n"
        "WHERE o.customer_key = 'UNKNOWN~0' OR o.product_key = 'UNKNOWN~0'")




ORDER_FACT_COLUMNS = [
    "order_id", "order_date", "ordered_at", "customer_key", "customer_id", "order_status", "is_cancelled",
    "currency_code", "source_system", "subtotal_amount", "discount_amount", "tax_amount", "shipping_amount",
    "total_amount", "line_count", "units", "lines_gross_amount", "lines_discount_amount", "lines_net_amount",
    "is_reconciled", "_source_loaded_at",
]


def merge_upsert_orders_sql() -> str:
    """Previous point's order fact (stamped at its end) upserted with the last point's new orders."""
    cols = ", ".join(ORDER_FACT_COLUMNS)
    stamp_a = "CAST((SELECT d FROM point_q) + INTERVAL 1 DAY AS TIMESTAMP)"
    stamp_b = "CAST((SELECT d FROM point_p) + INTERVAL 1 DAY AS TIMESTAMP)"
    return _with(["order_facts"]) + (
        f"SELECT {cols}, {stamp_a} AS _inserted_at, {stamp_a} AS _updated_at\n"
        "FROM order_facts_q AS t\n"
        "WHERE t.order_id NOT IN (SELECT order_id FROM order_facts_p\n"
        "    WHERE _source_loaded_at > (SELECT MAX(_source_loaded_at) FROM order_facts_q))\n"
        "UNION ALL\n"
        f"SELECT {', '.join('d.' + c for c in ORDER_FACT_COLUMNS)},\n"
        f"    CASE WHEN d.order_id IN (SELECT order_id FROM order_facts_q) THEN {stamp_a} ELSE {stamp_b} END,\n"
        f"    {stamp_b}\n"
        "FROM order_facts_p AS d\n"
        "WHERE d._source_loaded_at > (SELECT MAX(_source_loaded_at) FROM order_facts_q)")


# The statements themselves, composed once from the relation files.
DIMENSION_CHANGED_ROWS_SQL = dimension_changed_rows_sql()
FACT_HIGH_WATER_DELTA_SQL = fact_high_water_delta_sql()
UNKNOWN_MEMBER_REPAIR_SQL = unknown_member_repair_sql()
MERGE_UPSERT_ORDERS_SQL = merge_upsert_orders_sql()

REFRESH_SQL = {
    "dimension_changed_rows": DIMENSION_CHANGED_ROWS_SQL,
    "fact_high_water_delta": FACT_HIGH_WATER_DELTA_SQL,
    "unknown_member_repair": UNKNOWN_MEMBER_REPAIR_SQL,
    "merge_upsert_orders": MERGE_UPSERT_ORDERS_SQL,
}
