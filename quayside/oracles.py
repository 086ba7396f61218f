"""Reference SQL for DuckDB, used to test queries against an independent engine.

Each ``quayside/plans/sql/<name>.sql`` file holds one SELECT computing the relation of
that name from the raw feed tables (``raw_customers`` ... ``raw_inventory``) or from other
relations defined the same way. ``reference_sql(name)`` returns a complete statement:
the relations it depends on as CTEs, followed by its own SELECT.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
RAW_TABLES = {"raw_customers", "raw_products", "raw_order_headers", "raw_order_lines", "raw_inventory"}


@cache
def _pieces() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(SQL_DIR.glob("*.sql"))}


def _dependencies(name: str, pieces: dict[str, str], seen: list[str]) -> None:
    for other in pieces:
        if other != name and other not in seen and re.search(rf"\b{other}\b", pieces[name]):
            _dependencies(other, pieces, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The full DuckDB statement computing ``name``."""
    pieces = _pieces()
    order: list[str] = []
    _dependencies(name, pieces, order)
    ctes = [f"{n} AS (\n{pieces[n]}\n)" for n in order if n != name]
    if not ctes:
        return pieces[name]
    body = pieces[name]
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS {name}_result"
    return "WITH " + ",\n".join(ctes) + "\n" + body


def load_day(column: str = "_loaded_at") -> str:
    """UTC calendar day of a load instant, independent of the session time zone."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def relations_through(names: list[str], cutoff: str, suffix: str) -> list[str]:
    """CTEs computing ``names`` (and what they need) over raw rows loaded by ``cutoff``.

    Every relation is renamed with ``suffix``; the raw tables are filtered to rows whose
    UTC load day is on or before the SQL expression ``cutoff``.
    """
    pieces = _pieces()
    order: list[str] = []
    for name in names:
        _dependencies(name, pieces, order)
    renames = {n: n + suffix for n in order} | {t: t + suffix for t in RAW_TABLES}
    pattern = re.compile(r"\b(" + "|".join(sorted(renames, key=len, reverse=True)) + r")\b")
    ctes = [f"{t}{suffix} AS (SELECT * FROM {t} WHERE {load_day()} <= ({cutoff}))" for t in sorted(RAW_TABLES)]
    ctes += [f"{n}{suffix} AS (\n{pattern.sub(lambda m: renames[m.group(1)], pieces[n])}\n)" for n in order]
    return ctes


def reference_sql() -> dict[str, str]:
    """Statement per relation that has a SQL file."""
    return {name: statement(name) for name in _pieces()}
