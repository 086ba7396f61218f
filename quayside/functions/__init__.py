"""Column expressions shared by the warehouse: safe typing of raw text, hashing, rendering."""

from quayside.functions.typing import (
    clean_text,
    delivery_date_from_name,
    parse_bool,
    parse_date,
    parse_money,
    parse_utc_time,
    parse_whole_number,
    record_hash,
)

__all__ = [
    "clean_text",
    "delivery_date_from_name",
    "parse_bool",
    "parse_date",
    "parse_money",
    "parse_utc_time",
    "parse_whole_number",
    "record_hash",
]
