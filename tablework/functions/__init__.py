"""Column expressions: lenient parsing and text rules."""

from tablework.functions.parsing import (
    date_at_midnight,
    drop_date_text,
    parse_day_month_year,
    parse_int_truncated,
    parse_number,
    timestamp_from_parts,
)

__all__ = [
    "date_at_midnight",
    "drop_date_text",
    "parse_day_month_year",
    "parse_int_truncated",
    "parse_number",
    "timestamp_from_parts",
]
