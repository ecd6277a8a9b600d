"""Column-level helpers shared by the operators: validation, time parsing and exact rounding."""

from questlog.functions.rounding import money, ratio_half_up, round_money
from questlog.functions.timeparse import (
    is_utc_instant_text,
    parse_date_text,
    parse_utc_instant,
    utc_date_of_text,
    week_start,
)
from questlog.functions.validation import rejection_reason, valid_raw_row

__all__ = [
    "money", "ratio_half_up", "round_money",
    "is_utc_instant_text", "parse_date_text", "parse_utc_instant", "utc_date_of_text", "week_start",
    "rejection_reason", "valid_raw_row",
]
