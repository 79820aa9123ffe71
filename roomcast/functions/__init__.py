"""Column-level helpers shared by every operator."""

from roomcast.functions.dates import (
    calendar_columns,
    day_range,
    first_day_on_or_after,
    midnight,
    parse_day,
    parse_day_or_timestamp,
    parse_timestamp_text,
    whole_days_between,
)
from roomcast.functions.numeric import (
    exact_mean,
    exact_sum,
    nan_to_null,
    parse_plain_number,
    percent_change,
    round_half_even,
    safe_ratio,
    strip_text,
)
from roomcast.functions.text import normalize_header, normalized_names, unescape_html

__all__ = [
    "calendar_columns",
    "day_range",
    "exact_mean",
    "exact_sum",
    "first_day_on_or_after",
    "midnight",
    "nan_to_null",
    "normalize_header",
    "normalized_names",
    "parse_day",
    "parse_day_or_timestamp",
    "parse_plain_number",
    "parse_timestamp_text",
    "percent_change",
    "round_half_even",
    "safe_ratio",
    "strip_text",
    "unescape_html",
    "whole_days_between",
]
