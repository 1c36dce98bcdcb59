"""Column functions used by the loads and reports."""

from starmart.functions.columns import (
    clean_text,
    empty_to_null,
    hex_color,
    is_bad_date,
    is_integer_text,
    minutes_decimal,
    percent_text,
    strip_cr,
    to_date,
    to_int,
    trim_spaces,
    year_of,
)
from starmart.functions.gtfs import (
    event_time,
    is_schedule_time,
    schedule_hour,
    schedule_seconds,
    time_key,
)

__all__ = [
    "clean_text",
    "empty_to_null",
    "event_time",
    "hex_color",
    "is_bad_date",
    "is_integer_text",
    "is_schedule_time",
    "minutes_decimal",
    "percent_text",
    "schedule_hour",
    "schedule_seconds",
    "strip_cr",
    "time_key",
    "to_date",
    "to_int",
    "trim_spaces",
    "year_of",
]
