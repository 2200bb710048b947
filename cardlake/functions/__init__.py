"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cardlake.functions.columns import (
    END_OF_TIME,
    START_MARK,
    business_date,
    decimal_amount,
    end_of_time,
    event_time,
    full_name,
    midnight,
    next_second,
    null_safe_differs,
    nulls_last_key,
    seconds_between,
    shift_seconds,
    start_mark,
)

__all__ = [
    "END_OF_TIME",
    "START_MARK",
    "business_date",
    "decimal_amount",
    "end_of_time",
    "event_time",
    "full_name",
    "midnight",
    "next_second",
    "null_safe_differs",
    "nulls_last_key",
    "seconds_between",
    "shift_seconds",
    "start_mark",
]
