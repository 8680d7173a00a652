"""Column expressions shared by every job."""

from caclens.functions.expressions import (
    clean_channel,
    clean_state,
    count_flag,
    days_between,
    md5_uniform,
    month_start,
    ratio,
    round_half_away,
    safe_divide,
    utc_date,
    week_start,
)

__all__ = [
    "clean_channel",
    "clean_state",
    "count_flag",
    "days_between",
    "md5_uniform",
    "month_start",
    "ratio",
    "round_half_away",
    "safe_divide",
    "utc_date",
    "week_start",
]
