"""Column-expression helpers: rounding, validity flags, calendar and time arithmetic."""

from linewise.functions.exprs import (
    add_calendar,
    epoch_micros,
    exact_mean,
    flag,
    in_labels,
    in_range,
    minute_floor,
    ntz_literal,
    positive,
    present,
    r,
    safe_ratio,
    seconds_between,
    shift_of,
    without_nan,
)

__all__ = [
    "add_calendar",
    "epoch_micros",
    "exact_mean",
    "flag",
    "in_labels",
    "in_range",
    "minute_floor",
    "ntz_literal",
    "positive",
    "present",
    "r",
    "safe_ratio",
    "seconds_between",
    "shift_of",
    "without_nan",
]
