"""Scalar column expressions shared by every layer.

All helpers return ``Column`` objects, so they stay inside whole-stage codegen.
Time helpers work on ``TIMESTAMP_NTZ`` values and do not depend on the session
time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def r(col: ColumnOrName, places: int) -> Column:
    """Round half to even at ``places`` decimals, the way ``numpy.rint`` does.

    Spark's ``round`` rounds half up (0.125 -> 0.13); here 0.125 -> 0.12.
    """
    scale = float(10**places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def without_nan(col: ColumnOrName) -> Column:
    """The column with NaN replaced by NULL, so that "missing" has one encoding."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def present(col: ColumnOrName) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def flag(predicate: Column) -> Column:
    """A non-null boolean: a predicate that evaluates to NULL counts as false."""
    return F.coalesce(predicate, F.lit(False))


def in_labels(col: ColumnOrName, labels: Iterable[str]) -> Column:
    """Exact, case-sensitive label membership; NULL is false."""
    return flag(_c(col).isin(list(labels)))


def in_range(col: ColumnOrName, low: float, high: float) -> Column:
    """Inclusive range check; NULL and NaN are false."""
    c = _c(col)
    return flag(present(c) & c.between(F.lit(low), F.lit(high)))


def positive(col: ColumnOrName) -> Column:
    """Strictly positive; NULL and NaN are false."""
    c = _c(col)
    return flag(present(c) & (c > 0))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def exact_mean(col: ColumnOrName, scale: int = 10) -> Column:
    """Mean of already-rounded values, summed exactly as decimals before dividing.

    Averages of rounded KPI values often land on a rounding tie; summing in
    decimal makes the result independent of partition order.
    """
    c = _c(col)
    total = F.sum(c.cast(f"decimal(38,{scale})")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))


def epoch_micros(col: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ`` value."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(col))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(1e6)


def minute_floor(col: ColumnOrName) -> Column:
    """A ``TIMESTAMP_NTZ`` truncated to the whole minute."""
    c = _c(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0).cast("decimal(8,6)")
    )


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a naive ``datetime`` or ISO text, independent of any time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def shift_of(ts: ColumnOrName) -> Column:
    """Shift label of a timestamp: Day [06, 14), Evening [14, 22), otherwise Night."""
    h = F.hour(_c(ts))
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h >= 6) & (h < 14), F.lit("Day"))
        .when((h >= 14) & (h < 22), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def add_calendar(df, ts: str, *, hour: bool = False, shift: bool = False):
    """Add ``date`` and ISO ``week`` (and optionally ``hour`` and ``shift``) from ``ts``."""
    cols = {"date": F.to_date(F.col(ts))}
    if hour:
        cols["hour"] = F.hour(F.col(ts))
    if shift:
        cols["shift"] = shift_of(ts)
    cols["week"] = F.weekofyear(F.col(ts))
    return df.withColumns(cols)

