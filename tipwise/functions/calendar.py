"""Calendar column expressions on wall-clock (TIMESTAMP_NTZ) order times.

All period starts are built with date arithmetic and ``make_timestamp_ntz``
so they never pass through the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (index 0 = Monday).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English month names, January first (month 1).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]

# Seasons in report order; Spring is March to May, then three months each.
SEASON_NAMES = ["Spring", "Summer", "Autumn", "Winter"]

MICROS_PER_HOUR = 3_600_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of_day(ts) -> Column:
    return F.hour(_c(ts)).cast("int")


def day_of_week(ts) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(ts)).cast("int")


def is_weekend(ts) -> Column:
    return day_of_week(ts).isin(5, 6)


def month_of_year(ts) -> Column:
    return F.month(_c(ts)).cast("int")


def season_index(ts) -> Column:
    """0 Spring (Mar-May), 1 Summer (Jun-Aug), 2 Autumn (Sep-Nov), 3 Winter (Dec-Feb)."""
    return (F.pmod(month_of_year(ts) - 3, F.lit(12)) / 3).cast("int")


def cyclic(value, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*value/period."""
    angle = _c(value).cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def day_start(ts) -> Column:
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def week_start(ts) -> Column:
    """Monday 00:00 of the Monday-to-Sunday week."""
    return F.date_sub(F.to_date(_c(ts)), day_of_week(ts)).cast("timestamp_ntz")


def month_start(ts) -> Column:
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def quarter_start(ts) -> Column:
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), (F.quarter(c) - 1) * 3 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def year_start(ts) -> Column:
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


PERIOD_STARTS = {
    "H": hour_start, "D": day_start, "W": week_start, "M": month_start,
    "Q": quarter_start, "Y": year_start, "A": year_start,
}


# Three-letter anchors of weekly periods (the weekday a week ends on), Monday first.
WEEKDAY_ANCHORS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]

# Three-letter anchors of quarterly and yearly periods (the month a period ends in), January first.
MONTH_ANCHORS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _anchored_week_start(ts, end_day: int) -> Column:
    """Start of the 7-day week that ends on weekday ``end_day`` (Monday = 0)."""
    first = (end_day + 1) % 7
    back = F.pmod(day_of_week(ts) - F.lit(first), F.lit(7))
    return F.date_sub(F.to_date(_c(ts)), back).cast("timestamp_ntz")


def _anchored_month_start(ts, end_month: int, length: int) -> Column:
    """Start of the ``length``-month period whose last month is ``end_month`` (1-12)."""
    first = end_month % 12 + 1
    back = F.pmod(month_of_year(ts) - F.lit(first), F.lit(length))
    return F.add_months(F.trunc(F.to_date(_c(ts)), "month"), -back).cast("timestamp_ntz")


def period_start(ts, period: str) -> Column:
    """Start of the period holding ``ts``.

    Periods: H, D, W (Monday to Sunday), M, Q, Y (or A). Anchored forms name
    the period's last unit: ``W-SAT`` is Sunday to Saturday, ``Q-MAR`` are
    quarters ending in March, June, September and December, ``Y-JUN`` years
    running July to June.
    """
    code = period.upper()
    if code in PERIOD_STARTS:
        return PERIOD_STARTS[code](ts)
    base, _, anchor = code.partition("-")
    if base == "W" and anchor in WEEKDAY_ANCHORS:
        return _anchored_week_start(ts, WEEKDAY_ANCHORS.index(anchor))
    if base == "Q" and anchor in MONTH_ANCHORS:
        return _anchored_month_start(ts, MONTH_ANCHORS.index(anchor) + 1, 3)
    if base in ("Y", "A") and anchor in MONTH_ANCHORS:
        return _anchored_month_start(ts, MONTH_ANCHORS.index(anchor) + 1, 12)
    raise ValueError(f"unsupported period {period!r}; use one of {sorted(PERIOD_STARTS)} or an anchored form")


def period_label(ts, period: str) -> Column:
    """Text label of the period holding ``ts``: its start as yyyy-MM-dd (with HH:00 for hours)."""
    fmt = "yyyy-MM-dd HH:00" if period.upper() == "H" else "yyyy-MM-dd"
    return F.date_format(period_start(ts, period), fmt)


def elapsed_hours(start, end) -> Column:
    """Fractional hours from ``start`` to ``end``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def weekday_name(index) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _c(index) + 1)


def month_name(month) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _c(month))
