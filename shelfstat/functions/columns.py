"""Column expressions shared by the jobs.

All money stays decimal. `round` on decimals rounds half away from zero,
which is the rounding every report uses. Division goes through
`try_divide` so that a zero divisor yields NULL instead of failing under
ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def is_value(c: Column | str, value) -> Column:
    """Whether `c` has this value; true for all rows if the value is None."""
    return F.lit(True) if value is None else col_or(c) == F.lit(value)


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 4) -> Column:
    """The quotient of two whole numbers as an exact decimal, rounded once, half away from zero.

    Both are taken as decimal(20,0), for which Spark keeps 18 decimals of the
    quotient. Wider operands would leave it six, and round a second time. A
    zero or NULL denominator gives NULL.
    """
    num, den = (col_or(c).cast("decimal(20,0)") for c in (numerator, denominator))
    return F.round(F.try_divide(num, den), scale).cast(f"decimal(38,{scale})")


def whole_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator rounded half away from zero to a whole number (bigint)."""
    return ratio(numerator, denominator, 0).cast("bigint")


def amount(units: Column | str, price: Column | str) -> Column:
    """units * price, exact to the cent."""
    return (col_or(units).cast("decimal(20,0)") * col_or(price)).cast("decimal(38,2)")


def money(c: Column) -> Column:
    return c.cast("decimal(38,2)")


def discounted(gross: Column, percent: Column) -> Column:
    """round(gross - gross * percent / 100, 2), half away from zero."""
    g = gross.cast("decimal(28,2)")
    p = percent.cast("decimal(5,1)")
    return F.round(g - g * p / F.lit(100), 2).cast("decimal(38,2)")


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_or(c), F.lit(0))


def weekday_name(ts: Column | str) -> Column:
    """Lower-case English weekday name; weekday() is 0 on Monday."""
    return weekday_name_of_index(F.weekday(col_or(ts)))


def weekday_name_of_index(index: Column) -> Column:
    """Lower-case English weekday name of a 0-based weekday index (0 = Monday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, index + 1)


def day_end(day: dt.date) -> Column:
    """The last instant (23:59:59.999999) of `day` as a wall-clock timestamp."""
    nxt = day + dt.timedelta(days=1)
    return F.lit(dt.datetime(nxt.year, nxt.month, nxt.day)).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")


def day_start(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def work_days(as_of: dt.date, hired: Column | str) -> Column:
    """Working days since hire: calendar days minus round(days / 365.25 * 104)."""
    days = F.datediff(F.lit(as_of), col_or(hired))
    weekends = F.round(days.cast("decimal(20,0)") * F.lit(104) / F.lit(365.25).cast("decimal(6,2)"), 0)
    return (days - weekends).cast("bigint")


def calendar_age(as_of: dt.date, born: Column | str) -> Column:
    """Difference of calendar years, regardless of birthday."""
    return F.lit(as_of.year) - F.year(col_or(born))
