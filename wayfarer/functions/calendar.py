"""Calendar labels of wall-clock timestamps.

Fix times are ``TIMESTAMP_NTZ``: local wall-clock values with no zone. Every label here is
computed from the date and the hour field directly, so it never depends on the session time
zone (formatting a timestamp would shift values inside a daylight-saving gap).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.geometry import col

# English weekday names, Monday first, as Spark's EEEE pattern prints them.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_number(t="time") -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(F.to_date(col(t))) + F.lit(1)).cast("int")


def weekday_name(t="time") -> Column:
    """'Monday' to 'Sunday'."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday_number(t))


def is_workday(t="time") -> Column:
    """Monday to Friday; public holidays are not considered. Null time is not a workday."""
    return F.weekday(F.to_date(col(t))) < F.lit(5)


def hour_of_day(t="time") -> Column:
    return F.hour(col(t)).cast("int")


def year_label(t="time") -> Column:
    """'yyyy', zero-padded."""
    return F.lpad(F.year(col(t)).cast("string"), 4, "0")


def month_label(t="time") -> Column:
    """'MM', zero-padded."""
    return F.lpad(F.month(col(t)).cast("string"), 2, "0")


def year_month_label(t="time") -> Column:
    """'yyyy-MM'."""
    return F.concat_ws("-", year_label(t), month_label(t))


def date_label(t="time") -> Column:
    """'dd-MM-yyyy'."""
    d = F.to_date(col(t))
    return F.concat_ws(
        "-",
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )


def in_date_ranges(ranges: list[tuple[date, date]], t="time") -> Column:
    """Date of ``t`` lies in any of the closed ranges; null time is in none."""
    d = F.to_date(col(t))
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | d.between(F.lit(lo), F.lit(hi))
    return cond


def seasonal_ranges(years, first=(2, 1), last=(6, 30)) -> list[tuple[date, date]]:
    """One closed range per year, from month/day ``first`` to ``last``."""
    return [(date(y, *first), date(y, *last)) for y in years]


def in_years(years, t="time") -> Column:
    return F.year(col(t)).isin([int(y) for y in years])
