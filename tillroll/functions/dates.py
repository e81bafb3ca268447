"""Date and time expressions. Timestamps are naive shop-local times, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    extract,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    to_date,
    trunc,
    year,
)

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``, unlike ``datediff``, which counts date boundaries."""
    return extract(lit("day"), end - start)


def hour_start(time_col: Column | str = "invoice_date") -> Column:
    """Truncate ``time_col`` to the hour as ``hour_start``, avoiding the time zone conversion in ``date_trunc``."""
    return (
        to_date(time_col).cast("timestamp_ntz") + make_dt_interval(hours=hour(time_col))
    ).alias("hour_start")


def sale_date(time_col: Column | str = "invoice_date") -> Column:
    """Return the date of ``time_col`` as ``sale_date``."""
    return to_date(time_col).alias("sale_date")


def month_start(time_col: Column | str = "invoice_date") -> Column:
    """Truncate ``time_col`` to the first day of the month as ``month_start``."""
    return trunc(time_col, "month").alias("month_start")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def weekday_no(time_col: Column | str) -> Column:
    """Return the ISO weekday number (1 = Monday, 7 = Sunday) as ``weekday_no``."""
    return (F.weekday(time_col) + 1).alias("weekday_no")


def weekday_name(weekday: Column) -> Column:
    """Return the English name of an ISO weekday number, regardless of locale."""
    return element_at(lit(list(WEEKDAY_NAMES)), weekday).alias("weekday_name")


def season_flags(time_col: Column | str) -> list[Column]:
    """Return ``month_num`` and the 0/1 holiday season flags ``is_december`` and ``is_q4``."""
    return [
        month(time_col).alias("month_num"),
        (month(time_col) == 12).cast("int").alias("is_december"),
        (quarter(time_col) == 4).cast("int").alias("is_q4"),
    ]


def calendar_parts(date: str) -> list[Column]:
    """Return the date dimensions used in sales reports: year, month, season flags and weekday."""
    weekday = weekday_no(date)
    return [
        year(date).alias("sale_year"),
        month_start(date),
        *season_flags(date),
        weekday,
        weekday_name(weekday),
    ]
