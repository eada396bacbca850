"""Calendar helpers: strict ISO dates and calendar period boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months per resampling period. "daily" keeps each series' own dates.
PERIOD_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}
INTERVALS = ("daily", "monthly", "quarterly", "yearly")

_TRUNC_UNIT = {"monthly": "month", "quarterly": "quarter", "yearly": "year"}
# Exactly four-digit year (0001 or later), two-digit month and day, nothing else.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` strictly: null unless the text is exactly that form
    and names a real calendar day (no 2019-02-30, no spaces, no other layout).

    The pattern fixes the layout, so the cast only has to validate the day."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_iso_date(text: Column) -> Column:
    """True when ``text`` is a strict ISO calendar date; false for null."""
    return F.coalesce(iso_date(text).isNotNull(), F.lit(False))


def check_interval(interval: str) -> str:
    interval = interval.lower()
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {INTERVALS}, got {interval!r}")
    return interval


def period_start(date: Column, interval: str) -> Column:
    """First day of the calendar month, quarter or year holding ``date``."""
    return F.trunc(date, _TRUNC_UNIT[check_interval(interval)])


def period_end_of_start(start: Column, interval: str) -> Column:
    """Last day of the period that begins on ``start``."""
    return F.last_day(F.add_months(start, PERIOD_MONTHS[check_interval(interval)] - 1))


def period_end(date: Column, interval: str) -> Column:
    """Last day of the period holding ``date``; ``daily`` is the identity."""
    if check_interval(interval) == "daily":
        return date
    return period_end_of_start(period_start(date, interval), interval)


def month_end(date: Column) -> Column:
    return F.last_day(date)


def quarter_end(date: Column) -> Column:
    return period_end(date, "quarterly")


def year_end(date: Column) -> Column:
    return F.make_date(F.year(date), F.lit(12), F.lit(31))
