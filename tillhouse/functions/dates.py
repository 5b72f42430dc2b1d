"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    regexp_replace,
    unix_micros,
    weekday,
    when,
    year,
)

from tillhouse.functions import ColumnOrName, as_column

_MICROSECONDS_PER_DAY = 86_400_000_000


def month_key(date: ColumnOrName) -> Column:
    """Return a date's month as a yyyyMM integer."""
    return year(date) * 100 + month(date)


def date_key(date: ColumnOrName) -> Column:
    """Return a date as a yyyyMMdd integer."""
    return month_key(date) * 100 + dayofmonth(date)


def date_from_key(key: ColumnOrName) -> Column:
    """Parse an eight-digit yyyyMMdd key as a date, returning null if it is invalid."""
    digits = as_column(key).cast("string")
    iso_date = regexp_replace(digits, "^(....)(..)(..)$", "$1-$2-$3")
    return when(digits.rlike("^[0-9]{8}$"), iso_date.try_cast("date"))


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the year, quarter, month and day-of-month columns, keyed by name."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "day": dayofmonth(date),
    }


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, for computing month differences."""
    return year(date) * 12 + month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``month_number``."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, 12) + 1, lit(1)
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, _MICROSECONDS_PER_DAY)
    return date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))
