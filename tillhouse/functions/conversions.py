"""Lenient parsing of feed strings: invalid values become null instead of raising an error.

Valid formats are defined by regexes. ``cast`` and ``to_date`` would accept strings such as ``NaN``
or ``1d``, and depend on the session's ANSI mode, parser policy and time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ltrim, regexp_replace, substring_index, when

from tillhouse.functions import ColumnOrName, as_column

# Point-of-sale exports use month-first dates with optional leading zeros.
DATE_PATTERN = "M/d/yyyy"

_DECIMAL_REGEX = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"
_FLOAT_REGEX = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_NONZERO_FRACTION_REGEX = r"\.0*[1-9]"
_DATE_FIELDS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
}


def to_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse and truncate a plain decimal: ``12.7`` is 12, ``.5`` is 0, ``1e3`` is null."""
    text = as_column(text)
    integer_part = substring_index(ltrim(text), ".", 1)
    parsed = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast(data_type)
    )
    return when(text.rlike(_DECIMAL_REGEX), parsed)


def to_double(text: ColumnOrName) -> Column:
    """Parse a decimal with an optional exponent; overflow returns null instead of infinity."""
    text = as_column(text)
    parsed = text.try_cast("double")
    return when(text.rlike(_FLOAT_REGEX) & (F.abs(parsed) < float("inf")), parsed)


def to_date(text: ColumnOrName, pattern: str = DATE_PATTERN) -> Column:
    """Parse a valid date that exactly matches ``pattern`` (tokens: yyyy, M or MM, d or dd)."""
    tokens = re.findall(r"y+|M+|d+|.", pattern)
    if sorted(token[0] for token in tokens if token in _DATE_FIELDS) != ["M", "d", "y"]:
        raise ValueError(f"{pattern!r} must have one year, one month and one day")
    regex = (
        r"\A"
        + "".join(_DATE_FIELDS.get(token) or re.escape(token) for token in tokens)
        + r"\z"
    )
    text = as_column(text)
    iso_date = regexp_replace(text, regex, "${year}-${month}-${day}")
    return when(text.rlike(regex), iso_date.try_cast("date"))


def convert(
    text: ColumnOrName, data_type: str, date_pattern: str = DATE_PATTERN
) -> Column:
    """Convert a string column to ``int``, ``bigint``, ``double`` or ``date``."""
    if data_type in ("int", "bigint"):
        return to_integer(text, data_type)
    if data_type == "double":
        return to_double(text)
    if data_type == "date":
        return to_date(text, date_pattern)
    raise ValueError(f"no conversion from text to {data_type}")


def has_fraction(text: ColumnOrName) -> Column:
    """Return whether a plain decimal string has a nonzero fractional part."""
    return as_column(text).rlike(_NONZERO_FRACTION_REGEX)
