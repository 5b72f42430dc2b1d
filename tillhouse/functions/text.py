"""Text normalization for matching user-entered values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    trim,
    when,
)

from tillhouse.functions import ColumnOrName, as_column


def trim_and_lower(text: ColumnOrName) -> Column:
    """Trim spaces and convert to lowercase."""
    return lower(trim(text))


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC, composing letters and their accents into single characters.

    Spark has no built-in for this but bundles ICU, which is called only for non-ASCII text.
    """
    text = as_column(text)
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words; null yields an empty array."""
    lowercase_text = lower(coalesce(as_column(text), lit("")))
    return regexp_extract_all(lowercase_text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
