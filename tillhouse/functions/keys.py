"""Hash keys computed from each row's own values, so loading needs no lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    to_json,
    transform,
)

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.text import trim_and_lower, normalize_nfc

# Delimiter used to concatenate natural key columns before hashing.
KEY_SEPARATOR = "||"


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 of the columns concatenated with ``||``.

    Nulls are skipped together with their separator, so the key is never null, but
    ``(a, null, b)`` and ``(a, b, null)`` collide. ``canonical_key`` has no such collisions.
    """
    return sha2(concat_ws(KEY_SEPARATOR, *columns), 256)


def canonical_key(*columns: ColumnOrName) -> Column:
    """Return a hash key that ignores case, padding and Unicode form but keeps column boundaries.

    Each value is encoded as ``<byte length>:<value>``; null is treated as an empty string.
    """
    normalized = [
        trim_and_lower(normalize_nfc(coalesce(as_column(column), lit(""))))
        for column in columns
    ]
    length_prefixed = transform(
        array(*normalized), lambda x: concat_ws(":", octet_length(x), x)
    )
    return sha2(array_join(length_prefixed, ""), 256)


def comparable_text(df: DataFrame, column_name: str) -> Column:
    """Cast a column so its strings are equal exactly when its values are; -0.0 becomes 0.0."""
    data_type = df.schema[column_name].dataType.typeName()
    if data_type == "string":
        return col(column_name)
    return (col(column_name) + 0.0 if data_type == "double" else col(column_name)).cast(
        "string"
    )


def fingerprint(df: DataFrame, column_names: tuple[str, ...]) -> Column:
    """Return a SHA-256 row hash that matches only when all the given columns are equal.

    Comparing rows then shuffles only 64 characters each. Null and empty strings hash differently.
    """
    return sha2(
        to_json(array(*[comparable_text(df, name) for name in column_names])), 256
    )
