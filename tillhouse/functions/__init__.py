"""Column expressions built from native Spark functions, so they run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column
