"""Helpers for comparing Spark results with DuckDB, and for building small tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import FACT_TABLE, FEED_COLUMNS
from tillhouse.sources.dataset import DATASET_TYPES, WAREHOUSE_NAMES, StarSchema

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
# Columns that are sums or ratios of doubles. Everything else, money included, must match exactly.
INEXACT_COLUMNS = {
    "avg_revenue",
    "confidence_ab",
    "confidence_ba",
    "correlation",
    "cumulative_share",
    "lift",
    "rating_sales_correlation",
    "score",
    "seasonal_index",
}


def dataset_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_at(owner: type, method: str, calls_before: int) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` on every call after the first ``calls_before``."""
    original_method = getattr(owner, method)
    call_counter = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= calls_before:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, call_or_crash):
        yield


def csv_text(
    records: Iterable[Mapping], columns: Sequence[str] = FEED_COLUMNS, **dialect
) -> str:
    """Format records as a point-of-sale CSV export with a header, leaving missing fields empty."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", **{"lineterminator": "\n", **dialect}
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def arrow_table(column_types: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given Spark column types, filling missing fields with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named dataset table."""
    return spark.createDataFrame(arrow_table(DATASET_TYPES[table_name], rows))


def make_star(spark: SparkSession, **tables: Iterable[Mapping]) -> StarSchema:
    """Build a star schema from rows keyed by table, e.g. ``wh_sales``; other tables are empty."""
    return StarSchema(
        lambda name: frame(
            spark, WAREHOUSE_NAMES[name], tables.get(WAREHOUSE_NAMES[name], [])
        )
    )


def with_sales(star: StarSchema, sales_df: DataFrame) -> StarSchema:
    return StarSchema(lambda name: sales_df if name == FACT_TABLE else star.table(name))


def write_dataset(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each dataset table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, column_types in DATASET_TYPES.items():
        pq.write_table(
            arrow_table(column_types, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASET_TYPES:
            path = Path(folder) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def collect_rows(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls last."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def nodes(df: DataFrame) -> list:
    """Return the nodes of the initial (pre-AQE) physical plan in breadth-first order."""
    plan = df._jdf.queryExecution().executedPlan()
    plan_nodes = [
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ]
    for node in plan_nodes:
        children = node.children()
        plan_nodes.extend(children.apply(index) for index in range(children.size()))
    return plan_nodes


def names(df: DataFrame) -> list[str]:
    return [node.nodeName() for node in nodes(df)]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan_nodes = [execution.executedPlan()]
    scanned_rows = 0
    for node in plan_nodes:
        if node.nodeName().startswith("Scan parquet"):
            scanned_rows += node.metrics().apply("numOutputRows").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            plan_nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            plan_nodes.append(node.plan())
        children = node.children()
        plan_nodes.extend(children.apply(index) for index in range(children.size()))
    return scanned_rows


def _sorted_rows(table: pa.Table) -> list[dict]:
    def normalize(value):
        if isinstance(value, dt.datetime):
            return value.timestamp()
        return value + 0.0 if isinstance(value, float) else value

    def sort_key(row: dict) -> str:
        return repr(
            [value for name, value in row.items() if name not in INEXACT_COLUMNS]
        )

    rows = [
        {name: normalize(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    return sorted(rows, key=sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert the tables have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in expected_row.items():
            if name in INEXACT_COLUMNS and None not in (value, actual_row[name]):
                matches = math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-12
                )
            else:
                matches = actual_row[name] == value
            assert matches, f"{name}: {actual_row[name]!r} != {value!r} in {actual_row}"
