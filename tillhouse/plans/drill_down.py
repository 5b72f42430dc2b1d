"""Selective star schema queries that process only a small fraction of the fact table.

Filters are applied to the dimensions first. Matching dates drive partition pruning on the fact
table, and the other matching keys become Bloom filters applied during the scan. Only the
remaining rows are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, expr, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import total
from tillhouse.model import DATE_TABLE, DIMENSION_KEYS, ENTITIES
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize

PERIOD = "period"

# Maps each attribute to its dimension table.
ATTRIBUTE_TABLES = {
    name: entity.table for entity in ENTITIES for name in entity.attributes
} | (dict.fromkeys(("full_date", "year", "quarter", "month", "day"), DATE_TABLE))


def period() -> Column:
    """Derive the month from ``date_key`` alone, so the fact table and date dimension agree."""
    return expr("date_key div 100")


@dataclass(frozen=True)
class DrillDownQuery:
    """A query that aggregates the sales matching every filter in ``where``, grouped by ``by``.

    ``where`` maps an attribute to a value, a list of allowed values, or a function that takes the
    column and returns a predicate. Strings are compared exactly, and null never matches. A sale is
    included only if its keys exist in every dimension the query references. Partition pruning
    applies if the fact table is partitioned by ``period``.
    """

    star: StarSchema
    where: Mapping[str, object]
    by: Sequence[str] = ()

    def __post_init__(self):
        if unknown := {*self.where, *self.by} - ATTRIBUTE_TABLES.keys():
            raise ValueError(f"no dimension has the attributes {sorted(unknown)}")

    def answer(self) -> DataFrame:
        """Return the order count, distinct customers, total quantity and revenue per group."""
        lookups = [
            Lookup(
                self._chosen.get(table) or self._members(table),
                (DIMENSION_KEYS[table],),
            )
            for table in self._tables(*self.where, *self.by)
        ]
        # Materialize the candidates so Spark picks join strategies based on their actual size.
        sales = enrich(materialize(self.candidates()), *lookups)
        return sales.groupBy(*self.by).agg(
            count("*").alias("orders_count"),
            count_distinct("customer_key").alias("customers"),
            F.sum("sale_quantity").alias("total_quantity"),
            total(AMOUNT_PAID).alias("total_revenue"),
        )

    def candidates(self) -> DataFrame:
        """Pre-filter sales without shuffling them, keeping all matches and a few false positives."""
        sales = self.star.sales
        for table, dimension in self._chosen.items():
            if table == DATE_TABLE:
                sales = _filter_by_dates(sales, dimension)
            sales = apply_bloom_filter(sales, dimension, DIMENSION_KEYS[table])
        join_keys = [
            DIMENSION_KEYS[table] for table in self._tables(*self.where, *self.by)
        ]
        return sales.select(
            *dict.fromkeys(["customer_key", *join_keys]), "sale_quantity", AMOUNT_PAID
        )

    @staticmethod
    def _tables(*attributes: str) -> list[str]:
        return list(dict.fromkeys(ATTRIBUTE_TABLES[name] for name in attributes))

    def _members(self, table: str) -> DataFrame:
        """Apply a dimension's filters and select its key and grouping attributes."""
        dimension = self.star.table(table)
        for name, condition in self.where.items():
            if ATTRIBUTE_TABLES[name] == table:
                dimension = dimension.where(_build_predicate(condition)(col(name)))
        return dimension.select(
            DIMENSION_KEYS[table], *[c for c in self.by if ATTRIBUTE_TABLES[c] == table]
        )

    @cached_property
    def _chosen(self) -> dict[str, DataFrame]:
        """The filtered dimensions referenced by ``where``, each materialized once."""
        tables = self._tables(*self.where)
        spark = self.star.sales.sparkSession
        dimensions = run_concurrently(
            spark, lambda table: materialize(self._members(table)), tables
        )
        return dict(zip(tables, dimensions))


def _build_predicate(condition: object) -> Callable[[Column], Column]:
    if callable(condition):
        return condition
    allowed_values = (
        condition if isinstance(condition, list | tuple | set) else [condition]
    )
    return lambda column: column.isin(*allowed_values)


def _filter_by_dates(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter sales by literal months and date bounds to prune partitions and skip row groups.

    Spark's dynamic partition pruning applies only when it can reuse a broadcast. Collecting the
    months is safe because their number is bounded by the date range.
    """
    months, min_date_key, max_date_key = dates.agg(
        collect_set(period()), F.min("date_key"), F.max("date_key")
    ).first()
    if PERIOD in sales.columns:
        sales = sales.where(col(PERIOD).isin(months))
    return sales.where(col("date_key").between(lit(min_date_key), lit(max_date_key)))
