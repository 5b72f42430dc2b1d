"""Readers for a star schema and for a dataset folder with raw, staging and warehouse layers."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse import model
from tillhouse.model import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER


class StarSchema:
    """The fact table and its six dimensions, each loaded lazily on first access.

    ``read`` is any callable that takes a table name such as ``dim_store``, e.g. a store's ``read``
    method. Every dimension has one row per key. Referential integrity is not enforced: a sale may
    have no matching dimension row, and a dimension row may have no sales.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read
        self._open: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = self._read(name)
        return self._open[name]

    @property
    def sales(self) -> DataFrame:
        return self.table(model.FACT_TABLE)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMER.table)

    @property
    def sellers(self) -> DataFrame:
        return self.table(SELLER.table)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCT.table)

    @property
    def stores(self) -> DataFrame:
        return self.table(STORE.table)

    @property
    def suppliers(self) -> DataFrame:
        return self.table(SUPPLIER.table)

    @property
    def dates(self) -> DataFrame:
        return self.table(model.DATE_TABLE)


# Maps star schema table names to their names in a dataset folder.
WAREHOUSE_NAMES = {
    CUSTOMER.table: "wh_customers",
    SELLER.table: "wh_sellers",
    PRODUCT.table: "wh_products",
    STORE.table: "wh_stores",
    SUPPLIER.table: "wh_suppliers",
    model.DATE_TABLE: "wh_dates",
    model.FACT_TABLE: "wh_sales",
}

DATASET_TYPES = {
    "feed_files": {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp",
        "content": "string",
    },
    "feed_records": {"record_id": "bigint"}
    | dict.fromkeys(model.FEED_COLUMNS, "string"),
    "staged_sales": {**model.FEED_TYPES, "loaded_at": "timestamp"},
    "wh_sales": {
        "source_sale_id": "bigint",
        **{entity.key: "string" for entity in model.ENTITIES},
        "date_key": "bigint",
        "sale_quantity": "int",
        "sale_total_price": "double",
    },
    "wh_dates": {"date_key": "bigint", "full_date": "date"}
    | dict.fromkeys(("year", "quarter", "month", "day"), "int"),
    **{WAREHOUSE_NAMES[entity.table]: entity.column_types for entity in model.ENTITIES},
}


class Dataset:
    """A folder of ``<table>.parquet`` files or folders, as listed in ``DATASET_TYPES``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(model.to_ddl(DATASET_TYPES[name])).parquet(
            self.path(name)
        )

    @cached_property
    def feed_files(self) -> DataFrame:
        """The archive of CSV exports: one row per file, with its full contents."""
        return self.read("feed_files")

    @cached_property
    def feed_records(self) -> DataFrame:
        """Feed records parsed into string columns, before type conversion."""
        return self.read("feed_records")

    @cached_property
    def staged_sales(self) -> DataFrame:
        """Typed sales not yet merged into the warehouse, with their load timestamps."""
        return self.read("staged_sales")

    @cached_property
    def star(self) -> StarSchema:
        """The star schema of the stored warehouse."""
        return StarSchema(lambda table: self.read(WAREHOUSE_NAMES[table]))
