"""Co-located storage for a fact table and a similarly large dimension.

Both are bucketed and sorted by the join key, so joins, aggregations and windows on that key need no
shuffle. Each bucket is processed by one task, so a key with a third of the rows would cause severe
skew. Fact rows for such hot keys are therefore stored in separate, unbucketed files that any number
of tasks can read in parallel.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stores import ParquetStore

_ROWS_PER_BUCKET = 1_000_000
# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000
# A key is hot if its row count exceeds the average bucket size divided by this factor, which
# bounds the number of hot keys.
_SHARES_PER_BUCKET = 4


@dataclass(frozen=True)
class ColocatedTables:
    """A co-located fact table and dimension, with hot keys split out.

    ``ordinary`` (the non-hot facts) and the full ``dimension`` are bucketed by ``key``. ``hot`` and
    ``hot_dimension`` hold the fact and dimension rows for the hot keys.
    """

    key: str
    ordinary: DataFrame
    dimension: DataFrame
    hot: DataFrame
    hot_dimension: DataFrame

    def joined(
        self,
        *columns: str,
        ordinary: DataFrame | None = None,
        hot: DataFrame | None = None,
    ) -> DataFrame:
        """Inner join the facts to the dimension, adding the given dimension columns.

        Pass DataFrames derived from the ``ordinary`` and ``hot`` facts to join those instead.
        """
        bucketed_dimension = self.dimension.select(self.key, *columns).hint("merge")
        hot_lookup = Lookup(self.hot_dimension.select(self.key, *columns), (self.key,))
        ordinary = (self.ordinary if ordinary is None else ordinary).join(
            bucketed_dimension, self.key
        )
        return ordinary.unionByName(
            enrich(self.hot if hot is None else hot, hot_lookup)
        )


def write_colocated(
    store: ParquetStore,
    name: str,
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    order: Sequence[str] = (),
    buckets: int | None = None,
) -> None:
    """Write the facts and dimension in full, as four tables prefixed with ``name``.

    Facts are sorted by ``order`` within each key. ``buckets`` defaults to one per million fact rows
    or Spark's default parallelism, whichever is greater.
    """
    spark, row_count = store.spark, facts.count()
    default_buckets = max(
        spark.sparkContext.defaultParallelism, ceil(row_count / _ROWS_PER_BUCKET)
    )
    buckets = min(buckets or default_buckets, _MAX_BUCKETS)
    dimension = dimension.withColumn(key, col(key).cast(facts.schema[key].dataType))
    store.write_note(name, "")

    is_hot = col("count") > max(1, row_count / (buckets * _SHARES_PER_BUCKET))
    store.write(
        f"{name}_hot_keys", facts.groupBy(key).count().where(is_hot).select(key)
    )
    hot_keys = broadcast(store.read(f"{name}_hot_keys"))

    def write_bucketed(table: str, df: DataFrame, *sort_columns: str) -> None:
        # Repartitioning uses the same hash as bucketing, so one task writes each bucket as one file.
        writer = (
            df.repartition(buckets, key)
            .write.bucketBy(buckets, key)
            .sortBy(key, *sort_columns)
        )
        catalog_table = _register_bucketed_table(store, table, key, buckets)
        writer.saveAsTable(
            catalog_table, "parquet", "overwrite", path=store.path(table).uri()
        )

    def filter_by_hot_keys(join_type: str) -> DataFrame:
        return facts.join(hot_keys, key, join_type).select(*facts.columns)

    writes = [
        lambda: write_bucketed(f"{name}_facts", filter_by_hot_keys("anti"), *order),
        lambda: write_bucketed(f"{name}_dimension", dimension),
        lambda: store.write(
            f"{name}_hot_facts",
            filter_by_hot_keys("semi").sortWithinPartitions(key, *order),
        ),
    ]
    run_concurrently(spark, lambda write: write(), writes)
    schemas = {
        f"{name}_facts": facts.schema.toDDL(),
        f"{name}_dimension": dimension.schema.toDDL(),
    }
    store.write_note(
        name, json.dumps({"key": key, "buckets": buckets, "columns": schemas})
    )


def read_colocated(store: ParquetStore, name: str) -> ColocatedTables:
    """Read the output of ``write_colocated``. Works in any session, even with a new catalog."""
    if not (layout_json := store.read_note(name)):
        raise FileNotFoundError(f"{name} is not stored completely in {store.root}")
    spark = store.spark
    layout = json.loads(layout_json)
    key = layout["key"]
    buckets = layout["buckets"]
    schemas = layout["columns"]

    def read_bucketed(table: str) -> DataFrame:
        catalog_table = _register_bucketed_table(store, table, key, buckets)
        location = store.path(table).uri().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog_table} ({schemas[table]}) "
            f"USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.refreshTable(catalog_table)
        return spark.table(catalog_table)

    dimension = read_bucketed(f"{name}_dimension")
    hot_dimension = dimension.join(
        broadcast(store.read(f"{name}_hot_keys")), key, "semi"
    )
    hot_facts = store.read(f"{name}_hot_facts")
    return ColocatedTables(
        key,
        read_bucketed(f"{name}_facts"),
        dimension,
        hot_facts,
        materialize(hot_dimension),
    )


def _register_bucketed_table(
    store: ParquetStore, table: str, key: str, buckets: int
) -> str:
    """Return a deterministic catalog table name for this path and bucket layout.

    A catalog entry is needed because Spark stores bucketing metadata only in the catalog.
    """
    digest = hashlib.sha256(
        f"{store.path(table).uri()} {key} {buckets}".encode()
    ).hexdigest()
    return f"tillhouse_{digest[:24]}"
