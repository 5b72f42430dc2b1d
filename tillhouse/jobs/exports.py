"""Export the warehouse to other tools: spreadsheets, document stores and graph stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.model import STORE, SUPPLIER
from tillhouse.operators.shaping import union_with_labels
from tillhouse.plans import reshaping
from tillhouse.plans.marts import STANDARD_MARTS, build_marts
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.stores import TableStore, publish

WIDE_TABLE = "sales_wide"
LOCATION_TABLE = "dim_location"


def export_wide_table(star: StarSchema, store: TableStore) -> dict[str, int]:
    """Write ``sales_wide``, one denormalized row per sale, for tools that cannot join."""
    return publish(store, {WIDE_TABLE: reshaping.denormalize_sales(star)})


def export_snowflake(star: StarSchema, store: TableStore) -> dict[str, int]:
    """Write ``snowflake_store``, ``snowflake_supplier`` and the ``dim_location`` they reference."""
    tables = {
        f"snowflake_{entity.name}": reshaping.with_location_key(
            star.table(entity.table), entity
        )
        for entity in (STORE, SUPPLIER)
    }
    return publish(
        store, {LOCATION_TABLE: reshaping.build_location_dimension(star), **tables}
    )


def export_graph(star: StarSchema, store: TableStore) -> dict[str, int]:
    """Write a ``nodes_<kind>`` table per node kind and an ``edges_<relation>`` table per relation."""
    nodes = {
        f"nodes_{kind.name}": star.table(kind.table) for kind in reshaping.NODE_KINDS
    }
    edges = {
        f"edges_{relation}": reshaping.edges(star, source)
        for relation, source in reshaping.RELATIONS.items()
    }
    return publish(store, nodes | edges)


def read_edges(store: TableStore) -> DataFrame:
    """Read all exported edges into one DataFrame with a ``relation`` column."""
    edges = {
        relation: store.read(f"edges_{relation}") for relation in reshaping.RELATIONS
    }
    return union_with_labels(edges, "relation")


def export_documents(
    star: StarSchema, folder: str, marts: Sequence[str] = STANDARD_MARTS
) -> None:
    """Overwrite one JSON Lines directory per mart: ``{"document_id": ..., "document": {...}}``."""
    tables = build_marts(star, marts)

    def write_documents(name: str) -> None:
        documents = reshaping.documents(tables[name], name)
        documents.write.json(
            f"{folder}/{name}", mode="overwrite", ignoreNullFields=False
        )

    run_concurrently(star.sales.sparkSession, write_documents, marts)


def read_documents(
    spark: SparkSession, folder: str, marts: Sequence[str] = STANDARD_MARTS
) -> DataFrame:
    """Read the exported documents as JSON strings, with the mart name in ``collection``."""
    reader = spark.read.schema("document_id string, document string").option(
        "mode", "FAILFAST"
    )
    return union_with_labels(
        {name: reader.json(f"{folder}/{name}") for name in marts}, "collection"
    )
