"""CLI for ``python -m tillhouse <command>``. Paths and credentials come from ``settings``."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from tillhouse import model, settings
from tillhouse.jobs import (
    compaction,
    corrections,
    exports,
    increments,
    load,
    publishing,
    rebuild,
    refresh,
    serving,
    warehouse,
)
from tillhouse.plans import audits
from tillhouse.plans.drill_down import ATTRIBUTE_TABLES, DrillDownQuery
from tillhouse.plans.marts import MARTS, STANDARD_MARTS
from tillhouse.plans.star import fact
from tillhouse.queries import all_queries
from tillhouse.session import create_session
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.releases import Releases
from tillhouse.sources.stores import ParquetStore, TableStore
from tillhouse.streaming import ingest

LOADERS = {
    "exact": load.load_feed,
    "per-file": load.load_by_header,
    "widened": load.load_widened,
    "uniform": load.load_uniform_feed,
    "uniform-lines": partial(load.load_uniform_feed, multi_line=False),
}
ENTITIES = {entity.name: entity for entity in model.ENTITIES}
TABLE_EXPORTS = {
    "wide": exports.export_wide_table,
    "snowflake": exports.export_snowflake,
    "graph": exports.export_graph,
}

_MAX_DISPLAY_ROWS = 100
_USER_FACING_ERRORS = (
    settings.MissingSetting,
    warehouse.UnbalancedError,
    publishing.CorruptRunError,
)


class Commands:
    """CLI command handlers. Each public method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, environment: Mapping[str, str]):
        self._spark = spark
        self._environment = environment

    def _store(self, prefix: str = settings.WAREHOUSE) -> TableStore:
        return settings.open_store(self._spark, prefix, self._environment)

    def _folder_store(self) -> ParquetStore:
        store = self._store()
        if not isinstance(store, ParquetStore):
            raise settings.MissingSetting(
                f"this command needs a folder in {settings.WAREHOUSE}_URL"
            )
        return store

    def run(
        self, stages: Sequence[str] = warehouse.STAGES, headers: str = "exact"
    ) -> None:
        """Load the feed, then build the star schema and marts, stopping at the first failure."""

        def load_staging(store: TableStore) -> dict[str, int]:
            return LOADERS[headers](settings.feed_pattern(self._environment), store)

        _print_counts(
            warehouse.run_stages(
                self._store(), self._store(settings.REPORTS), load_staging, stages
            )
        )

    def load(self, headers: str) -> None:
        """Overwrite the staging table with the CSV exports."""
        self.run(["load"], headers)

    def star(self) -> None:
        """Rebuild the dimension and fact tables from the staging table."""
        self.run(["star"])

    def reports(self, marts: Sequence[str]) -> None:
        """Rebuild the marts from the stored star schema."""
        star = StarSchema(self._store().read)
        _print_counts(
            warehouse.build_reports(star, self._store(settings.REPORTS), marts)
        )

    def rebuild(self, stop_after: int | None) -> None:
        """Rebuild the star schema and marts from staging, resuming any interrupted rebuild."""
        store = self._store()
        reports_store = self._store(settings.REPORTS)
        completed = rebuild.rebuild(
            store.read(model.STAGING_TABLE), store, stop_after, reports_store
        )
        print("all tables are rebuilt" if completed else "stopped; run again to finish")

    def publish(self, run_id: str, to: str, stop_after: int | None) -> None:
        """Build the star schema and marts from staging, validate them, and publish atomically."""
        staging_df = self._store().read(model.STAGING_TABLE)
        releases = Releases(self._spark, to)
        completed = publishing.publish_from_staging(
            staging_df, releases, run_id, stop_after
        )
        print(
            f"readers now see {releases.open().root}"
            if completed
            else "stopped; run again to finish"
        )

    def rollback(self, to: str) -> None:
        """Roll back to the previous published run."""
        print(f"back at run {Releases(self._spark, to).roll_back()}")

    def refresh(self, batch_id: str, to: str) -> None:
        """Merge staging into the published entity marts; only the first run scans the fact table."""
        store = self._folder_store()
        releases = Releases(self._spark, to)
        if not releases.history():
            refresh.init_marts(
                StarSchema(store.read), releases, store.batches(model.FACT_TABLE)
            )
        refresh.refresh_marts(
            store.read(model.STAGING_TABLE), store, releases, batch_id
        )
        print(f"readers now see {releases.open().root}")

    def compact(self, table: str, target_mb: int) -> None:
        """Compact a table's small files into fewer, larger files."""
        _print_metrics(compaction.compact(self._folder_store(), table, target_mb << 20))

    def merge(self, batch_id: str) -> None:
        """Merge the staging table into the star schema as one batch, unless already applied."""
        store = self._store()
        increments.merge_batch(store.read(model.STAGING_TABLE), store, batch_id)
        _print_counts({name: store.count(name) for name in model.STAR_TABLES})

    def upsert(self, entity: str) -> None:
        """Upsert the latest attributes from the staging table into a dimension."""
        store = self._folder_store()
        staging_df = store.read(model.STAGING_TABLE)
        merged_df = increments.upsert_dimension(staging_df, store, ENTITIES[entity])
        _print_counts(dict(merged_df.groupBy("change").count().collect()))

    def erase(self, retention_days: int) -> None:
        """Erase customers who have been inactive for the retention period."""
        _print_metrics(
            corrections.erase_inactive_customers(self._folder_store(), retention_days)
        )

    def repair(self) -> None:
        """Insert placeholder dimension rows for orphaned foreign keys and rebuild the marts."""
        _print_counts(corrections.repair_orphans(self._folder_store()))

    def watch(self, every: str | None) -> None:
        """Stream CSV exports into the star schema as they arrive."""
        pattern = settings.feed_pattern(self._environment)
        ingest.feed_to_star(
            pattern, self._folder_store(), every=every
        ).awaitTermination()

    def reconcile(self) -> None:
        """Reconcile the fact and staging tables by month, failing on any mismatch."""
        store = self._store()
        monthly_df = warehouse.reconcile(store.read(model.STAGING_TABLE), store)
        print(f"{monthly_df.count()} months are balanced")

    def differences(self) -> None:
        """Compare the fact table with the staged sales; if any rows differ, show them and fail."""
        store = self._store()
        expected_df = fact(store.read(model.STAGING_TABLE))
        diff = warehouse.compare_facts(expected_df, store.read(model.FACT_TABLE))
        if diff.lost or diff.gained:
            diff.rows.show(truncate=16)
            raise warehouse.UnbalancedError(
                f"{diff.lost} rows lost, {diff.gained} gained"
            )
        print("no row differs")

    def arrange(self) -> None:
        """Write the fact and mart serving layouts used by the drill, ledger and top commands."""
        store = self._folder_store()
        serving.write_partitioned_by_month(StarSchema(store.read), store)
        serving.write_bucketed_by_customer(StarSchema(store.read), store)
        serving.write_ranked_marts(StarSchema(store.read), store)

    def drill(self, where: Sequence[str], by: Sequence[str]) -> None:
        """Show sales metrics filtered and grouped by dimension attributes."""
        store, filters = self._folder_store(), {}
        for name, _, value in (condition.partition("=") for condition in where):
            filters.setdefault(name, []).append(value)
        star = serving.read_partitioned_star(StarSchema(store.read), store)
        result_df = DrillDownQuery(star, filters, by).answer()
        result_df.orderBy(desc("total_revenue")).show(_MAX_DISPLAY_ROWS, truncate=40)

    def ledger(self, customer_key: str) -> None:
        """Show a customer's latest sales with visit number and cumulative spend."""
        ledger_df = serving.customer_ledger(self._folder_store())
        customer_sales_df = ledger_df.where(col("customer_key") == customer_key).drop(
            "customer_key"
        )
        customer_sales_df.orderBy(desc("date_key")).show(_MAX_DISPLAY_ROWS, truncate=40)

    def top(self, rank: str, first: int, last: int) -> None:
        """Show the mart rows within the given rank range."""
        ranked_df = serving.read_rank_range(self._folder_store(), rank, first, last)
        ranked_df.orderBy(rank).show(_MAX_DISPLAY_ROWS, truncate=40)

    def tables(self) -> None:
        """List the star schema tables and marts with their row and column counts."""
        store = self._store()
        reports_store = self._store(settings.REPORTS)
        tables = {name: store.read(name) for name in model.STAR_TABLES}
        tables |= {name: reports_store.read(name) for name in STANDARD_MARTS}
        audits.compute_table_sizes(tables).show(len(tables), truncate=False)

    def export(self, shape: str, to: str) -> None:
        """Export the star schema as a wide table, snowflake schema or graph, or marts as JSON."""
        star = StarSchema(self._store().read)
        if shape in TABLE_EXPORTS:
            _print_counts(TABLE_EXPORTS[shape](star, ParquetStore(self._spark, to)))
        else:
            exports.export_documents(star, to)

    def query(self, name: str, data: str, output: str | None) -> None:
        """Run a predefined query on a dataset folder, and show or save its result."""
        result_df = all_queries()[name](self._spark, data)
        if output:
            result_df.write.mode("errorifexists").parquet(output)
        else:
            result_df.show(truncate=40)


def _print_counts(counts: Mapping[str, int]) -> None:
    for name, row_count in counts.items():
        print(f"{name}: {row_count} rows")


def _print_metrics(metrics: Mapping[str, int]) -> None:
    print(", ".join(f"{name}: {value}" for name, value in metrics.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        epilog=settings.__doc__.replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(dest="command", required=True)
    subparsers = {
        name: commands.add_parser(name, help=method.__doc__, description=method.__doc__)
        for name, method in vars(Commands).items()
        if not name.startswith("_")
    }
    commands.add_parser("queries", help="List the ready-made queries.")
    for name in ("run", "load"):
        subparsers[name].add_argument(
            "--headers",
            choices=LOADERS,
            default="exact",
            help="exact: set aside files without the feed's header; per-file: match fields by "
            "each file's own header; widened: likewise, and keep the columns that files add; "
            "uniform: all files share one header, in any order; "
            "uniform-lines: likewise, and no field spans lines, so large files can be split",
        )
    subparsers["run"].add_argument(
        "--stages", nargs="+", choices=warehouse.STAGES, default=warehouse.STAGES
    )
    subparsers["reports"].add_argument(
        "--marts", nargs="+", choices=MARTS, default=STANDARD_MARTS
    )
    subparsers["erase"].add_argument("--retention-days", type=int, default=730)
    for name in ("rebuild", "publish"):
        subparsers[name].add_argument("--stop-after", type=int, metavar="TABLES")
    for name in ("publish", "rollback", "refresh"):
        subparsers[name].add_argument(
            "--to", required=True, metavar="FOLDER", help="the folder of runs"
        )
    subparsers["publish"].add_argument("run_id")
    subparsers["merge"].add_argument("batch_id")
    subparsers["refresh"].add_argument("batch_id")
    subparsers["compact"].add_argument("table", nargs="?", default=model.FACT_TABLE)
    subparsers["compact"].add_argument(
        "--target-mb", type=int, default=compaction.TARGET_BYTES >> 20
    )
    subparsers["drill"].add_argument(
        "--where", nargs="+", default=[], metavar="NAME=VALUE"
    )
    subparsers["drill"].add_argument(
        "--by", nargs="+", default=[], choices=ATTRIBUTE_TABLES, metavar="NAME"
    )
    subparsers["ledger"].add_argument("customer_key")
    subparsers["top"].add_argument("rank", choices=serving.RANK_TO_MART)
    subparsers["top"].add_argument("--first", type=int, default=1)
    subparsers["top"].add_argument("--last", type=int, default=10)
    subparsers["upsert"].add_argument("entity", choices=ENTITIES)
    subparsers["watch"].add_argument(
        "--every", help="such as '1 minute'; without it, catch up and end"
    )
    subparsers["export"].add_argument("shape", choices=[*TABLE_EXPORTS, "documents"])
    subparsers["export"].add_argument("--to", required=True, metavar="FOLDER")
    subparsers["query"].add_argument("name", choices=all_queries(), metavar="NAME")
    subparsers["query"].add_argument("--data", required=True, metavar="FOLDER")
    subparsers["query"].add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    environment: Mapping[str, str] = os.environ,
    spark: SparkSession | None = None,
) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    commands = Commands(spark or create_session(f"tillhouse {command}"), environment)
    try:
        getattr(commands, command)(**args)
    except _USER_FACING_ERRORS as error:
        print(f"tillhouse {command}: {error}", file=sys.stderr)
        return 1
    return 0
