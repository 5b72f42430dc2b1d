"""Publish a star schema and its marts atomically, using the write-audit-publish pattern.

A run is invisible to readers until it is published, so it can be interrupted at any point and
resubmitted. Each table's row count, null counts and revenue are observed by the job that writes it.
The run is published only if reading the stored files back yields the same metrics.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation

from tillhouse.concurrency import run_concurrently
from tillhouse.jobs.rebuild import REBUILT_TABLES, content_mark
from tillhouse.model import STAR_TABLES
from tillhouse.plans import audits
from tillhouse.plans.marts import STANDARD_MARTS, build_marts
from tillhouse.plans.star import star_table
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.releases import Releases

log = logging.getLogger(__name__)


class CorruptRunError(RuntimeError):
    """Stored tables do not match the metrics recorded when they were written."""


class Run:
    """The tables of an unpublished run, each with a metadata note that records its metrics.

    A table counts as written only if the fingerprint in its note matches both the current
    ``source_version`` and the table's current files. Otherwise it is always rewritten.
    """

    def __init__(self, releases: Releases, run_id: str):
        if run_id in releases.history():
            raise FileExistsError(
                f"run {run_id} is published, and readers may be using it"
            )
        self._releases, self._run_id = releases, run_id
        self.store = releases.run(run_id)

    def pending(self, table_names: Sequence[str], source: str) -> list[str]:
        """Return the names of the tables that still need to be written."""
        return [
            name
            for name in table_names
            if self._note(name).get("mark") != self._mark(name, source)
        ]

    def version(self, table_names: Sequence[str]) -> str:
        """Return a combined fingerprint of the tables, to use as the ``source`` of derived tables."""
        return _digest(map(self.store.version, table_names))

    def write(self, tables: Mapping[str, DataFrame], source: str) -> None:
        def write_with_metrics(name: str) -> None:
            observation = Observation()
            self.store.write(
                name,
                tables[name].observe(observation, *audits.figures(name, tables[name])),
            )
            metadata = {"mark": self._mark(name, source), "figures": observation.get}
            self.store.write_note(name, json.dumps(metadata))
            log.info("%s of run %s: %s", name, self._run_id, metadata["figures"])

        run_concurrently(self.store.spark, write_with_metrics, tables)

    def publish(self, table_names: Sequence[str]) -> None:
        """Audit the tables and make this the current run, or mark corrupt ones as pending and raise."""
        mismatches = []
        for row in audits.compute_table_metrics(
            {name: self.store.read(name) for name in table_names}
        ).collect():
            actual_metrics = row.asDict()
            name = actual_metrics.pop("table_name")
            if actual_metrics != (expected_metrics := self._note(name).get("figures")):
                mismatches.append(
                    f"{name} was written with {expected_metrics} but holds {actual_metrics}"
                )
                self.store.write_note(name, "")
        if mismatches:
            raise CorruptRunError("; ".join(mismatches))
        self._releases.publish(self._run_id)

    def _mark(self, name: str, source: str) -> str:
        return _digest([source, self.store.version(name)])

    def _note(self, name: str) -> dict:
        try:
            return json.loads(self.store.read_note(name))
        except json.JSONDecodeError:
            return {}


def publish_from_staging(
    staging: DataFrame, releases: Releases, run_id: str, stop_after: int | None = None
) -> bool:
    """Build the star schema and the six marts as one run, and return whether it is published.

    An interrupted run resumes with the remaining tables when resubmitted, unless staging has
    changed in the meantime. ``stop_after`` limits how many tables this call writes.
    """
    star = StarSchema(partial(star_table, staging))
    return _publish(star, content_mark(staging), releases, run_id, stop_after)


def publish_stored_star(star: StarSchema, releases: Releases, run_id: str) -> bool:
    """Publish a copy of a file-backed star schema, together with its six marts."""
    files = sorted(
        file for name in STAR_TABLES for file in star.table(name).inputFiles()
    )
    return _publish(star, _digest(files), releases, run_id, None)


def _digest(values: Iterable[str]) -> str:
    return hashlib.sha256(" ".join(values).encode()).hexdigest()


def _publish(
    star: StarSchema,
    source: str,
    releases: Releases,
    run_id: str,
    stop_after: int | None,
) -> bool:
    if run_id in releases.history():
        return True
    run, table_limit = Run(releases, run_id), (
        len(REBUILT_TABLES) if stop_after is None else stop_after
    )
    pending_tables = run.pending(STAR_TABLES, source)
    run.write({name: star.table(name) for name in pending_tables[:table_limit]}, source)
    if len(pending_tables) > table_limit:
        return False
    table_limit -= len(pending_tables)
    source = run.version(STAR_TABLES)
    pending_tables = run.pending(STANDARD_MARTS, source)
    run.write(
        build_marts(StarSchema(run.store.read), pending_tables[:table_limit]), source
    )
    if len(pending_tables) > table_limit:
        return False
    run.publish(REBUILT_TABLES)
    return True
