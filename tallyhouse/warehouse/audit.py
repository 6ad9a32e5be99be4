"""Run a layer's table loads and record their results in the audit table."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target

from tallyhouse import schemas
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.tables import Versions, parse_version_number
from tallyhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

Commit = Callable[[str], None]


class LoadError(RuntimeError):
    """Raised when a table fails to load. The cause is chained and recorded in the audit table."""

    def __init__(self, layer: str, table: str) -> None:
        super().__init__(f"Loading {layer}.{table} failed.")
        self.layer = layer
        self.table = table


@dataclass
class AuditEntry:
    """The load result for a table, or for the whole layer if ``table_name`` is None.

    The status is one of loaded, failed, skipped or discarded.
    """

    table_name: str | None = None
    load_order: int | None = None
    status: str = "skipped"
    row_count: int | None = None
    seconds: float | None = None
    error: str | None = None

    def fail(self, error: BaseException) -> None:
        self.status, self.error = "failed", f"{type(error).__name__}: {error}"


class LayerLoad:
    """Context manager for one layer load. Writes audit records on exit, even after an error."""

    def __init__(self, warehouse: Warehouse, layer: str, tables: Iterable[str]) -> None:
        self._warehouse = warehouse
        self._layer = layer
        self._entries = {
            name: AuditEntry(name, order) for order, name in enumerate(tables, 1)
        }
        self._awaiting_commit: list[AuditEntry] = []
        self._job_tag = f"tallyhouse-{layer}-{uuid.uuid4().hex}"
        self._started_at = datetime.now(UTC).replace(tzinfo=None)
        self._clock = time.monotonic()

    def __enter__(self) -> LayerLoad:
        return self

    def __exit__(
        self, _exc_type: object, error: BaseException | None, _traceback: object
    ) -> None:
        layer_entry = AuditEntry(
            status="loaded", seconds=time.monotonic() - self._clock
        )
        if error:
            layer_entry.fail(error)
            for entry in self._awaiting_commit:
                entry.status = "discarded"
        else:
            layer_entry.row_count = sum(
                entry.row_count or 0 for entry in self._entries.values()
            )
        audit = self._warehouse.audit_table(self._layer)
        run_info = (
            self._layer,
            parse_version_number(audit.versions.begin().path),
            self._started_at,
        )
        rows = [
            (*run_info, *astuple(entry))
            for entry in (*self._entries.values(), layer_entry)
        ]
        audit.patch(
            create_literal_df(self._warehouse.spark, rows, schemas.AUDIT).coalesce(1)
        )

    def load(
        self, writers: Mapping[str, Callable[[], int]], commit: Commit | None = None
    ) -> None:
        """Run writers that return their row count, and stop at the first table that fails.

        Tables are written concurrently but committed strictly in order. On failure, earlier tables
        stay committed, while the failed table and all later ones are unchanged. Without ``commit``,
        tables stay pending until ``commit_together``, and a failure before then discards them all.
        """
        spark = self._warehouse.spark
        with ThreadPoolExecutor(len(writers)) as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(spark)(self._timed), table, writer
                )
                for table, writer in writers.items()
            }
            try:
                for table, future in futures.items():
                    self._finish(table, future, commit)
            except BaseException:
                spark.sparkContext.cancelJobsWithTag(self._job_tag)
                raise

    def commit_together(self, version: Location) -> None:
        """Atomically commit all tables written to ``version``."""
        Versions.commit(version)
        self._awaiting_commit.clear()

    def _finish(self, table: str, future: Future[int], commit: Commit | None) -> None:
        entry = self._entries[table]
        try:
            row_count = future.result()
            if commit:
                commit(table)
            else:
                self._awaiting_commit.append(entry)
        except Exception as error:
            entry.fail(error)
            raise LoadError(self._layer, table) from error
        entry.status, entry.row_count = "loaded", row_count
        log.info(
            "%s.%s: %d rows in %.1f s", self._layer, table, row_count, entry.seconds
        )

    def _timed(self, table: str, writer: Callable[[], int]) -> int:
        self._warehouse.spark.sparkContext.addJobTag(self._job_tag)
        start = time.monotonic()
        try:
            return writer()
        finally:
            self._entries[table].seconds = time.monotonic() - start
