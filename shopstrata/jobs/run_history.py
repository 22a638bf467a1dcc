"""Run history: the per-table results of each refresh, stored in the metadata table ``pipeline_runs``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from shopstrata.session import create_local_df
from shopstrata.sources.audit import (
    FAILED,
    SUCCESS,
    LoadOutcome,
    truncate_error_message,
)
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.table import Table, TableNotReady

HISTORY_SCHEMA = (
    "run_id string, layer_name string, table_name string, status string, rows_written long, table_rows long,"
    " started_at timestamp, ended_at timestamp, error_message string"
)


def pipeline_runs(lake: Lakehouse) -> Table:
    """Return the environment's run history table."""
    return lake.metadata("pipeline_runs")


@dataclass
class LayerHistory:
    """Per-table history entries for one layer of a pipeline run."""

    lake: Lakehouse
    run_id: str
    layer: str
    entries: list[tuple] = field(default_factory=list)

    def note_load(self, outcome: LoadOutcome) -> None:
        """Record the outcome of a dataset load."""
        row_counts = outcome.records_inserted, self._stored_rows(
            f"raw_{outcome.table_name}"
        )
        self._add(
            outcome.table_name,
            row_counts,
            outcome.load_start_time,
            outcome.load_end_time,
            outcome.error_message,
        )

    def overwrite(self, name: str, write_fn: Callable[[], int]) -> None:
        """Call ``write_fn``, which overwrites a table and returns its row count, and record success or failure."""
        started_at = datetime.now(UTC)
        try:
            rows_written = write_fn()
        except Exception as error:
            self._add(
                name,
                (0, self._stored_rows(name)),
                started_at,
                datetime.now(UTC),
                truncate_error_message(error),
            )
            raise
        self._add(name, (rows_written, rows_written), started_at, datetime.now(UTC), "")

    def _add(
        self,
        name: str,
        row_counts: tuple[int, int],
        started_at: datetime,
        ended_at: datetime,
        error: str,
    ) -> None:
        status = FAILED if error else SUCCESS
        self.entries.append(
            (
                self.run_id,
                self.layer,
                name,
                status,
                *row_counts,
                started_at,
                ended_at,
                error,
            )
        )

    def _stored_rows(self, name: str) -> int:
        try:
            return self.lake.table(self.layer, name).read().count()
        except (TableNotReady, ValueError):
            return 0


@contextmanager
def recorded(lake: Lakehouse, run_id: str, layer: str) -> Iterator[LayerHistory]:
    """Yield a ``LayerHistory`` and append its entries to the run history on exit, even if the block raises."""
    history = LayerHistory(lake, run_id, layer)
    try:
        yield history
    finally:
        if history.entries:
            pipeline_runs(lake).append(
                create_local_df(lake.spark, history.entries, HISTORY_SCHEMA).coalesce(1)
            )
