"""Ingest landing zone files into bronze exactly once, with lineage columns and an audit log entry."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstrata.columns import (
    INGESTED_AT,
    LANDED_AT,
    LINEAGE_COLUMNS,
    MALFORMED,
    RUN_ID,
    SOURCE_FILE,
    get_data_columns,
    named,
)
from shopstrata.session import run_concurrently
from shopstrata.sources import files, landing
from shopstrata.sources.audit import (
    LoadOutcome,
    truncate_error_message,
    ensure_audit_log,
    record_load,
)
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import Dataset, Manifest, read_manifest
from shopstrata.sources.table import Table
from shopstrata.streaming.batches import process_available

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class LoadOptions:
    """Options for a single ingestion run.

    :param run_id: stored in ``_run_id`` of every row that the run loads.
    :param files_per_batch: maximum number of files per batch, which also limits how many are reread on restart.
    :param quarantine_malformed: route records with too few or too many fields to the quarantine table
        ``malformed_<dataset>`` instead of padding or truncating them.
    :param arrivals: one row of ``path`` and ``landed_at`` per file whose arrival and modification times differ.
    :param after_write: called with the dataset name and the batch's record count after the batch is written and
        before it is committed to the checkpoint. If it raises, the load fails and the next one replays the batch.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    files_per_batch: int = FILES_PER_BATCH
    quarantine_malformed: bool = False
    arrivals: DataFrame | None = None
    after_write: Callable[[str, int], None] | None = None


def ingest_manifest(
    lake: Lakehouse, manifest: Manifest | str, options: LoadOptions | None = None
) -> list[LoadOutcome]:
    """Load new files for every dataset in a manifest, given as a ``Manifest`` or the path to its JSON file.

    Raises if the manifest is unreadable. A failed dataset is logged and does not stop the others.
    """
    if isinstance(manifest, str):
        manifest = read_manifest(lake.spark, manifest)
    options = options or LoadOptions()
    ensure_audit_log(lake)
    loads = [
        _DatasetLoad(lake, manifest.landing_base_path, dataset, options)
        for dataset in manifest.datasets
    ]
    return run_concurrently(lake.spark, _DatasetLoad.run_and_record, loads)


def malformed_records_table(lake: Lakehouse, dataset: str) -> Table:
    """Return the dataset's quarantine table for records with too few or too many fields."""
    return lake.quarantine(f"malformed_{dataset}")


def with_lineage(df: DataFrame, run_id: str) -> DataFrame:
    """Add the ingestion timestamp and run ID alongside the existing source file and landing time columns."""
    lineage_df = df.withColumns(
        {INGESTED_AT: F.current_timestamp(), RUN_ID: F.lit(run_id)}
    )
    return lineage_df.select(
        *[named(name) for name in df.columns if name not in LINEAGE_COLUMNS],
        *LINEAGE_COLUMNS,
    )


@dataclass
class _DatasetLoad:
    """A single load attempt for a dataset.

    Streams file names rather than records, because a record stream has a fixed schema while each file may
    have a different header.
    """

    lake: Lakehouse
    base_path: str
    dataset: Dataset
    options: LoadOptions
    records_inserted: int = 0

    @property
    def name(self) -> str:
        return self.dataset.table_name

    @property
    def state_folder(self) -> str:
        return self.lake.checkpoint(f"ingest_{self.name}")

    def run_and_record(self) -> LoadOutcome:
        started_at, error_message = datetime.now(UTC), ""
        try:
            self._drain()
        except Exception as error:
            error_message = truncate_error_message(error)
            logger.warning("Loading %s failed: %s", self.name, error)
        outcome = LoadOutcome(
            self.name,
            started_at,
            datetime.now(UTC),
            self.records_inserted,
            error_message,
        )
        record_load(self.lake, outcome)
        return outcome

    def _drain(self) -> None:
        spark = self.lake.spark
        location = landing.find_dataset_location(spark, self.base_path, self.dataset)
        if location is None:
            raise FileNotFoundError(
                f"No file matches '{self.dataset.file_pattern}' in {self.base_path}"
            )
        source_args = spark, location, self.dataset, self.options.files_per_batch
        process_available(
            landing.stream_files(*source_args),
            f"{self.state_folder}/stream",
            self._load_batch,
        )
        if (
            hidden_df := landing.stream_hidden_files(
                *source_args, f"{self.state_folder}/hidden_files"
            )
        ) is not None:
            process_available(
                hidden_df, f"{self.state_folder}/hidden_stream", self._load_batch
            )

    def _load_batch(self, files_df: DataFrame, batch_name: str) -> None:
        df = with_lineage(
            self._with_arrival_times(self._read(files_df), files_df),
            self.options.run_id,
        )
        if not get_data_columns(df):
            count = 0
        elif self.options.quarantine_malformed:
            count = self._append_sound_records(df, batch_name)
        else:
            count = self._append(df, batch_name)
        if self.options.after_write:
            self.options.after_write(self.name, count)
        self.records_inserted += count

    def _read(self, files_df: DataFrame) -> DataFrame:
        """Read the files and save any new header columns for later runs."""
        spark = self.lake.spark
        schema_path = f"{self.state_folder}/columns.json"
        known_columns = files.read_json_with_recovery(spark, schema_path) or []
        df = landing.read_files(
            spark,
            files_df,
            self.dataset,
            known_columns,
            self.options.quarantine_malformed,
        )
        if new_columns := [
            name for name in get_data_columns(df) if name not in known_columns
        ]:
            files.write_json(spark, schema_path, known_columns + new_columns)
        return df

    def _with_arrival_times(self, df: DataFrame, files_df: DataFrame) -> DataFrame:
        if self.options.arrivals is None:
            return df
        # One row per file in this batch, so files_per_batch bounds the broadcast size.
        batch_arrivals_df = self.options.arrivals.join(
            files_df.select("path"), "path", "semi"
        )
        arrival_times_df = batch_arrivals_df.selectExpr(
            f"path AS {SOURCE_FILE}", "landed_at AS _arrived"
        )
        joined_df = df.join(F.broadcast(arrival_times_df), SOURCE_FILE, "left")
        return joined_df.withColumn(LANDED_AT, F.coalesce("_arrived", LANDED_AT)).drop(
            "_arrived"
        )

    def _append(self, df: DataFrame, batch_name: str) -> int:
        observation = Observation()
        self.lake.bronze(self.name).append(
            df.observe(observation, F.count("*").alias("records")), batch_name
        )
        return observation.get["records"]

    def _append_sound_records(self, df: DataFrame, batch_name: str) -> int:
        is_valid = F.isnull(MALFORMED)
        df.persist()
        try:
            malformed_df = df.filter(~is_valid).select(
                f"{MALFORMED}.*", *LINEAGE_COLUMNS
            )
            malformed_records_table(self.lake, self.name).append(
                malformed_df, batch_name
            )
            return self._append(df.filter(is_valid).drop(MALFORMED), batch_name)
        finally:
            df.unpersist()
