"""Tables stored as plain Parquet folders with a small JSON metadata sidecar file.

The metadata holds the schema, so reads never merge schemas from file footers and an empty table still has its
columns. An overwritten table keeps two copies of itself, or of each partition. A write goes to the inactive copies,
then a single metadata update commits them. Readers therefore see either all old rows or all new ones, a failed
write changes nothing, and each row is written only once, even if it was computed from the table itself.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstrata.columns import BATCH, COPY, INGESTED_AT, TECHNICAL_COLUMNS, quoted
from shopstrata.operators.joins import union_all
from shopstrata.session import create_local_df
from shopstrata.sources import files
from shopstrata.sources.partitions import Partitions, in_partitions
from shopstrata.sources.scans import escape_glob

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Approximate micro-batch size for a stream that is processing a large backlog.
BYTES_PER_BATCH = 64 << 30


class TableNotReady(RuntimeError):
    """Raised when a table has not been written yet."""


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Add new columns after the existing ones, with technical columns last. Raise TypeError on a type change."""
    fields = {column.name.lower(): column for column in existing}
    for column in incoming:
        stored_type = fields.setdefault(
            column.name.lower(), column
        ).dataType.simpleString()
        if stored_type != column.dataType.simpleString():
            raise TypeError(
                f"Column {column.name} is {stored_type}, not {column.dataType.simpleString()}."
            )
    return StructType(
        sorted(fields.values(), key=lambda column: column.name in TECHNICAL_COLUMNS)
    )


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata that is available without scanning the data.

    ``current`` lists the active data folders of an overwritten table, and is None for an append-only table.
    If ``adopted_before`` is set, rows at ``adopted_path`` are included only if they were ingested before that time.
    """

    schema: StructType = field(default_factory=StructType)
    partition_by: str | None = None
    adopted_path: str | None = None
    current: list[str] | None = None
    comment: str | None = None
    adopted_before: str | None = None

    @property
    def layout(self) -> str:
        """The table subfolder that the paths in ``current`` are relative to."""
        return f"by_{self.partition_by.lstrip('_')}" if self.partition_by else "whole"

    def adopted(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` read from ``adopted_path`` by the ``adopted_before`` cutoff, if any."""
        if self.adopted_before is None:
            return rows
        return rows.filter(
            F.col(INGESTED_AT) < datetime.fromisoformat(self.adopted_before)
        )


@dataclass(frozen=True)
class Table:
    """A table at ``path``. It is either appended to or overwritten, and supports one writer at a time.

    Writes do not shuffle, so the caller is responsible for repartitioning the rows of a partitioned table.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return bool(self.describe().schema)

    def describe(self) -> TableMetadata:
        """Return the stored metadata, or empty metadata if the table does not exist."""
        stored = files.read_json_with_recovery(self.spark, f"{self.path}.json")
        if not stored:
            return TableMetadata()
        known_fields = {name: stored.get(name) for name in vars(TableMetadata())}
        return TableMetadata(
            **known_fields | {"schema": StructType.fromJson(stored["schema"])}
        )

    def is_stored_by(self, column: str) -> bool:
        """Return whether partitions of this column can be overwritten individually."""
        metadata = self.describe()
        return metadata.current is not None and metadata.partition_by == column

    def partitions(self) -> Partitions:
        """Return the current partitions without listing folders. Requires :meth:`is_stored_by` for some column."""
        return [_parse_partition_value(folder) for folder in self._ready().current]

    def folders(self) -> list[str]:
        """Return the active Parquet folders, for external tools to read."""
        metadata = self._ready()
        if metadata.adopted_before:
            raise ValueError(
                f"{self.path} holds only some of the rows in {metadata.adopted_path}; use read()."
            )
        if metadata.current is None:
            return list(filter(None, [metadata.adopted_path, self.path]))
        return [
            f"{self.path}/{metadata.layout}/{folder}" for folder in metadata.current
        ]

    def read(self) -> DataFrame:
        """Read all rows. Columns added after a row was written are null for that row.

        The DataFrame stays valid after one overwrite of its rows, but not after two.
        """
        metadata = self._ready()
        reader = self.spark.read.schema(metadata.schema)
        root = f"{self.path}/{metadata.layout}"
        dfs = (
            [metadata.adopted(reader.parquet(metadata.adopted_path))]
            if metadata.adopted_path
            else []
        )
        if metadata.current:
            dfs.append(
                reader.option("basePath", root).parquet(
                    *[f"{root}/{name}" for name in metadata.current]
                )
            )
        elif metadata.current is None and files.has_entries(self.spark, self.path):
            dfs.append(reader.parquet(self.path))
        dfs = dfs or [create_local_df(self.spark, [], metadata.schema.toNullable())]
        return union_all(
            df.selectExpr(*map(quoted, metadata.schema.names)) for df in dfs
        )

    def read_batches(self, batch_names: Sequence[str]) -> DataFrame:
        """Read the rows appended under the given batch names, without listing any other folder."""
        schema = self._ready().schema
        if not batch_names:
            return create_local_df(self.spark, [], schema.toNullable())
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{BATCH}={batch}" for batch in batch_names]
        )

    def stream(self, bytes_per_batch: int | None = BYTES_PER_BATCH) -> DataFrame:
        """Stream an append-only table, including adopted rows. Pass None to read all new rows in one batch."""
        metadata = self._ready()
        rate_limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
        reader = self.spark.readStream.schema(metadata.schema).options(**rate_limit)
        dfs = []
        if metadata.adopted_path:
            # A streaming source cannot be a single file, but it can be a glob that matches only that file.
            parent, _, name = metadata.adopted_path.rpartition("/")
            dfs.append(metadata.adopted(reader.parquet(f"{parent}/{{{name}}}")))
        return union_all([reader.parquet(self.path, recursiveFileLookup=True), *dfs])

    def create(self, schema: StructType, comment: str | None = None) -> None:
        """Create an empty table. If it exists, update only its metadata: table and column comments, and new columns."""
        before = self.describe()
        if not before.schema:
            files.make_folder(self.spark, self.path)
        merged_schema = evolve_schema(before.schema, schema)
        columns = [
            schema[column.name] if column.name in schema.names else column
            for column in merged_schema
        ]
        if (
            after := replace(before, schema=StructType(columns), comment=comment)
        ) != before:
            self._save(after)

    def adopt(self, path: str, before: datetime | None = None) -> None:
        """Create an append-only table from the existing Parquet data at ``path``, without copying or moving it.

        If ``before`` is set, include only the existing rows that were ingested before that time.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} exists already.")
        schema = self.spark.read.parquet(path, mergeSchema=True).schema
        files.make_folder(self.spark, self.path)
        cutoff = before.astimezone(UTC).isoformat() if before else None
        self._save(
            TableMetadata(
                schema,
                adopted_path=files.qualify_path(self.spark, path),
                adopted_before=cutoff,
            )
        )

    def append(
        self, rows: DataFrame, batch: str | None = None, partition_by: str | None = None
    ) -> Partitions:
        """Append rows, add any new columns to the schema, and return the partitions written.

        Each append writes to its own folder. Reusing a ``batch`` name overwrites that folder, which makes
        replaying a micro-batch idempotent.
        """
        before = self.describe()
        after = replace(
            before,
            schema=evolve_schema(before.schema, rows.schema),
            partition_by=partition_by,
        )
        folder = f"{self.path}/{BATCH}={batch or uuid.uuid4()}"
        _, written = _write(rows, folder, [partition_by] if partition_by else [])
        if after != before:
            self._save(after)
        return written

    def overwrite(self, rows: DataFrame, partition_by: str | None = None) -> int:
        """Overwrite the table and return the row count. Existing data columns missing from ``rows`` become null."""
        before = self.describe()
        # A failed initial write leaves only its layout folder behind.
        entries = (
            []
            if before.schema
            else files.matching_names(self.spark, f"{escape_glob(self.path)}/*")
        )
        if not all(re.fullmatch(r"whole|by_\w+", name) for name in entries):
            raise FileExistsError(
                f"{self.path} holds files that are not a table; refusing to overwrite them."
            )
        present = {name.lower() for name in rows.columns} | TECHNICAL_COLUMNS
        if missing_columns := [
            column for column in before.schema if column.name.lower() not in present
        ]:
            rows = rows.withColumns(
                {
                    column.name: F.lit(None).cast(column.dataType)
                    for column in missing_columns
                }
            )
        return self._write_and_switch(
            rows,
            before,
            TableMetadata(rows.schema, partition_by, None, [], before.comment),
        )

    def overwrite_partitions(
        self, rows: DataFrame, partition_by: str, partitions: Partitions
    ) -> int:
        """Overwrite ``partitions`` with ``rows`` and return the row count, leaving other partitions unchanged."""
        before = self.describe()
        if not before.schema:
            return self.overwrite(rows, partition_by)
        if not self.is_stored_by(partition_by):
            raise ValueError(f"{self.path} is not partitioned by {partition_by}.")
        retained_folders = [
            folder
            for folder in before.current
            if _parse_partition_value(folder) not in partitions
        ]
        after = replace(
            before,
            schema=evolve_schema(before.schema, rows.schema),
            current=retained_folders,
        )
        return self._write_and_switch(rows, before, after)

    def _write_and_switch(
        self, rows: DataFrame, before: TableMetadata, after: TableMetadata
    ) -> int:
        """Write to the copies that are inactive in ``before``, then commit ``after`` with those folders added."""
        root = f"{self.path}/{after.layout}"
        column = after.partition_by
        active_folders = before.current or [] if before.layout == after.layout else []
        in_first_copy = {
            _parse_partition_value(folder)
            for folder in active_folders
            if folder.endswith(f"{COPY}=0")
        }
        if column is None:
            folders = [f"{COPY}={len(in_first_copy)}"]
            count, _ = _write(rows, f"{root}/{folders[0]}", [])
        else:
            inactive_copy = in_partitions(column, in_first_copy).cast("int")
            count, written = _write(
                rows.withColumn(COPY, inactive_copy),
                root,
                [column, COPY],
                mode="dynamic",
            )
            folders = [
                f"{column}={value or NULL_PARTITION}/{COPY}={int(value in in_first_copy)}"
                for value in written
            ]
            folders += [
                folder
                for folder in after.current
                if _parse_partition_value(folder) not in written
            ]
        self._save(replace(after, current=sorted(folders)))
        return count

    def _ready(self) -> TableMetadata:
        metadata = self.describe()
        if not metadata.schema:
            raise TableNotReady(f"{self.path} has not been written yet.")
        return metadata

    def _save(self, description: TableMetadata) -> None:
        content = {**vars(description), "schema": description.schema.jsonValue()}
        files.write_json(self.spark, f"{self.path}.json", content)


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("/")[0].partition("=")[2]
    return None if value == NULL_PARTITION else value


def _write(
    rows: DataFrame, path: str, partition_by: list[str], mode: str = "static"
) -> tuple[int, Partitions]:
    """Overwrite a Parquet folder and return the observed row count and values of the first partition column."""
    observation = Observation()
    metric_exprs = ["count(*) AS rows"]
    if partition_by:
        metric_exprs.append(
            f"transform(collect_set(array({partition_by[0]})), d -> string(d[0])) AS dates"
        )
    writer = rows.observe(observation, *map(F.expr, metric_exprs)).write.option(
        "partitionOverwriteMode", mode
    )
    writer.parquet(path, "overwrite", partition_by or None)
    metrics = observation.get
    return metrics["rows"], metrics.get("dates", [])
