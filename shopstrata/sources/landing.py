"""Discover files in a landing zone and read their records as string columns."""

import hashlib
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import AtomicType, StructField

from shopstrata.columns import LANDED_AT, MALFORMED, SOURCE_FILE, named
from shopstrata.operators.joins import union_all
from shopstrata.session import run_concurrently, create_local_df, file_io_parallelism
from shopstrata.sources import csv_files, files, task_io
from shopstrata.sources.awkward_files import StagedFileCopies, list_hidden_files
from shopstrata.sources.manifest import Dataset, Manifest
from shopstrata.sources.scans import column_names, file_lineage_columns, escape_glob

# Spark's file stream skips files much older than the newest one, but late-arriving old files must still be loaded.
_UNLIMITED_FILE_AGE = "36500d"

_LISTING_SCHEMA = "path string, length long"


def find_dataset_location(
    spark: SparkSession, base_path: str, dataset: Dataset
) -> str | None:
    """Locate a dataset's files in its directory, falling back to the landing zone root. Return None if not found."""
    base = base_path.rstrip("/")
    if "*" in dataset.file_pattern and files.has_entries(
        spark, f"{base}/{dataset.folder}"
    ):
        return escape_glob(f"{base}/{dataset.folder}")
    # The braces turn even a literal file name into a glob, which a streaming source needs to accept the path.
    pattern = f"{escape_glob(base)}/{{{dataset.file_pattern}}}"
    return pattern if files.has_matches(spark, pattern) else None


def list_files(spark: SparkSession, location: str, dataset: Dataset) -> DataFrame:
    """List ``path`` and ``length`` of a dataset's files. ``location`` is a directory, a glob or a single file."""
    files_df = _read_binary_files(spark.read, location, dataset).select(
        "path", "length"
    )
    hidden_files = _list_hidden_dataset_files(spark, location, dataset)
    return (
        files_df.union(create_local_df(spark, hidden_files.items(), _LISTING_SCHEMA))
        if hidden_files
        else files_df
    )


def stream_files(
    spark: SparkSession, location: str, dataset: Dataset, files_per_batch: int
) -> DataFrame:
    """Streaming version of :func:`list_files` that emits each path once and excludes hidden files."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    rate_limited_reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return _read_binary_files(rate_limited_reader, location, dataset).select(
        "path", "length"
    )


def stream_hidden_files(
    spark: SparkSession,
    location: str,
    dataset: Dataset,
    files_per_batch: int,
    marker_dir: str,
) -> DataFrame | None:
    """Stream the files :func:`stream_files` skips, via one marker each in ``marker_dir``; None if there are none."""
    hidden_files = _list_hidden_dataset_files(spark, location, dataset)
    if not hidden_files:
        return None
    existing_markers = set(
        files.matching_names(spark, f"{escape_glob(marker_dir)}/*.json")
    )
    for path, length in hidden_files.items():
        if (
            marker_name := f"{hashlib.sha256(path.encode()).hexdigest()}.json"
        ) not in existing_markers:
            files.write_json(
                spark, f"{marker_dir}/{marker_name}", {"path": path, "length": length}
            )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.json(
        escape_glob(marker_dir),
        _LISTING_SCHEMA,
        multiLine=True,
        pathGlobFilter="*.json",
    )


def read_files(
    spark: SparkSession,
    files_df: DataFrame,
    dataset: Dataset,
    known_columns: Iterable[str] = (),
    flag_malformed: bool = False,
) -> DataFrame:
    """Read the listed files as untrimmed string columns, adding ``_source_file`` and ``_landed_at``.

    Empty and missing fields are null; extra fields and empty lines are dropped. Header names are matched
    case-insensitively against ``known_columns``. With ``flag_malformed``, a record whose field count differs
    from its header's also includes its raw text and the reason, ``short`` or ``long``.
    """
    # Spark plans every scan from file names and sizes, so they have to be on the driver anyway.
    return _read(
        spark, dict(sorted(files_df.collect())), dataset, known_columns, flag_malformed
    )


def _read(
    spark: SparkSession,
    file_sizes: dict[str, int],
    dataset: Dataset,
    known_columns: Iterable[str],
    flag_malformed: bool,
) -> DataFrame:
    staged_copies = StagedFileCopies(spark, file_sizes)
    readable_sizes = {
        staged_copies.readable(path): size for path, size in file_sizes.items()
    }
    canonical_names = {name.lower(): name for name in known_columns}
    if not readable_sizes:
        dfs = []
    elif dataset.format == "csv":
        dfs = csv_files.scan_by_layout(
            spark, readable_sizes, dataset, canonical_names, flag_malformed
        )
    else:
        dfs = [_scan_self_describing(spark, readable_sizes, dataset, canonical_names)]
    records_df = union_all(
        dfs
        or [create_local_df(spark, [], f"{SOURCE_FILE} string, {LANDED_AT} timestamp")]
    )
    if flag_malformed and MALFORMED not in records_df.columns:
        records_df = records_df.withColumn(
            MALFORMED, F.lit(None).cast(csv_files.MALFORMED_TYPE)
        )
    return staged_copies.restore(records_df)


def read_dataset(spark: SparkSession, location: str, dataset: Dataset) -> DataFrame:
    """Read all records in a directory, a glob or a single file as strings, without the lineage columns."""
    return read_files(spark, list_files(spark, location, dataset), dataset).drop(
        SOURCE_FILE, LANDED_AT
    )


def read_landing_zone(spark: SparkSession, manifest: Manifest) -> dict[str, DataFrame]:
    """Return the result of :func:`read_dataset` for every manifest dataset that has files, keyed by table name."""

    def read_if_present(dataset: Dataset) -> tuple[str, DataFrame | None]:
        location = find_dataset_location(spark, manifest.landing_base_path, dataset)
        return dataset.table_name, (
            read_dataset(spark, location, dataset) if location else None
        )

    return {
        name: df
        for name, df in run_concurrently(spark, read_if_present, manifest.datasets)
        if df is not None
    }


def iter_dataset_batches(
    spark: SparkSession, base_path: str, dataset: Dataset
) -> Iterator[DataFrame]:
    """Yield the rows of :func:`read_dataset` in increasingly large batches of files, opening each batch lazily."""
    location = find_dataset_location(spark, base_path, dataset)
    if location is None:
        return
    files_df = list_files(spark, location, dataset).orderBy("path")
    offset = 0
    while batch := files_df.offset(offset).take(3 * offset + 2):
        yield _read(spark, dict(batch), dataset, (), False).drop(SOURCE_FILE, LANDED_AT)
        offset += len(batch)


def read_headers(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Return ``table_name``, ``path``, ``landed_at`` and ``header`` for every landed CSV file that has a header."""
    base_path = manifest.landing_base_path
    datasets_with_header = [
        dataset
        for dataset in manifest.datasets
        if dataset.format == "csv" and dataset.has_header
    ]
    locations = {
        dataset: location
        for dataset in datasets_with_header
        if (location := find_dataset_location(spark, base_path, dataset))
    }
    hidden_files = {
        dataset: _list_hidden_dataset_files(spark, location, dataset)
        for dataset, location in locations.items()
    }
    staged_copies = StagedFileCopies(
        spark, [path for paths in hidden_files.values() for path in paths]
    )

    schema = f"table_name string, delimiter string, {SOURCE_FILE} string, {LANDED_AT} timestamp, content binary"
    listing_dfs = [create_local_df(spark, [], schema)]
    content = csv_files.content(
        task_io.is_arrow_accessible(files.qualify_path(spark, base_path))
    )
    for dataset, location in locations.items():
        files_df = _read_binary_files(spark.read, location, dataset)
        if paths := [
            escape_glob(staged_copies.readable(path)) for path in hidden_files[dataset]
        ]:
            files_df = files_df.union(spark.read.format("binaryFile").load(paths))
        columns = (
            F.lit(dataset.table_name),
            F.lit(dataset.delimiter),
            "path",
            "modificationTime",
            content,
        )
        listing_dfs.append(files_df.select(*columns).toDF(*listing_dfs[0].columns))
    all_files_df = staged_copies.restore(union_all(listing_dfs)).withColumnsRenamed(
        {SOURCE_FILE: "path", LANDED_AT: "landed_at"}
    )
    return csv_files.with_headers(all_files_df.coalesce(file_io_parallelism(spark)))


def relative_source_file(spark: SparkSession, base_path: str) -> Column:
    """Return ``_source_file`` relative to the landing zone root."""
    return F.substr(SOURCE_FILE, F.lit(len(files.qualify_path(spark, base_path)) + 2))


def _list_hidden_dataset_files(
    spark: SparkSession, location: str, dataset: Dataset
) -> dict[str, int]:
    directory = location.removesuffix(f"/{{{dataset.file_pattern}}}")
    pattern = dataset.name_filter if directory == location else dataset.file_pattern
    return list_hidden_files(
        spark,
        re.sub(r"\\(.)", r"\1", directory),
        pattern,
        recursive=directory == location,
    )


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, location: str, dataset: Dataset
) -> DataFrame:
    """Return one row per file. Files are only opened if ``content`` is selected."""
    binary_reader = reader.format("binaryFile").options(
        pathGlobFilter=dataset.name_filter, recursiveFileLookup=True
    )
    return binary_reader.load(location)


def _scan_self_describing(
    spark: SparkSession,
    paths: Iterable[str],
    dataset: Dataset,
    canonical_names: dict[str, str],
) -> DataFrame:
    """Read a self-describing format (JSON Lines, Parquet or ORC) as strings, serializing nested values to JSON."""
    reader = spark.read.format(dataset.format).options(
        mergeSchema=True, primitivesAsString=True
    )
    records_df = reader.load([escape_glob(path) for path in paths])

    def cast_to_string(field: StructField) -> Column:
        column = named(field.name)
        return (
            column.cast("string")
            if isinstance(field.dataType, AtomicType)
            else F.to_json(column)
        )

    names = column_names(records_df.columns, canonical_names)
    data_columns = [
        cast_to_string(field).alias(name)
        for field, name in zip(records_df.schema, names, strict=True)
    ]
    return records_df.select(*data_columns, *file_lineage_columns())
