"""Read CSV files, mapping values to columns by each file's own header.

Spark's CSV reader binds fields by position, so a single scan over files with different headers would silently
swap values. It also corrupts or rejects some rare but valid input. A distributed job therefore inspects the files
first and groups them by header and read mode. Each group is scanned separately, and all read modes produce the
same rows for the same input. Only file names and each task's distinct headers are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shopstrata.columns import LANDED_AT, MALFORMED, SOURCE_FILE, quoted
from shopstrata.session import create_local_df
from shopstrata.sources import csv_text, task_io
from shopstrata.sources.csv_text import BY_LINE, IRREGULAR
from shopstrata.sources.manifest import Dataset
from shopstrata.sources.scans import column_names, file_lineage_columns, escape_glob

MALFORMED_TYPE = "struct<record_text: string, reason: string>"

# Target workload per inspection task: a byte range of a large file, or a batch of small files.
BYTES_PER_TASK = 32 << 20
FILES_PER_TASK = 256

Layouts = dict[tuple[tuple[str, ...], str], set[str]]


def content(is_arrow_accessible: bool) -> Column:
    """Return the ``content`` column of a ``binaryFile`` listing, or null if tasks can open the files directly."""
    return (
        F.lit(None).cast("binary").alias("content")
        if is_arrow_accessible
        else F.col("content")
    )


def with_headers(files_df: DataFrame) -> DataFrame:
    """Replace ``delimiter`` and ``content`` with ``header``, the first record at ``path``. Drop empty files."""
    schema = StructType(
        [
            *files_df.drop("content").schema,
            StructField("header", ArrayType(StringType())),
        ]
    )
    return (
        files_df.mapInArrow(csv_text.add_headers, schema)
        .filter("size(header) > 0")
        .drop("delimiter")
    )


def scan_by_layout(
    spark: SparkSession,
    sizes: Mapping[str, int],
    dataset: Dataset,
    spellings: dict[str, str],
    flag_malformed: bool,
) -> list[DataFrame]:
    """Read the files in ``sizes`` into one DataFrame per layout (header and read mode)."""
    paths_by_layout = defaultdict(list)
    for (header, read_mode), paths in _detect_layouts(spark, sizes, dataset).items():
        paths_by_layout[
            header if dataset.has_header else ("",) * len(header), read_mode
        ] += paths
    dfs = []
    for (header, read_mode), paths in sorted(
        paths_by_layout.items(), key=lambda group: min(group[1])
    ):
        scan = (
            _scan_irregular
            if read_mode == IRREGULAR
            else partial(_scan_regular, by_line=read_mode == BY_LINE)
        )
        dfs.append(
            scan(
                spark,
                sorted(paths),
                column_names(header, spellings),
                dataset,
                flag_malformed,
            )
        )
    return dfs


def _detect_layouts(
    spark: SparkSession, sizes: Mapping[str, int], dataset: Dataset
) -> Layouts:
    """Detect layouts in parallel splits. Reinspect a large file whole unless every split has one record per line."""
    layouts = _inspect_files(spark, sizes, dataset, in_stretches=True)
    unsplittable_paths = {
        path
        for (_, read_mode), paths in layouts.items()
        if read_mode != BY_LINE
        for path in paths
    }
    if files_to_recheck := {
        path: sizes[path]
        for path in unsplittable_paths
        if len(_split_byte_ranges(path, sizes[path])) > 1
    }:
        layouts = {
            layout: remaining
            for layout, paths in layouts.items()
            if (remaining := paths - set(files_to_recheck))
        }
        for layout, paths in _inspect_files(
            spark, files_to_recheck, dataset, in_stretches=False
        ).items():
            layouts.setdefault(layout, set()).update(paths)
    return layouts


def _split_byte_ranges(path: str, size: int) -> list[tuple[str, int, int | None]]:
    if size <= BYTES_PER_TASK or task_io.infer_compression(path):
        return [(path, 0, None)]
    return [
        (path, start, start + BYTES_PER_TASK)
        for start in range(0, size, BYTES_PER_TASK)
    ]


def _inspect_files(
    spark: SparkSession, sizes: Mapping[str, int], dataset: Dataset, in_stretches: bool
) -> Layouts:
    if is_arrow_accessible := task_io.is_arrow_accessible(next(iter(sizes))):
        should_split = in_stretches and not dataset.plain
        splits = [
            split
            for path, size in sizes.items()
            for split in _split_byte_ranges(path, size if should_split else 0)
        ]
        n_bytes = 0 if dataset.plain else sum(sizes.values())
        n_tasks = math.ceil(len(sizes) / FILES_PER_TASK + n_bytes / BYTES_PER_TASK)
        splits_df = create_local_df(
            spark, splits, "path string, start long, end long"
        ).coalesce(n_tasks)
    else:
        splits_df = _read_binary_files(spark, list(sizes)).withColumns(
            {"start": F.lit(0), "end": F.lit(None).cast("long")}
        )
    splits_df = splits_df.select(
        "path",
        "start",
        "end",
        F.lit(dataset.delimiter).alias("delimiter"),
        content(is_arrow_accessible),
    )
    inspect_splits = partial(csv_text.group_by_layout, is_plain=dataset.plain)
    layouts = defaultdict(set)
    for row in splits_df.mapInArrow(
        inspect_splits, "header array<string>, kind string, paths array<string>"
    ).collect():
        layouts[tuple(row.header), row.kind].update(row.paths)
    return layouts


def _read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.format("binaryFile").load([escape_glob(path) for path in paths])


def _scan_regular(
    spark: SparkSession,
    paths: list[str],
    names: list[str],
    dataset: Dataset,
    flag_malformed: bool,
    by_line: bool,
) -> DataFrame:
    schema_columns = [*names, MALFORMED] if flag_malformed else names
    # Disable column pruning: the reader only checks a record's field count when it parses every field.
    reader = spark.read.option("columnPruning", False) if flag_malformed else spark.read
    records_df = reader.csv(
        [escape_glob(path) for path in paths],
        schema=StructType([StructField(name, StringType()) for name in schema_columns]),
        sep=dataset.delimiter,
        header=dataset.has_header,
        multiLine=not by_line,
        escape='"',
        lineSep=None if by_line else "\n",
        maxColumns=csv_text.MAX_FIELDS + 1,
        columnNameOfCorruptRecord=MALFORMED,
    )
    data_columns = quoted_names = [quoted(name) for name in names]
    if not by_line:
        records_df = records_df.filter(rf"NOT {quoted_names[0]} <=> '\r'")
        data_columns = map(_strip_trailing_cr, quoted_names)
    malformed_columns = (
        [_malformed(F.col(MALFORMED), len(names), dataset.delimiter)]
        if flag_malformed
        else []
    )
    return records_df.select(*data_columns, *malformed_columns, *file_lineage_columns())


def _scan_irregular(
    spark: SparkSession,
    paths: list[str],
    names: list[str],
    dataset: Dataset,
    flag_malformed: bool,
) -> DataFrame:
    files_df = _read_binary_files(spark, paths).select(
        "path",
        F.col("modificationTime").alias("landed_at"),
        F.lit(dataset.delimiter).alias("delimiter"),
        content(task_io.is_arrow_accessible(paths[0])),
    )
    read_records = partial(csv_text.read_records, has_header=dataset.has_header)
    records_df = files_df.mapInArrow(
        read_records,
        "path string, landed_at timestamp, fields array<string>, text string",
    )
    data_columns = [
        F.expr(f"nullif(get(fields, {index}), '')").alias(name)
        for index, name in enumerate(names)
    ]
    malformed_expr = F.when(
        F.size("fields") != len(names),
        _malformed_record_struct(F.col("text"), F.size("fields"), len(names)),
    )
    malformed_columns = [malformed_expr.alias(MALFORMED)] if flag_malformed else []
    return records_df.select(
        *data_columns,
        *malformed_columns,
        F.col("path").alias(SOURCE_FILE),
        F.col("landed_at").alias(LANDED_AT),
    )


def _strip_trailing_cr(field: str) -> Column:
    """Remove the CR that splitting lines on LF leaves on the last field of a CRLF record.

    Lines are split on LF because the reader also rewrites CRLF inside quotes when it auto-detects line endings. In
    these files every CR is followed by LF, so a trailing CR is never part of the value.
    """
    return F.expr(
        rf"IF(endswith({field}, '\r'), nullif(left({field}, length({field}) - 1), ''), {field}) AS {field}"
    )


def _malformed(raw_record: Column, expected_field_count: int, delimiter: str) -> Column:
    text = F.btrim(raw_record, F.lit("\r\n"))
    outside_quotes = F.regexp_replace(
        text, rf'(?<=^|\Q{delimiter}\E)"(?:[^"]++|"")*+"', ""
    )
    field_count = F.regexp_count(outside_quotes, F.lit(rf"\Q{delimiter}\E")) + 1
    return F.when(
        raw_record.isNotNull(),
        _malformed_record_struct(text, field_count, expected_field_count),
    ).alias(MALFORMED)


def _malformed_record_struct(
    text: Column, field_count: Column, expected_field_count: int
) -> Column:
    return F.struct(
        text, F.when(field_count > expected_field_count, "long").otherwise("short")
    ).cast(MALFORMED_TYPE)
