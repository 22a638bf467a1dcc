"""Executor-side CSV inspection, and a fallback parser for the few files that Spark's reader would misparse."""

import csv
import io
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from shopstrata.sources.task_io import OPEN_FILES_PER_TASK, open_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Read modes: one record per line (splittable), multiline records (not splittable), or the fallback parser only.
BY_LINE = "by line"
BY_RECORD = "by record"
IRREGULAR = "irregular"

# Spark's reader fails on records with more fields than this.
MAX_FIELDS = 20_000

_CHUNK_BYTES = 4 << 20

# Python's CSV reader needs a one-character delimiter. This one never occurs in decoded text, so it can replace any.
_SEPARATOR = "\ud800"


def parse_records(stream: BinaryIO, delimiter: str) -> Iterator[tuple[list[str], str]]:
    """Yield each record's fields and raw text, skipping empty lines. An unquoted LF, CRLF or CR ends a record."""
    csv.field_size_limit(2**31 - 1)
    raw_lines = []

    def iter_lines(text_stream: io.TextIOWrapper) -> Iterator[str]:
        for line in text_stream:
            raw_lines.append(line)
            yield line.replace(delimiter, _SEPARATOR)

    with io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="") as text_stream:
        for fields in csv.reader(iter_lines(text_stream), delimiter=_SEPARATOR):
            if fields:
                yield [
                    value.replace(_SEPARATOR, delimiter) for value in fields
                ], "".join(raw_lines).rstrip("\r\n")
            raw_lines.clear()


def detect_read_mode(
    stream: BinaryIO, delimiter: str, start: int = 0, end: int | None = None
) -> str:
    """Detect the read mode for lines starting in byte range ``(start, end]``, or ``[0, end]`` if ``start`` is 0.

    Spark's reader requires well-formed quoting, no bare CR, a header on the first line and moderately sized records.
    Reading by line also requires exactly one record on every non-empty line.
    """
    separator = re.escape(delimiter.encode())
    unquoted_field = (
        rb'[^"\r\n%s]*+' % separator
        if len(delimiter.encode()) == 1
        else rb'(?:(?!%s)[^"\r\n])*+' % separator
    )

    def compile_records_pattern(quoted_content: bytes, lookahead: bytes) -> re.Pattern:
        field = rb'(?:"(?:%s|"")*+"|%s)' % (quoted_content, unquoted_field)
        return re.compile(
            rb"(?:\r?\n|%s%s(?:%s%s){0,%d}+\r?\n)*+"
            % (lookahead, field, separator, field, MAX_FIELDS - 1)
        )

    single_line_pattern = compile_records_pattern(
        rb'[^"\r\n]++', rb"(?![\x00-\t\x0b- ]*+\n)"
    )
    multiline_pattern = compile_records_pattern(rb'[^"\r]++|\r\n', b"")
    read_mode, buffer, offset = BY_LINE, b"", 0
    with stream:
        if start:
            offset = stream.seek(start) + len(stream.readline(end - start + 1))
        elif re.match(rb"(\xef\xbb\xbf)?[\x00- ]*\n", stream.peek(64)):
            return IRREGULAR
        while end is None or offset <= end:
            chunk = stream.read(
                _CHUNK_BYTES if end is None else min(_CHUNK_BYTES, end - offset)
            )
            if not (chunk := chunk + stream.readline(_CHUNK_BYTES)):
                break
            offset, buffer = offset + len(chunk), buffer + chunk + (
                b"" if stream.peek(1) else b"\r\n"
            )
            if read_mode == BY_LINE and (
                buffer := buffer[single_line_pattern.match(buffer).end() :]
            ):
                read_mode = BY_RECORD
            buffer = buffer[multiline_pattern.match(buffer).end() :]
            if len(buffer) >= _CHUNK_BYTES:
                break
    return IRREGULAR if buffer else read_mode


def group_by_layout(
    batches: Iterator[pa.RecordBatch], is_plain: bool
) -> Iterator[pa.RecordBatch]:
    """Group this task's file splits by layout, yielding one row of ``header``, ``kind`` and ``paths`` per layout.

    A split has ``path``, ``delimiter``, ``content``, ``start`` and ``end``. If ``is_plain``, only headers are read.
    """
    dir_cache, paths_by_layout = {}, defaultdict(list)

    def detect_layout(split: dict) -> tuple:
        if is_plain:
            return tuple(_read_header(split, dir_cache)), BY_LINE
        read_mode = detect_read_mode(
            open_file(split, dir_cache),
            split["delimiter"],
            split["start"],
            split["end"],
        )
        return tuple(_read_header(split, dir_cache)), read_mode

    with ThreadPoolExecutor(OPEN_FILES_PER_TASK) as pool:
        for batch in batches:
            for path, layout in zip(
                batch["path"].to_pylist(),
                pool.map(detect_layout, batch.to_pylist()),
                strict=True,
            ):
                paths_by_layout[layout].append(path)
    for (header, read_mode), paths in paths_by_layout.items():
        if header:
            yield pa.record_batch(
                {"header": [list(header)], "kind": [read_mode], "paths": [paths]}
            )


def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each file's ``content`` with its ``header``, which is empty if the file has no records."""
    dir_cache = {}
    with ThreadPoolExecutor(OPEN_FILES_PER_TASK) as pool:
        for batch in batches:
            headers = list(
                pool.map(lambda file: _read_header(file, dir_cache), batch.to_pylist())
            )
            yield batch.drop_columns("content").append_column(
                "header", pa.array(headers, pa.list_(pa.string()))
            )


def read_records(
    batches: Iterator[pa.RecordBatch], has_header: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ``path``, ``landed_at``, ``fields`` and ``text`` for every record, in batches of a few megabytes."""
    dir_cache = {}
    for batch in batches:
        for file_index, file in enumerate(batch.to_pylist()):
            records = parse_records(open_file(file, dir_cache), file["delimiter"])
            if has_header:
                next(records, None)
            while chunk := _next_chunk(records):
                fields, raw_texts = zip(*chunk, strict=True)
                lineage = batch.select(["path", "landed_at"]).take(
                    [file_index] * len(chunk)
                )
                yield lineage.append_column("fields", pa.array(fields)).append_column(
                    "text", pa.array(raw_texts)
                )


def _read_header(file: dict, dir_cache: dict) -> list[str]:
    return next(parse_records(open_file(file, dir_cache), file["delimiter"]), [[]])[0]


def _next_chunk(
    records: Iterator[tuple[list[str], str]],
) -> list[tuple[list[str], str]]:
    chunk, estimated_bytes = [], 0
    while estimated_bytes < _CHUNK_BYTES and (record := next(records, None)):
        chunk.append(record)
        estimated_bytes += len(record[1]) + 64 * len(record[0])
    return chunk
