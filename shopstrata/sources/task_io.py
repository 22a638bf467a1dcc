"""Arrow-based file I/O, mostly run on executors, for operations that Spark's readers and writers do not support:
reading a file as a byte stream, listing hidden files, and writing to a specific file name.
"""

import io
import posixpath
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Opening a file in an object store is latency-bound, so each task opens several concurrently.
OPEN_FILES_PER_TASK = 8

_CODECS_BY_EXTENSION = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}


def is_arrow_accessible(path: str) -> bool:
    """Return whether Arrow supports and can access the path's file system. Arrow ignores the Hadoop configuration."""
    try:
        fs, fs_path = _resolve_arrow_path(path, {})
        fs.get_file_info(fs_path)
    except (OSError, pa.ArrowException):
        return False
    return True


def sizes_in(folder: str, recursive: bool) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size of each file in a folder, or nothing if the path is not a folder."""
    fs, fs_folder = _resolve_arrow_path(folder, {})
    if fs.get_file_info(fs_folder).type == pyarrow.fs.FileType.Directory:
        for entry in fs.get_file_info(
            pyarrow.fs.FileSelector(fs_folder, recursive=recursive)
        ):
            if entry.is_file:
                yield entry.path[len(fs_folder) + 1 :], entry.size


def infer_compression(path: str) -> str | None:
    """Infer the compression codec from the file extension."""
    return _CODECS_BY_EXTENSION.get(posixpath.splitext(path)[1])


def open_file(file: dict, fs_cache: dict) -> io.BufferedReader:
    """Open a file as a decompressed byte stream, using its ``content`` if Spark has read it, else its ``path``."""
    if file["content"] is not None:
        raw_stream = pa.BufferReader(file["content"])
    else:
        fs, fs_path = _resolve_arrow_path(file["path"], fs_cache)
        raw_stream = fs.open_input_file(fs_path)
    compression = infer_compression(file["path"])
    return io.BufferedReader(
        pa.CompressedInputStream(raw_stream, compression) if compression else raw_stream
    )


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to its ``path`` and yield the written paths. Task retries are idempotent."""
    fs_cache, created_folders = {}, set()

    def write_file(path: str, content: pa.StringScalar) -> str:
        fs, fs_path = _resolve_arrow_path(path, fs_cache)
        if (folder := posixpath.dirname(fs_path)) not in created_folders:
            fs.create_dir(folder)
            created_folders.add(folder)
        with fs.open_output_stream(fs_path, compression=None) as output_stream:
            output_stream.write(content.as_buffer())
        return path

    with ThreadPoolExecutor(OPEN_FILES_PER_TASK) as pool:
        for batch in batches:
            written_paths = list(
                pool.map(write_file, batch["path"].to_pylist(), batch["content"])
            )
            yield pa.record_batch([pa.array(written_paths, pa.string())], ["path"])


def _resolve_arrow_path(path: str, fs_cache: dict) -> tuple[pyarrow.fs.FileSystem, str]:
    folder, name = posixpath.split(path)
    if folder not in fs_cache:
        scheme, _, rest = folder.partition(":")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        fs_cache[folder] = pyarrow.fs.FileSystem.from_uri(uri)
    fs, fs_folder = fs_cache[folder]
    return fs, f"{fs_folder}/{name}"
