"""Handle landed files that Spark does not list or cannot open because of their names.

Spark ignores names that start with ``_`` or ``.``, and on some file systems fails on names with a colon. Such files
are rare, so they are discovered by a separate listing and read from staged copies with safe names.
"""

import posixpath
import re
from collections.abc import Iterable
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.columns import LANDED_AT, SOURCE_FILE
from shopstrata.scratch import new_scratch_path
from shopstrata.session import run_concurrently, create_local_df
from shopstrata.sources import files, task_io

# Files and directories that Spark's file listing skips, including everything under those directories.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))")

# Spark and Hadoop metadata files, and temporary files from in-progress writes.
_METADATA_PATH_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|_(common_)?metadata$|_temporary/|_spark_metadata/|\.spark-staging-)|\.crc$|\._COPYING_$"
)


def list_hidden_files(
    spark: SparkSession, directory: str, pattern: str, recursive: bool
) -> dict[str, int]:
    """Return a path-to-size mapping of the data files that match the pattern but that Spark treats as hidden."""
    directory = files.qualify_path(spark, directory)
    list_file_sizes = (
        task_io.sizes_in
        if task_io.is_arrow_accessible(directory)
        else partial(files.sizes_in, spark)
    )
    return {
        f"{directory}/{name}": size
        for name, size in list_file_sizes(directory, recursive)
        if _HIDDEN_PATH_PATTERN.search(name)
        and fnmatchcase(name, pattern)
        and not _METADATA_PATH_PATTERN.search(name)
    }


class StagedFileCopies:
    """Stages copies of any files whose names Spark cannot read in a scratch directory."""

    def __init__(self, spark: SparkSession, paths: Iterable[str]) -> None:
        paths_to_stage = [
            path
            for path in paths
            if re.match(r"[_.]|.*:", posixpath.basename(path), re.DOTALL)
        ]
        staging_dir = (
            files.qualify_path(spark, new_scratch_path(spark, "copies"))
            if paths_to_stage
            else None
        )
        # Preserve the file extension, which determines the compression codec.
        extensions = [re.search(r"(\.\w+)?$", path)[0] for path in paths_to_stage]
        self._copies = {
            path: f"{staging_dir}/{index}{extensions[index]}"
            for index, path in enumerate(paths_to_stage)
        }
        self._times = run_concurrently(
            spark,
            lambda path: files.copy(spark, path, self._copies[path]),
            paths_to_stage,
        )

    def readable(self, path: str) -> str:
        """Return the path of the staged copy, or the original path if the file was not staged."""
        return self._copies.get(path, path)

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original paths and modification times in ``_source_file`` and ``_landed_at``."""
        if not self._copies:
            return df
        lookup_rows = zip(self._copies.values(), self._copies, self._times, strict=True)
        originals_df = create_local_df(
            df.sparkSession, lookup_rows, "copy string, path string, millis long"
        )
        lineage_columns = {
            SOURCE_FILE: F.coalesce(originals_df["path"], SOURCE_FILE),
            LANDED_AT: F.coalesce(
                F.timestamp_millis(originals_df["millis"]), LANDED_AT
            ),
        }
        joined_df = df.join(
            originals_df, F.col(SOURCE_FILE) == originals_df["copy"], "left"
        )
        return joined_df.withColumns(lineage_columns).drop(
            *[originals_df[name] for name in originals_df.columns]
        )
