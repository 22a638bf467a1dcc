"""A landing archive: a table with one row per landed file (``file_path``, ``modified_at``, ``file_text``).

Unpacking it rebuilds the landing zone, for example to load production files into another environment.
"""

from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shopstrata.scratch import materialize, new_scratch_path
from shopstrata.session import run_concurrently
from shopstrata.sources import files, task_io

_RENAME_BATCH_SIZE = 1000
_PATH_TRAVERSAL_PATTERN = r"^/|(^|/)\.\.(/|\z)"


def unpack_archive(archive_df: DataFrame, base_path: str) -> None:
    """Write every archived file, unchanged, under ``base_path``. The writes run on the executors."""
    path_error = F.raise_error(
        F.concat(F.lit("Not a path inside the landing zone: "), "file_path")
    )
    path = F.when(
        F.col("file_path").rlike(_PATH_TRAVERSAL_PATTERN), path_error
    ).otherwise(_target_path(archive_df, base_path))
    contents_df = archive_df.select(
        path.alias("path"), F.col("file_text").alias("content")
    )
    if task_io.is_arrow_accessible(
        files.qualify_path(archive_df.sparkSession, base_path)
    ):
        contents_df.mapInArrow(task_io.write_files, "path string").write.format(
            "noop"
        ).mode("append").save()
    else:
        _write_and_rename(contents_df)


def arrival_times(archive_df: DataFrame, base_path: str) -> DataFrame:
    """Return each file's original arrival time (``path``, ``landed_at``), which unpacking does not preserve."""
    return archive_df.select(
        _target_path(archive_df, base_path).alias("path"),
        F.col("modified_at").alias("landed_at"),
    )


def _target_path(archive_df: DataFrame, base_path: str) -> Column:
    return F.concat(
        F.lit(files.qualify_path(archive_df.sparkSession, base_path) + "/"), "file_path"
    )


def _write_and_rename(contents_df: DataFrame) -> None:
    """Write files to a file system that only Spark can access. The scratch directory must be on that file system.

    Spark's writer generates its own file names, so each file is renamed afterwards. It also adds a trailing
    newline if one is missing, which does not affect any record.
    """
    spark = contents_df.sparkSession
    numbered_df = materialize(
        contents_df.withColumn("number", F.monotonically_increasing_id())
    )
    staging_dir = new_scratch_path(spark, "files")
    numbered_df.select(
        "number", F.regexp_replace("content", r"\n\z", "")
    ).write.partitionBy("number").text(staging_dir)

    def move_to_target(row: Row) -> None:
        [part_name] = files.matching_names(
            spark, f"{staging_dir}/number={row.number}/part-*"
        )
        files.rename(spark, f"{staging_dir}/number={row.number}/{part_name}", row.path)

    pending_files = numbered_df.select("number", "path").toLocalIterator()
    while batch := list(islice(pending_files, _RENAME_BATCH_SIZE)):
        run_concurrently(spark, move_to_target, batch)
