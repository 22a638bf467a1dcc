"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopstrata.sources import files

# Scratch paths allocated by this process, mapped to the allocating thread's ID.
# Each path is unique, so it cannot contain another process's files.
_own_folders: dict[str, int] = {}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Allocate a unique scratch path that is accessible to all executors."""
    path = f"{_shared_folder(spark)}/shopstrata/{label}-{uuid.uuid4().hex}"
    _own_folders[path] = threading.get_ident()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the scratch directories it allocated on this thread."""
    existing_paths = set(_own_folders)
    current_thread_id = threading.get_ident()
    df = build_df()
    new_paths = {
        path
        for path, thread_id in _own_folders.copy().items()
        if thread_id == current_thread_id
    } - existing_paths
    result_df = materialize(df)
    _remove_folders(df.sparkSession, new_paths)
    return result_df


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this process allocated within the block.

    Intended to wrap an entire job, since DataFrames backed by these directories cannot be used afterwards.
    """
    existing_paths = set(_own_folders)
    try:
        yield
    finally:
        _remove_folders(spark, set(_own_folders) - existing_paths)


def _remove_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    for folder in folders:
        del _own_folders[folder]
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, use a temporary directory in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
