"""Spark session configuration, with helpers for creating small DataFrames and running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh runs more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Default settings that the jobs are tuned for. Values set by the deployment take precedence.
PREFERRED_SETTINGS = {
    # Unlike the default encoding, this lets timestamp filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The default codec leaves hex IDs at full size; zstd compresses them by half.
    "spark.sql.parquet.compression.codec": "zstd",
    # One seller, product or account can dominate a table, so joins must always split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when AQE finds that every partition on one side fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state keys never expire, so the state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The jobs add no JARs, so streams can share one class loader and avoid recompiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "shopstrata", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, since sale dates are in UTC, and apply defaults for unset settings."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # By default Spark lists files with one task per path; one task per core is faster.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            file_io_parallelism(spark)
        )
    }
    for key, value in (PREFERRED_SETTINGS | listing_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def file_io_parallelism(spark: SparkSession) -> int:
    """Return the task count for work dominated by per-file I/O, whose cost Spark cannot estimate from data size."""
    return max(spark.sparkContext.defaultParallelism, 8)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few configuration or log rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that small jobs use the task slots left idle by large ones.

    Results preserve the order of ``items``. All calls finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
