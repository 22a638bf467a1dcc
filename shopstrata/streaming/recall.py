"""Stateful streaming in which each batch can look up earlier rows with the same keys.

Rows are stored in Parquet, one folder per batch, so there is no limit on rows per key. Spark's state store holds
only an index from each key to the start times of the batches that contained it. A batch therefore reads and lists
only the folders that contain one of its keys, regardless of how long the stream has run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.sources import files
from shopstrata.sources.table import Table
from shopstrata.streaming.batches import process_available


@dataclass(frozen=True)
class KeyedBatch:
    """A micro-batch's ``name`` and ``rows``, plus the names of earlier batches that share a ``key`` value with it."""

    name: str
    rows: DataFrame
    key: str
    related: list[str]

    def earlier(self, table: Table) -> DataFrame:
        """Return the rows that earlier batches appended to ``table`` for this batch's keys."""
        return lookup_join(
            table.read_batches(self.related),
            self.rows.select(self.key).distinct(),
            self.key,
            "semi",
        )


def process_keyed_batches(
    stream_df: DataFrame,
    key: str,
    log_table: Table,
    checkpoint: str,
    handler: Callable[[KeyedBatch], object],
) -> None:
    """Append each available batch to ``log_table`` and pass it to ``handler``. Rows with null keys are dropped.

    The index is an aggregation, so a hot key shuffles only one row per task. Spark reuses the original
    timestamp for a replayed batch, so replays are idempotent.
    """
    batch_times_path = f"{checkpoint}/batch_times.json"
    timestamped_df = stream_df.filter(F.isnotnull(key)).withColumn(
        "_batch_time", F.unix_millis(F.current_timestamp())
    )
    index_df = timestamped_df.groupBy(key).agg(
        F.collect_set("_batch_time").alias("_times")
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Every action on a batch updates the state again, so collect the index results during the single write.
        observation = Observation()
        batch_df = batch_df.observe(
            observation,
            F.max("_batch_time").alias("own"),
            F.collect_set("_seen_at").alias("related"),
        )
        log_table.append(
            batch_df.filter(F.isnull("_seen_at")).drop("_batch_time", "_seen_at"),
            batch_name,
        )
        batch_times = (
            files.read_json_with_recovery(log_table.spark, batch_times_path) or {}
        )
        related_times = set(observation.get["related"])
        files.write_json(
            log_table.spark,
            batch_times_path,
            batch_times | {batch_name: observation.get["own"]},
        )
        related_batches = [
            name
            for name, time in batch_times.items()
            if time in related_times and name != batch_name
        ]
        handler(
            KeyedBatch(
                batch_name, log_table.read_batches([batch_name]), key, related_batches
            )
        )

    rows_and_index_df = union_all(
        [timestamped_df, index_df.select(F.explode("_times").alias("_seen_at"))]
    )
    process_available(rows_and_index_df, checkpoint, process_batch, mode="update")
