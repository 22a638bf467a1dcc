"""Helpers for processing a stream in replayable micro-batches."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchHandler = Callable[[DataFrame, str], object]


def process_available(
    stream_df: DataFrame, checkpoint: str, handler: BatchHandler, mode: str = "append"
) -> None:
    """Process all available data with ``handler(batch_df, batch_name)``, then stop.

    A replayed batch keeps its name. The name includes the query ID stored in the checkpoint, so a stream
    restarted with a new checkpoint cannot overwrite batches appended by an earlier one.
    """
    query_id = Future()
    errors = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, f"{query_id.result()}-{batch_id:08d}")
        except Exception as error:
            errors.append(error)
            raise

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query_id.set_result(query.id)
        query.awaitTermination()
    except StreamingQueryException as query_error:
        # Raise the handler's original error, since Spark's wrapper starts with IDs and a stack trace.
        if errors:
            raise errors.pop() from query_error
        raise
    finally:
        query.stop()


def process_available_deduplicated(
    stream_df: DataFrame, checkpoint: str, handler: BatchHandler
) -> None:
    """Like :func:`process_available`, but emit each distinct row only in the first batch that contains it.

    Previously seen rows stay in Spark's state store indefinitely, so the cost of a batch scales with its own
    size. This uses an aggregation because partial aggregation removes duplicates before the shuffle, whereas
    ``dropDuplicates`` would send all duplicates of a row to one task.
    """
    flagged_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    process_available(
        flagged_df.filter("_is_new").drop("_is_new"), checkpoint, handler, mode="update"
    )
