"""Replay historical data through a streaming job to backfill its tables in a new environment."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import INGESTED_AT
from shopstrata.session import run_concurrently
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.table import Table


def consecutive_parts(rows: DataFrame, parts: int) -> list[DataFrame]:
    """Split bronze rows into roughly equal chunks by ingestion time, without splitting a load."""
    quantiles = [i / parts for i in range(1, parts)]
    cutoffs = (
        rows.agg(
            F.percentile_approx(F.unix_micros(INGESTED_AT), quantiles, 100)
        ).first()[0]
        if quantiles
        else []
    )
    chunks = []
    for cutoff in cutoffs or [0] * len(quantiles):
        is_in_chunk = F.col(INGESTED_AT) <= F.timestamp_micros(F.lit(cutoff))
        chunks.append(rows.filter(is_in_chunk))
        rows = rows.filter(~is_in_chunk)
    return [*chunks, rows]


def replay_history(
    lake: Lakehouse,
    history: Mapping[str, DataFrame],
    job: Callable[[Lakehouse], Table],
    parts: int = 3,
) -> Table:
    """Append each dataset's ``history`` to bronze in chunks, running ``job`` after each chunk."""
    chunks = run_concurrently(
        lake.spark, lambda rows: consecutive_parts(rows, parts), history.values()
    )
    pending_chunks = dict(zip(history, chunks, strict=True))
    for _ in range(parts):
        run_concurrently(
            lake.spark,
            lambda name: lake.bronze(name).append(pending_chunks[name].pop(0)),
            history,
        )
        table = job(lake)
    return table
