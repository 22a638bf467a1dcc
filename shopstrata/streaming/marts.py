"""Streaming jobs that incrementally update gold tables from bronze between nightly refreshes.

A correction must retract the previous value, which a streaming sum cannot do. Instead, each batch is appended to a
versions table, previous versions are looked up for only its orders, and the delta is appended to a ledger from
which the mart is aggregated. Both appends use the batch name, so replays are idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import MONTH, add_layer_timestamp
from shopstrata.jobs.gold import write_gold_table
from shopstrata.operators.joins import union_all
from shopstrata.operators.ledger import build_signed_changelog
from shopstrata.plans import live_marts, reviews
from shopstrata.plans.cleaning import RULES, select_typed_versions
from shopstrata.session import run_concurrently
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.partitions import partition_by_month, in_partitions
from shopstrata.sources.table import Table
from shopstrata.streaming.batches import process_available_deduplicated
from shopstrata.streaming.recall import KeyedBatch, process_keyed_batches


def stream_payment_mart(lake: Lakehouse) -> Table:
    """Stream orders and payments to keep the gold table ``live_payment_behavior`` in sync with the payment mart."""
    inputs = live_marts.PAYMENT_INPUTS
    return _stream_order_mart(
        lake,
        "live_payment_behavior",
        inputs,
        live_marts.payment_entries,
        live_marts.payment_mart,
    )


def stream_seller_mart(lake: Lakehouse) -> Table:
    """Stream orders and items to keep the gold table ``live_seller_performance`` in sync with the seller mart.

    Rewritten month partitions use the silver sellers table as of the run that rewrites them.
    """
    build_mart = partial(live_marts.seller_mart, sellers=lake.silver("sellers").read())
    return _stream_order_mart(
        lake,
        "live_seller_performance",
        live_marts.SELLER_INPUTS,
        live_marts.seller_entries,
        build_mart,
    )


def stream_review_windows(lake: Lakehouse) -> Table:
    """Update the gold table ``review_windows`` of review answers per sliding week, with no limit on late data.

    Each batch appends only the daily totals of its new answers; the windows are aggregated from that small table.
    """
    daily_totals = lake.silver("review_answer_days")

    def update_windows(batch_df: DataFrame, batch_name: str) -> None:
        daily_totals.append(reviews.aggregate_answers_by_day(batch_df), batch_name)
        write_gold_table(
            lake,
            "review_windows",
            reviews.aggregate_sliding_windows(daily_totals.read()),
        )

    answers_df = reviews.select_review_answers(lake.bronze("order_reviews").stream())
    process_available_deduplicated(
        answers_df, lake.checkpoint("review_windows"), update_windows
    )
    return lake.gold("review_windows")


def _stream_order_mart(
    lake: Lakehouse,
    job: str,
    inputs: Mapping[str, Sequence[str]],
    build_entries: Callable[..., DataFrame],
    build_mart: Callable[[DataFrame], DataFrame],
) -> Table:
    """Stream datasets with an ``order_id`` into a ledger via ``build_entries``, then into gold via ``build_mart``.

    The datasets share one checkpoint. Items and payments are buffered in the versions table until their order arrives.
    The ledger and mart are partitioned by month, and each batch recomputes and overwrites only the changed months.
    """
    versions = lake.silver(f"{job}_versions")
    ledger = lake.silver(f"{job}_ledger")
    mart = lake.gold(job)

    def select_dataset(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.isnotnull(name)).select("order_id", f"{name}.*")

    def update_mart(batch: KeyedBatch) -> None:
        version_dfs = batch.earlier(versions), batch.rows
        changelogs = {
            name: build_signed_changelog(
                *[select_dataset(df, name) for df in version_dfs], RULES[name].keys
            )
            for name in inputs
        }
        months = ledger.append(
            partition_by_month(build_entries(**changelogs), "sale_date"),
            batch.name,
            MONTH,
        )
        updated_df = add_layer_timestamp(
            build_mart(ledger.read().filter(in_partitions(MONTH, months))), "gold"
        )
        mart.overwrite_partitions(
            partition_by_month(updated_df, "sale_date"), MONTH, months
        )

    def read_stream(name: str) -> DataFrame:
        df = select_typed_versions(
            lake.bronze(name).stream(), RULES[name], inputs[name]
        )
        return df.select("order_id", F.struct("*").dropFields("order_id").alias(name))

    process_keyed_batches(
        union_all(map(read_stream, inputs)),
        "order_id",
        versions,
        lake.checkpoint(job),
        update_mart,
    )
    return mart
