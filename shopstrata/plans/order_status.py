"""Order status change events, derived from successive loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.operators.dedup import top_n_per_key
from shopstrata.operators.history import (
    EFFECTIVE_START,
    VERSION,
    build_scd2_history,
    extend_scd2_history,
)
from shopstrata.operators.joins import lookup_join


def detect_status_changes(
    order_loads: DataFrame, previous_events: DataFrame | None = None
) -> DataFrame:
    """Return an event for each order's first load and for each later load that changes its status.

    ``order_loads`` contains typed bronze orders. If ``previous_events`` holds the events of all earlier loads,
    only new events are returned, continuing each order's ``change_number`` sequence.
    """
    order_window = Window.partitionBy("order_id").orderBy(EFFECTIVE_START)
    if previous_events is None:
        history = build_scd2_history(
            order_loads, "order_id", ["order_status"]
        ).withColumn("is_new", F.lit(True))
    else:
        affected_order_events = lookup_join(
            previous_events,
            order_loads.select("order_id").distinct(),
            "order_id",
            "semi",
        )
        current_versions = top_n_per_key(
            affected_order_events,
            ["order_id"],
            [F.desc("change_number")],
            1,
            "position",
        ).selectExpr(
            "order_id",
            "new_status AS order_status",
            f"changed_at AS {EFFECTIVE_START}",
            f"change_number AS {VERSION}",
        )
        history = extend_scd2_history(
            current_versions, order_loads, "order_id", ["order_status"]
        )
    events = history.select(
        "order_id",
        F.col(VERSION).alias("change_number"),
        F.col(EFFECTIVE_START).alias("changed_at"),
        F.lag("order_status").over(order_window).alias("old_status"),
        F.col("order_status").alias("new_status"),
        F.lag(EFFECTIVE_START).over(order_window).alias("previous_change_at"),
        "is_new",
    )
    return events.filter("is_new").drop("is_new")
