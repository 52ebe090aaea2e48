"""Match each reservation to the next requisition with a forward as-of join of two streams.

Spark's stream-stream join would pair every reservation of a hot material with every requisition in
the time window, and would drop late rows. Instead, both event types are sorted into one timeline
per material and plant, so each reservation only needs to look up the next requisition.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.ordering import GroupOrder
from stockwright.storage.stored_table import StoredTable
from stockwright.streaming.feeds import StreamJob, build_recompute_job

FOLLOW_UP_WINDOW = timedelta(days=14)

_SCHEMA = (
    "reservation_seq bigint, material string, plant string, requisition_seq bigint,"
    " wait_seconds bigint"
)


def _to_events(df: DataFrame, is_requisition: bool) -> DataFrame:
    requisition_flag = lit(is_requisition).alias("is_requisition")
    return df.select("material", "plant", "loaded_at", requisition_flag, "row_seq")


def _recompute_followups(
    arrivals: DataFrame, history: StoredTable, _: StoredTable
) -> DataFrame:
    """Recompute each material's reservation matches in the time range its new events affect."""
    is_requisition = col("is_requisition")
    loaded_at = col("loaded_at")
    affected_ranges = arrivals.groupBy("material").agg(
        (F.min(loaded_at) - FOLLOW_UP_WINDOW).alias("since"),
        F.max(loaded_at).alias("until"),
    )
    upper_bound = when(is_requisition, col("until") + FOLLOW_UP_WINDOW).otherwise(
        col("until")
    )
    partition_times = sequence(
        "since", col("until") + 2 * FOLLOW_UP_WINDOW, lit(FOLLOW_UP_WINDOW)
    )
    pruned_history = history.read(
        near=affected_ranges.select(explode(partition_times).alias("loaded_at"))
    )
    events = lookup_join(pruned_history, affected_ranges, "material", "inner")
    events = events.filter(loaded_at.between(col("since"), upper_bound))
    event_order = GroupOrder(
        ["material", "plant"], ["loaded_at", "is_requisition", "row_seq"]
    )
    matched = event_order.min_after(
        event_order.sliced(events.select(*event_order.keys, *event_order.order)),
        next=when(is_requisition, struct("loaded_at", "row_seq")),
    )
    wait_time = col("next.loaded_at") - col("loaded_at")
    is_within_window = wait_time <= FOLLOW_UP_WINDOW
    return matched.filter(~is_requisition).select(
        col("row_seq").alias("reservation_seq"),
        "material",
        "plant",
        when(is_within_window, col("next.row_seq")).alias("requisition_seq"),
        when(is_within_window, wait_time.cast("bigint")).alias("wait_seconds"),
    )


def follow_up_reservations(
    reservations: DataFrame, requisitions: DataFrame, location: str
) -> StreamJob:
    """Match each reservation to the next requisition for its material and plant within 14 days.

    Unmatched reservations are written immediately with nulls and updated when a match arrives.
    The event history uses 14-day partitions, and each batch reads only the partitions it needs.
    """
    requisitions_with_plant = requisitions.filter(col("plant").isNotNull())
    events = _to_events(reservations, False).union(
        _to_events(requisitions_with_plant, True)
    )
    partition_key = floor(unix_date(to_date("loaded_at")) / FOLLOW_UP_WINDOW.days)
    return build_recompute_job(
        events,
        _recompute_followups,
        _SCHEMA,
        ["reservation_seq"],
        location,
        partition_key,
    )
