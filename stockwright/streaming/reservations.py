"""Streaming jobs for reservations."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from stockwright.algorithms.allocation import with_cumulative_ranges
from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.ordering import GroupOrder
from stockwright.functions.numbers import AMOUNT_TYPE, Amount
from stockwright.operators.normalize import filter_has_material
from stockwright.operators.summaries import reservation_aggregates
from stockwright.storage.stored_table import StoredTable
from stockwright.storage.workspace import staged
from stockwright.streaming.feeds import StreamJob, build_recompute_job, build_upsert_job

# Quantities use exact arithmetic so that sums do not depend on micro-batch boundaries.
_BALANCES_SCHEMA = (
    f"material string, supply {AMOUNT_TYPE}, reserved {AMOUNT_TYPE},"
    f" alert struct<at struct<loaded_at timestamp_ntz, row_seq bigint>, so_far {AMOUNT_TYPE}>"
)


def running_summary(reservations: DataFrame, location: str) -> StreamJob:
    """Maintain a reservation summary per material, with its row count and latest load time."""
    summary = reservations.groupBy("material").agg(
        *reservation_aggregates(),
        count("*").alias("n_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return build_upsert_job(summary, ["material"], location)


def _find_first_shortages(reservations: DataFrame, supplies: DataFrame) -> DataFrame:
    """Return each material's first reservation at which the running total exceeds supply."""
    arrival_order = GroupOrder(["material"], ["loaded_at", "row_seq"])
    with_supply = arrival_order.sliced(
        lookup_join(reservations, supplies, "material", "inner")
    )
    exceeding_supply = with_cumulative_ranges(with_supply, arrival_order).filter(
        col("end") > col("supply")
    )
    shortage = struct(
        struct(*arrival_order.order).alias("at"), col("end").alias("so_far")
    )
    return exceeding_supply.groupBy("material").agg(F.min(shortage).alias("overdraft"))


def _update_balances(
    supplies: DataFrame, arrivals: DataFrame, history: StoredTable, stored: StoredTable
) -> DataFrame:
    """Add a batch to its materials' running totals and compute new or invalidated alerts."""
    earliest_arrival = F.min(struct("loaded_at", "row_seq")).alias("earliest")
    batch_total = Amount.unpack("amount").total().packed.alias("added")
    batch_summary = arrivals.groupBy("material").agg(batch_total, earliest_arrival)
    previous_balances = stored.read(
        matching=arrivals.select("material")
    ).withColumnRenamed("supply", "was")
    is_alert_valid = (col("alert.at") < col("earliest")) & (col("supply") == col("was"))
    balances = (
        batch_summary.join(previous_balances, "material", "left")
        .join(supplies, "material", "left")
        .withColumn("supply", Amount.unpack("supply").packed)
        .withColumn(
            "reserved", (Amount.unpack("reserved") + Amount.unpack("added")).packed
        )
        .withColumn("alert", when(is_alert_valid, col("alert")))
    )
    balances = staged(balances, "balances")
    missing_alerts = balances.filter(
        (col("reserved") > col("supply")) & col("alert").isNull()
    )
    shortages = _find_first_shortages(
        history.read(near=missing_alerts), missing_alerts.select("material", "supply")
    )
    with_shortages = balances.join(shortages, "material", "left")
    return with_shortages.withColumn("alert", coalesce("alert", "overdraft"))


def _extract_alerts(balances: DataFrame) -> DataFrame:
    return balances.filter(col("alert").isNotNull()).select(
        "material",
        "alert.at.row_seq",
        "alert.at.loaded_at",
        col("supply.value").alias("supply_qty"),
        col("alert.so_far.value").alias("reserved_so_far"),
    )


def shortage_alerts(
    reservations: DataFrame, stock: DataFrame, orders: DataFrame, location: str
) -> StreamJob:
    """Maintain one alert per material for the first reservation at which demand exceeds supply.

    Most batches only increment each material's stored total. A material's reservation history is
    scanned in order only when that total first exceeds supply, when a late row sorts before its
    alert, or when its supply has changed after a restart.
    """
    on_hand = stock.select("material", col("unrestricted_stock").alias("quantity"))
    supply_rows = filter_has_material(
        on_hand.union(orders.select("material", "open_qty"))
    )
    total_supply = Amount.of("quantity").total().packed.alias("supply")
    supplies = staged(supply_rows.groupBy("material").agg(total_supply), "supplies")
    positive_reservations = reservations.filter(col("required_qty") > 0).select(
        "material",
        "loaded_at",
        "row_seq",
        Amount.of("required_qty").packed.alias("amount"),
    )
    job = build_recompute_job(
        positive_reservations,
        partial(_update_balances, supplies),
        _BALANCES_SCHEMA,
        ["material"],
        location,
    )
    return replace(job, result=lambda: _extract_alerts(job.result()))
