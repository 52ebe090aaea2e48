"""Run each streaming job on all available data in an input directory and return its result.

Pass the ``location`` of a previous run to resume from its checkpoint and read only new data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stockwright.layouts import REQUISITIONS, RESERVATIONS, Extract
from stockwright.settings import REPORT_SETTINGS, RunSettings
from stockwright.sources.deliveries import DELIVERY_SCHEMA
from stockwright.sources.inputs import InputFolder
from stockwright.storage.workspace import new_work_dir
from stockwright.streaming import arrivals, followups, requisitions, reservations
from stockwright.streaming.feeds import read_extract_stream, read_parquet_stream


def _read_stream(folder: InputFolder, extract: Extract) -> DataFrame:
    path = f"{folder.path}/{extract.table}.parquet"
    return read_extract_stream(folder.spark, path, extract, folder.rules)


def stream_purchase_decisions(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Return the validated purchase decision made for each requisition item on arrival."""
    location = location or new_work_dir(spark, "decisions")
    folder = InputFolder(spark, data_dir, settings.cells)
    inputs = replace(
        folder.plan_inputs(), requisitions=_read_stream(folder, REQUISITIONS)
    )
    return requisitions.decide_on_arrival(inputs, settings, location).catch_up()


def stream_requisition_dedup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return deduplicated requisitions, dropping rows that were re-exported unchanged."""
    location = location or new_work_dir(spark, "distinct-items")
    stream = _read_stream(InputFolder(spark, data_dir), REQUISITIONS)
    return requisitions.drop_re_exports(stream, location).catch_up()


def stream_weekly_requests(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return weekly item counts and requested value per plant and currency."""
    location = location or new_work_dir(spark, "weekly-requests")
    stream = _read_stream(InputFolder(spark, data_dir), REQUISITIONS)
    return requisitions.weekly_totals(stream, location).catch_up()


def stream_reservation_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return reserved demand per material, updated incrementally as reservations arrive."""
    location = location or new_work_dir(spark, "reserved")
    stream = _read_stream(InputFolder(spark, data_dir), RESERVATIONS)
    return reservations.running_summary(stream, location).catch_up()


def stream_shortage_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each material's first reservation at which demand exceeds stock plus open orders."""
    location = location or new_work_dir(spark, "shortages")
    folder = InputFolder(spark, data_dir)
    stream = _read_stream(folder, RESERVATIONS)
    return reservations.shortage_alerts(
        stream, folder.stock, folder.orders, location
    ).catch_up()


def stream_reservation_followup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each reservation with its follow-up requisition, if any."""
    location = location or new_work_dir(spark, "follow-ups")
    folder = InputFolder(spark, data_dir)
    streams = _read_stream(folder, RESERVATIONS), _read_stream(folder, REQUISITIONS)
    return followups.follow_up_reservations(*streams, location).catch_up()


def stream_folder_arrivals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the time at which each site finished delivering all five mandatory extracts."""
    location = location or new_work_dir(spark, "arrivals")
    stream = read_parquet_stream(
        spark, f"{data_dir}/export_files.parquet", DELIVERY_SCHEMA
    )
    return arrivals.track_site_deliveries(stream, location).catch_up()
