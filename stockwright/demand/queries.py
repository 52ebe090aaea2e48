"""Demand and workload reports. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from stockwright.demand import baskets, history, workload
from stockwright.settings import REPORT_SETTINGS, RunSettings
from stockwright.sources.inputs import InputFolder
from stockwright.storage.workspace import new_work_dir, write_table


def monthly_demand(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return each material's monthly reserved quantity and moving average for the past 24 months."""
    reservations = InputFolder(spark, data_dir, settings.cells).reservations
    series = history.build_demand_series(reservations, settings.run_date)
    return history.explode_by_month(series, settings.run_date)


def safety_stock_proposal(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """A safety stock and reorder point for each material, from its demand and lead time."""
    folder = InputFolder(spark, data_dir, settings.cells)
    series = history.build_demand_series(folder.reservations, settings.run_date)
    return history.propose_safety_stock(series, folder.master)


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Classify each material by requested value (ABC) and demand variability (XYZ)."""
    folder = InputFolder(spark, data_dir, settings.cells)
    series = history.build_demand_series(folder.reservations, settings.run_date)
    return history.classify_abc_xyz(folder.requisitions, series)


def requisition_aging(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Summarize the backlog of each planner and buyer group by age bucket."""
    requisitions = InputFolder(spark, data_dir, settings.cells).requisitions
    return workload.summarize_backlog_by_age(requisitions, settings.run_date)


def approx_distinct_materials(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store HLL sketches and estimate distinct materials per buyer group, by month and overall."""
    location = location or new_work_dir(spark, "material-sketches")
    sketches = workload.build_monthly_material_sketches(
        InputFolder(spark, data_dir).requisitions
    )
    stored = write_table(sketches, location)
    with_rollup = stored.withColumn("period", explode(array("period", lit("all"))))
    return workload.estimate_distinct_materials(with_rollup, "buyer_group", "period")


def approx_notice_quantiles(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Estimate notice period quantiles and count items with less notice than the spot lead time."""
    requisitions = InputFolder(spark, data_dir, settings.cells).requisitions
    return workload.compute_notice_quantiles(requisitions, settings.spot_lead_time_days)


def frequent_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return materials that account for at least 0.5% of a plant's requisition items."""
    return workload.find_frequent_materials(InputFolder(spark, data_dir).requisitions)


def co_requested_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of materials that appear together on at least three requisitions."""
    return baskets.find_co_requested_pairs(InputFolder(spark, data_dir).requisitions)
