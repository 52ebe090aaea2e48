"""Queries over the files delivered by sites. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright.functions.optional import ABSENT_COLUMNS, with_null_columns
from stockwright.layouts import ERP_KINDS, LIST_ROLES, REQUISITIONS
from stockwright.operators.normalize import standard_names
from stockwright.settings import REPORT_SETTINGS, RunSettings
from stockwright.sinks.run_log import RunLog
from stockwright.sources import inspection, landing
from stockwright.sources.decoding import decode_files
from stockwright.sources.deliveries import select_latest_files, read_deliveries
from stockwright.sources.scans import workbook_extract
from stockwright.storage.workspace import new_work_dir


def input_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, corrupt files and missing required headers for each site."""
    deliveries = read_deliveries(spark, data_dir)
    decoded = decode_files(
        select_latest_files(deliveries, inspection.READ_KINDS), with_rows=False
    )
    return inspection.preflight(deliveries, decoded)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected headers in each site's ERP exports."""
    files = select_latest_files(read_deliveries(spark, data_dir), ERP_KINDS)
    return inspection.header_drift(decode_files(files, with_rows=False))


def lookup_header_roles(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Map the columns of each supplier or catalog list to their roles."""
    location = location or new_work_dir(spark, "header-roles")
    files = select_latest_files(read_deliveries(spark, data_dir), list(LIST_ROLES))
    decoded = decode_files(files, with_rows=False)
    with RunLog(spark, location, settings.run_date) as log:
        inspection.log_missing_join_keys(decoded, log)
    return inspection.header_roles(decoded)


def ingest_requisition_workbooks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest all sites' requisition workbooks into a single typed table."""
    location = location or new_work_dir(spark, "landed-workbooks")
    return landing.land_workbooks(
        read_deliveries(spark, data_dir), REQUISITIONS, location
    )


def ingest_csv_extracts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest all sites' CSV extracts into one string table per kind and return their cells."""
    location = location or new_work_dir(spark, "landed-csv")
    return landing.land_csv_files(read_deliveries(spark, data_dir), location)


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all sites' ERP workbooks as strings, in source order."""
    files = select_latest_files(read_deliveries(spark, data_dir), ERP_KINDS)
    return landing.explode_cells(
        decode_files(files.filter(col("file_name").endswith(".xlsx")))
    )


def requisition_workbook_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sites' requisition workbooks into one string extract, as a directory scan would."""
    files = select_latest_files(read_deliveries(spark, data_dir), [REQUISITIONS.kind])
    decoded = decode_files(files.filter(col("file_name").endswith(".xlsx")))
    header_mapper = partial(standard_names, extract=REQUISITIONS)
    columns = REQUISITIONS.names
    extract = workbook_extract(decoded, REQUISITIONS.kind, header_mapper)
    extract = with_null_columns(extract, [*columns, ABSENT_COLUMNS])
    return extract.select("row_seq", *columns, ABSENT_COLUMNS)
