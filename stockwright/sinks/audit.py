"""The audit table: every validated item with its decision and supporting figures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockwright.functions.optional import existing_columns
from stockwright.operators.records import ITEM_KEY
from stockwright.storage.versions import DatedOutputs

# Audit output columns, in the order auditors expect.
AUDIT_COLUMNS = (
    "plant",
    "material",
    "description",
    "stock_qty",
    "reserved_qty",
    "open_qty",
    "requested_qty",
    "available_coverage",
    "demand",
    "should_purchase",
    "theoretical_suggestion",
    "purchase_suggestion",
    "converted_qty",
    "uom_erp",
    "uom_target",
    "uom_conversion_status",
    "reservation_number",
    "requirement_date",
    "delivery_date",
    "final_requirement_date",
    "justification",
    "req_number",
    "vendor_name_platform",
    "vendor_number",
    "contract_name",
    "commodity_name",
    "buyer_group",
    "currency",
)


def audit_path(run_dir: str) -> str:
    """Return the audit table path under ``run_dir``."""
    return f"{run_dir}/audit"


def audit_rows(validated: DataFrame, run_date: date) -> DataFrame:
    """Select the audit columns available from the extracts, for both YES and NO decisions."""
    columns = existing_columns(validated, ["folder", *ITEM_KEY, *AUDIT_COLUMNS])
    return validated.select(lit(run_date).alias("run_date"), *columns)


def write_audit(validated: DataFrame, run_dir: str, run_date: date) -> str:
    """Write a run's audit rows under ``run_dir`` and return the output path."""
    audit_rows(validated, run_date).write.parquet(audit_path(run_dir))
    return audit_path(run_dir)


def publish_audit(validated: DataFrame, output_dir: str, run_date: date) -> str:
    """Replace the audit rows for ``run_date`` under ``output_dir``, leaving other dates intact."""
    with DatedOutputs(validated.sparkSession, output_dir).replace(run_date) as version:
        return write_audit(validated, version.path, run_date)


def read_audit(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the audit rows from the latest completed run of each date under ``output_dir``."""
    paths = [
        audit_path(run_dir)
        for run_dir in DatedOutputs(spark, output_dir).current().values()
    ]
    if not paths:
        raise FileNotFoundError(f"no completed run in {output_dir}")
    return spark.read.option("mergeSchema", len(paths) > 1).parquet(*paths)
