"""Queries for purchase plan stages and outputs. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, spark_partition_id

from stockwright.algorithms.ordering import number_rows, number_presorted_rows
from stockwright.functions.optional import OWN_COLUMNS
from stockwright.layouts import SUPPLIER_ITEM_LIST, list_columns
from stockwright.operators import records
from stockwright.operators.decisions import filter_purchases
from stockwright.operators.justification import add_justification
from stockwright.operators.records import ITEM_KEY
from stockwright.operators.validation import (
    FLAGS,
    count_warnings,
    drop_nonpositive,
    apply_validation_rules,
)
from stockwright.plans.purchase_plan import (
    DECISION_COLUMNS,
    buy_lines,
    consolidate,
    enrich,
    stage_counts,
    validate,
    with_all_text_columns,
)
from stockwright.plans.site_runs import run_sites
from stockwright.settings import REPORT_SETTINGS, RunSettings
from stockwright.sinks import audit, load_file
from stockwright.sinks.run_log import RunLog
from stockwright.sources.deliveries import read_deliveries
from stockwright.sources.inputs import InputFolder
from stockwright.sources.site_requisitions import combine_site_requisitions
from stockwright.storage.workspace import checkpoint, new_work_dir, staged

_LIST_COLUMNS = (*list_columns(SUPPLIER_ITEM_LIST), "commodity_name")
# Request line fields reported by the pooled run, mapped to their load file headers.
_LINE_FIELDS = {
    "req_number": "Original ERP PR Number",
    "quantity": "Quantity",
    "price": "Price",
    "need_by_date": "Need By Date",
    "vendor_number": "Supplier Number",
    "commodity_name": "Commodity Name",
    "contract_name": "Contract Name",
    "currency": "Currency Code",
    "plant": "Account Segment 1",
    "account_category": "Valuation Class",
    "buyer_group": "Buyer Group",
}


def consolidated_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requisition item with its demand, supply, purchase decision and lot size."""
    plan_df = consolidate(InputFolder(spark, data_dir).erp_inputs())
    return plan_df.select(*ITEM_KEY, *DECISION_COLUMNS)


def purchase_justifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the justification shown to the approver for each item."""
    plan_df = consolidate(InputFolder(spark, data_dir).erp_inputs())
    return add_justification(plan_df).select(*ITEM_KEY, "justification")


def enriched_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's supplier, contract, catalog entry, commodity and unit check status."""
    plan_df = enrich(InputFolder(spark, data_dir).plan_inputs())
    return with_all_text_columns(plan_df).select(
        *ITEM_KEY,
        "material",
        "vendor_number",
        "vendor_name_platform",
        "contract_name",
        "catalog_item_number",
        "commodity_name",
        "uom_erp",
        "uom_target",
        "converted_qty",
        "converted_price",
        "uom_conversion_status",
    )


def validated_plan(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Return items that pass the pre-export rules, with their flags, and log counts per rule."""
    location = location or new_work_dir(spark, "warnings")
    plan_df = enrich(InputFolder(spark, data_dir, settings.cells).plan_inputs())
    columns = ("material", "should_purchase", "converted_qty", "final_requirement_date")
    flagged_df = checkpoint(
        apply_validation_rules(plan_df, settings).select(*ITEM_KEY, *columns, *FLAGS)
    )
    with RunLog(spark, location, settings.run_date) as log:
        log.add_warnings(count_warnings(flagged_df, settings))
    return drop_nonpositive(flagged_df).drop("nonpositive_qty")


def buy_list(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return the purchase items with supplier, need-by date, quantity and value."""
    purchases_df = buy_lines(
        InputFolder(spark, data_dir, settings.cells).plan_inputs(), settings
    )
    return with_all_text_columns(purchases_df).select(
        *ITEM_KEY,
        "req_number",
        "req_item",
        "material",
        "plant",
        "buyer_group",
        "currency",
        "vendor_number",
        "contract_name",
        "commodity_name",
        "need_by_date",
        "quantity",
        "purchase_suggestion",
        "price",
        "line_value",
    )


def requisition_records(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Build the 17-field requisition record for each purchase item."""
    purchases_df = buy_lines(
        InputFolder(spark, data_dir, settings.cells).plan_inputs(), settings
    )
    return records.requisition_records(purchases_df, settings)


def request_line_records(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Build the 34-field request line record for each purchase item."""
    purchases_df = buy_lines(
        InputFolder(spark, data_dir, settings.cells).plan_inputs(), settings
    )
    return records.request_line_records(purchases_df, settings)


def load_file_preview(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return the numbered load file records without writing the load file."""
    purchases_df = buy_lines(
        InputFolder(spark, data_dir, settings.cells).plan_inputs(), settings
    )
    purchases_df = staged(records.select_export_columns(purchases_df), "buys")
    sorted_df = load_file.build_load_records(
        purchases_df, records.item_records(purchases_df, settings)
    )
    numbered_df = number_presorted_rows(sorted_df, spark_partition_id(), "record_no")
    return numbered_df.select("record_no", *records.FIELD_NAMES)


def load_file_export(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Write the load file, then read it back and return its records."""
    location = location or new_work_dir(spark, "load-file")
    purchases_df = buy_lines(
        InputFolder(spark, data_dir, settings.cells).plan_inputs(), settings
    )
    # Materialize first: sorting samples its input, which would otherwise run the last join twice.
    purchases_df = staged(records.select_export_columns(purchases_df), "buys")
    path = load_file.publish_load_file(purchases_df, location, settings)
    return load_file.read_load_file(spark, path)


def audit_preview(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return the audit rows without writing them to the audit table."""
    plan_df = validate(
        InputFolder(spark, data_dir, settings.cells).plan_inputs(), settings
    )
    return audit.audit_rows(plan_df, settings.run_date)


def audit_table_write(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Write the audit rows for the run date, then read them back and return them."""
    location = location or new_work_dir(spark, "audit")
    plan_df = validate(
        InputFolder(spark, data_dir, settings.cells).plan_inputs(), settings
    )
    audit.publish_audit(plan_df, location, settings.run_date)
    return audit.read_audit(spark, location).filter(
        col("run_date") == settings.run_date
    )


def validation_warnings(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Log and return how many items each pre-export rule corrected, removed or flagged."""
    location = location or new_work_dir(spark, "warnings")
    plan_df = enrich(InputFolder(spark, data_dir, settings.cells).plan_inputs())
    warnings_df = checkpoint(
        count_warnings(apply_validation_rules(plan_df, settings), settings)
    )
    with RunLog(spark, location, settings.run_date) as log:
        log.add_warnings(warnings_df)
    return warnings_df


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Log and return the row counts for each stage of a run."""
    location = location or new_work_dir(spark, "metrics")
    inputs = InputFolder(spark, data_dir, settings.cells).erp_inputs()
    metrics_df = checkpoint(stage_counts(inputs, consolidate(inputs)))
    with RunLog(spark, location, settings.run_date) as log:
        log.add_metrics(metrics_df)
    return metrics_df


def folder_purchase_runs(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Run the job on each ready site's input files and return the validated rows."""
    location = location or new_work_dir(spark, "sites")
    site_runs = run_sites(read_deliveries(spark, data_dir), location, settings)
    return site_runs.plan.select(
        "folder",
        col("row_seq").alias("row_no"),
        col("master_seq").alias("master_row_no"),
        "material",
        "available_coverage",
        "demand",
        "should_purchase",
        "purchase_suggestion",
        "converted_qty",
        "final_requirement_date",
        "vendor_number",
        "commodity_name",
        *FLAGS,
    ).drop("nonpositive_qty")


def site_columns_in_plan(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Run the job for every ready site and return each decision with its site-specific columns."""
    location = location or new_work_dir(spark, "sites")
    return run_sites(read_deliveries(spark, data_dir), location, settings).plan.select(
        "folder",
        col("row_seq").alias("row_no"),
        col("master_seq").alias("master_row_no"),
        inline_outer(OWN_COLUMNS),
        "material",
        "should_purchase",
        "purchase_suggestion",
        "final_requirement_date",
    )


def site_validation_warnings(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Run the job for every ready site and count affected items by site and validation rule."""
    location = location or new_work_dir(spark, "sites")
    deliveries_df = read_deliveries(spark, data_dir)
    return run_sites(deliveries_df, location, settings).warnings
