"""Run each incremental job over the history in an input directory and return its stored output.

Pass the ``location`` of an earlier call to resume from its stored state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockwright.incremental.ledger import ExportLedger
from stockwright.incremental.requisition_items import RequisitionItems
from stockwright.incremental.stored_plan import StoredPlan
from stockwright.incremental.supplier_terms import SupplierTermsHistory
from stockwright.plans.purchase_plan import buy_lines
from stockwright.settings import REPORT_SETTINGS, RunSettings
from stockwright.sources.inputs import InputFolder
from stockwright.storage.workspace import new_work_dir


def requisition_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert all exports in quarterly batches and return the current requisition items."""
    location = location or new_work_dir(spark, "requisition-items")
    items = RequisitionItems(spark, location)
    items.backfill(InputFolder(spark, data_dir).requisitions)
    return items.current()


def supplier_item_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the latest update into the supplier terms history and return all versions."""
    location = location or new_work_dir(spark, "supplier-terms")
    supplier_items = InputFolder(spark, data_dir).supplier_items
    (max_loaded_at,) = supplier_items.agg(F.max("loaded_at").cast("string")).first()
    is_latest = col("loaded_at") == lit(max_loaded_at).cast("timestamp_ntz")
    history = SupplierTermsHistory(spark, location)
    history.merge(supplier_items.filter(~is_latest), "history")
    history.merge(supplier_items.filter(is_latest), "update")
    return history.versions()


def incremental_replan(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Return the decisions added or changed by the past week's requisitions and reservations."""
    location = location or new_work_dir(spark, "stored-plan")
    inputs = InputFolder(spark, data_dir, settings.cells).erp_inputs()
    plan = StoredPlan(spark, location)
    plan.create(inputs, settings.run_date - timedelta(weeks=1))
    return plan.replan(inputs, settings.run_date)


def export_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Return the ledger after three weekly runs, each exporting only previously unsent items."""
    location = location or new_work_dir(spark, "ledger")
    inputs = InputFolder(spark, data_dir, settings.cells).plan_inputs()
    ledger = ExportLedger(spark, location)
    for weeks_ago in (2, 1, 0):
        run_settings = settings.on(settings.run_date - timedelta(weeks=weeks_ago))
        if run_settings.run_date >= ledger.last_run():
            ledger.send(
                buy_lines(inputs.as_of(run_settings.run_date), run_settings),
                run_settings,
            )
    return ledger.entries()
