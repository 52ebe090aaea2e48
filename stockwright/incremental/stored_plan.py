"""Update a consolidated plan incrementally by replanning only materials with new input rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from stockwright.algorithms.lookups import lookup_join
from stockwright.operators.records import ITEM_KEY
from stockwright.plans.purchase_plan import DECISION_COLUMNS, consolidate
from stockwright.sources.inputs import PlanInputs, landed_before
from stockwright.storage.stored_table import StoredTable
from stockwright.storage.workspace import staged

# Changes to these columns must be reported to the buyer.
_TRACKED_COLUMNS = ("should_purchase", "purchase_suggestion", "final_requirement_date")

_SCHEMA = (
    "row_seq bigint, master_seq bigint, material string, requested_qty double, stock_qty double,"
    " reserved_qty double, open_qty double, reservation_number string, cost_center string,"
    " requirement_date date, po_delivery_date date, final_requirement_date date,"
    " available_coverage double, demand double, should_purchase string,"
    " theoretical_suggestion double, purchase_suggestion double,"
    " before struct<should_purchase string, purchase_suggestion double,"
    " final_requirement_date date>"
)


class StoredPlan:
    """The consolidated plan as a stored table. Each row includes its previous tracked values."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, path, _SCHEMA, ITEM_KEY, partition_by=["material"]
        )

    def create(self, inputs: PlanInputs, run_date: date) -> None:
        """Store the plan as of the start of ``run_date``, unless a plan already exists."""
        if not self._table.batches():
            self._table.write(consolidate(inputs.as_of(run_date)), str(run_date))

    def replan(self, inputs: PlanInputs, run_date: date) -> DataFrame:
        """Process rows loaded since the last stored run date and return the changed decisions.

        Only the affected materials are replanned, and only rows that differ from the stored ones
        are written. Rerunning a date writes nothing and returns the same report.
        """
        batch_id = str(run_date)
        committed = self._table.batches()
        if batch_id not in committed:
            demand = inputs.requisitions.unionByName(
                inputs.reservations, allowMissingColumns=True
            )
            incoming = demand.filter(~landed_before(date.fromisoformat(committed[-1])))
            materials = staged(
                incoming.select("material").dropna().distinct(), "materials"
            )
            decision = struct(*DECISION_COLUMNS)
            stored = self._table.read(matching=materials).select(
                *ITEM_KEY,
                decision.alias("stored"),
                struct(*_TRACKED_COLUMNS).alias("before"),
            )
            joined = lookup_join(
                consolidate(inputs.for_materials(materials)), stored, ITEM_KEY
            )
            self._table.write(
                joined.filter(~decision.eqNullSafe(col("stored"))), batch_id
            )
        written = self._table.read_batch(batch_id)
        changed = written.filter(~struct(*_TRACKED_COLUMNS).eqNullSafe(col("before")))
        change_type = when(col("before").isNull(), "new").otherwise("changed")
        diff_columns = [
            c
            for n in _TRACKED_COLUMNS
            for c in (col(f"before.{n}").alias(f"old_{n}"), n)
        ]
        return changed.select(
            *ITEM_KEY, "material", change_type.alias("change_type"), *diff_columns
        )

    def rows(self) -> DataFrame:
        """Return the current plan."""
        return self._table.read().drop("before")
