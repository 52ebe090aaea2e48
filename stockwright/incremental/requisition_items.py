"""Maintain the current state of each requisition item by upserting incoming exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, struct, when, year

from stockwright.operators.validation import is_nonpositive
from stockwright.storage.stored_table import StoredTable, content_digest
from stockwright.storage.workspace import staged

_KEY_COLUMNS = ("req_number", "req_item", "unkeyed_seq")
_VALUE_COLUMNS = (
    "row_seq",
    "material",
    "requested_qty",
    "delivery_date",
    "plant",
    "loaded_at",
)
_SCHEMA = (
    "req_number string, req_item string, unkeyed_seq bigint, row_seq bigint, material string,"
    " requested_qty double, delivery_date date, plant string, loaded_at timestamp_ntz,"
    " first_loaded_at timestamp_ntz"
)


class RequisitionItems:
    """A stored table in which the latest export of an item overwrites all its value columns.

    Cancelled items are soft-deleted, so a late-arriving older export cannot restore them. A row
    with an incomplete key is stored under its own ``row_seq`` and is never merged with another.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, _SCHEMA, _KEY_COLUMNS)

    def merge(self, requisitions: DataFrame, batch_id: str) -> None:
        """Upsert and cancel items. Batches are idempotent and may arrive out of order.

        A row with the same ``loaded_at`` and ``row_seq`` as the stored row is treated as a
        correction and replaces it.
        """
        if batch_id in self._table.batches():
            return
        has_null_key = col("req_number").isNull() | col("req_item").isNull()
        incoming = (
            requisitions.withColumn("unkeyed_seq", when(has_null_key, col("row_seq")))
            .withColumn("first_loaded_at", col("loaded_at"))
            .select(self._table.schema.names)
        )
        stored = self._table.read(matching=incoming.select(*_KEY_COLUMNS))
        latest = max_by(
            struct(*_VALUE_COLUMNS), struct("loaded_at", "row_seq", "is_new")
        )
        merged = (
            incoming.withColumn("is_new", lit(True))
            .union(stored.withColumn("is_new", lit(False)))
            .groupBy(*_KEY_COLUMNS)
            .agg(
                latest.alias("winner"),
                F.min("first_loaded_at").alias("first_loaded_at"),
            )
        )
        self._table.write(
            merged.select(*_KEY_COLUMNS, "winner.*", "first_loaded_at"), batch_id
        )

    def backfill(self, requisitions: DataFrame) -> None:
        """Load historical data in one batch per calendar quarter.

        Rerun to resume after an interruption. A quarter is skipped only if its rows are unchanged.
        """
        quarter = concat_ws("-Q", year("loaded_at"), F.quarter("loaded_at"))
        df = requisitions.select(
            "req_number", "req_item", *_VALUE_COLUMNS, quarter.alias("quarter")
        )
        df = staged(df, "quarters", "quarter")
        digests = df.groupBy("quarter").agg(content_digest(*df.columns))
        for name, digest in sorted(digests.collect()):
            self.merge(
                df.filter(col("quarter") == name), self._table.batch_for(name, digest)
            )

    def current(self) -> DataFrame:
        """Return one row per active item. A quantity of 0 or less marks an item as cancelled."""
        keyed_items = self._table.read().filter(col("unkeyed_seq").isNull())
        return keyed_items.filter(~is_nonpositive("requested_qty")).drop("unkeyed_seq")

    def set_aside(self) -> DataFrame:
        """Return the rows with a missing requisition number or item number."""
        return (
            self._table.read()
            .filter(col("unkeyed_seq").isNotNull())
            .drop("unkeyed_seq")
        )
