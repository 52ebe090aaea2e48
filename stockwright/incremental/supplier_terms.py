"""Track each supplier's terms per material as a Type 2 slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from stockwright.algorithms.lookups import first_rows
from stockwright.algorithms.ordering import GroupOrder
from stockwright.storage.stored_table import StoredTable, content_digest
from stockwright.storage.workspace import checkpoint

_PAIR_KEYS = ("material", "vendor_number")
_OBSERVATION_KEYS = (*_PAIR_KEYS, "valid_from")
_TERM_COLUMNS = ("contract_name", "catalog_item_number", "uom_target")
_SCHEMA = (
    "material string, vendor_number string, version_no int, contract_name string,"
    " catalog_item_number string, uom_target string,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, row_seq bigint"
)


def _with_versions(observations: DataFrame) -> DataFrame:
    """Assign ``version_no`` and ``valid_to`` to each observation that changes the terms."""
    order = GroupOrder(_PAIR_KEYS, ["valid_from"])
    terms = struct(*_TERM_COLUMNS)
    observation = struct("valid_from", terms.alias("terms"))
    flagged = order.max_before(order.sliced(observations), previous=observation)
    flagged = flagged.withColumn(
        "opens", ~terms.eqNullSafe(col("previous.terms"))
    ).drop("previous")
    is_change = col("opens")
    numbered = order.total_before(checkpoint(flagged), earlier=is_change.cast("int"))
    return order.min_after(
        numbered, next_opening=when(is_change, col("valid_from"))
    ).withColumns(
        {
            "version_no": when(is_change, col("earlier") + 1).cast("int"),
            "valid_to": when(is_change, col("next_opening")),
        }
    )


class SupplierTermsHistory:
    """Stored version history of the contract, catalog item and unit per material/supplier pair.

    Observations with unchanged terms are also retained, because a late-arriving row can turn one of
    them into a new version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, path, _SCHEMA, _OBSERVATION_KEYS, partition_by=_PAIR_KEYS
        )

    def merge(self, supplier_items: DataFrame, batch_label: str) -> None:
        """Merge supplier items idempotently, in any order.

        History is rebuilt for the pairs in the input, and only changed rows are written. Pairs
        missing from the input are not expired. The merge is skipped if the input matches that of
        the latest merge with this ``batch_label``.
        """
        df = supplier_items.dropna(subset=_PAIR_KEYS).withColumnRenamed(
            "loaded_at", "valid_from"
        )
        df = df.select(*_OBSERVATION_KEYS, *_TERM_COLUMNS, "row_seq")
        batch_id = self._table.batch_for(
            batch_label, df.agg(content_digest(*df.columns)).first()[0]
        )
        if batch_id in self._table.batches():
            return
        columns = self._table.schema.names
        stored = self._table.read(matching=df.select(*_PAIR_KEYS))
        combined = df.withColumn("is_stored", lit(False)).union(
            stored.select(*df.columns, lit(True))
        )
        observations = first_rows(
            combined, _OBSERVATION_KEYS, struct("row_seq", "is_stored")
        )
        self._table.write(
            _with_versions(observations).select(columns).subtract(stored), batch_id
        )

    def versions(self) -> DataFrame:
        """Return all versions. Each pair's validity intervals are contiguous and do not overlap."""
        return self._table.read().filter(col("version_no").isNotNull()).drop("row_seq")
