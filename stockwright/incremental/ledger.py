"""Export each requisition item to purchasing exactly once, even if several runs recommend it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, struct

from stockwright.algorithms.lookups import last_rows, shuffle_lookup_join
from stockwright.algorithms.prefilter import build_membership_filter
from stockwright.errors import MissingColumnsError
from stockwright.operators.records import select_export_columns
from stockwright.settings import RunSettings
from stockwright.sinks.load_file import load_file_path, write_load_file
from stockwright.storage.stored_table import StoredTable
from stockwright.storage.versions import DatedOutputs
from stockwright.storage.workspace import staged

_ITEM_KEYS = ("req_number", "req_item")
_SCHEMA = (
    "req_number string, req_item string, sent_on date, row_seq bigint, master_seq bigint,"
    " material string, quantity double, need_by_date date"
)


def _latest_exports(df: DataFrame) -> DataFrame:
    """Deduplicate a staged table, keeping the latest row per item.

    Most items have a single row, which bypasses the shuffle.
    """
    is_duplicate = build_membership_filter(
        df.groupBy(*_ITEM_KEYS).count().filter("count > 1").select(*_ITEM_KEYS)
    )
    sort_key = struct("row_seq", bitwise_not("master_seq"))
    latest = staged(
        last_rows(df.filter(is_duplicate), _ITEM_KEYS, sort_key), "latest-exports"
    )
    return df.filter(~is_duplicate).unionByName(latest)


class ExportLedger:
    """Manage the load files of successive runs and a stored table of all exported items.

    A run publishes its load file with a manifest of its items, then updates the ledger from that
    manifest. If it fails between these steps, the next call records the published manifest before
    selecting new items, so no item is lost or sent twice.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._runs = DatedOutputs(spark, f"{output_dir}/runs")
        self._table = StoredTable(spark, f"{output_dir}/ledger", _SCHEMA)

    def send(self, buy_lines: DataFrame, settings: RunSettings) -> str:
        """Write unsent items to a load file, record them in the ledger and return the file path.

        A file already published for the run date is left unchanged. Items without a requisition or
        item number cannot be tracked, so they are written to ``without_key`` next to the file
        instead of being sent.

        Raises:
            MissingColumnsError: The requisition number or item number column is missing.
        """
        if missing := [name for name in _ITEM_KEYS if name not in buy_lines.columns]:
            raise MissingColumnsError("requisitions", missing)
        self._enter_published_runs()
        if settings.run_date not in self._runs.current():
            self._publish(buy_lines, settings)
            self._enter_published_runs()
        return load_file_path(
            self._runs.current()[settings.run_date], settings.run_date
        )

    def last_run(self) -> date:
        """Return the latest published run date, or ``date.min`` if there is none."""
        return max(self._runs.current(), default=date.min)

    def entries(self) -> DataFrame:
        """Return one row per exported item, with its values at export time."""
        return self._table.read()

    def _unsent(self, buy_lines: DataFrame) -> DataFrame:
        """Return the rows whose items are not in the ledger.

        Most items were sent by earlier runs. Prefiltering on the keys keeps their text columns out
        of every shuffle, including those of the purchase plan.
        """
        if not self._table.batches():
            return buy_lines
        sent_keys = self.entries().select(*_ITEM_KEYS)
        is_new = build_membership_filter(
            shuffle_lookup_join(
                buy_lines.select(*_ITEM_KEYS), sent_keys, _ITEM_KEYS, "anti"
            )
        )
        return shuffle_lookup_join(
            buy_lines.filter(is_new), sent_keys.filter(is_new), _ITEM_KEYS, "anti"
        )

    def _publish(self, buy_lines: DataFrame, settings: RunSettings) -> None:
        columns = self._table.schema.names
        candidates = select_export_columns(
            buy_lines.withColumn("sent_on", lit(settings.run_date)), *columns
        )
        unsent = staged(self._unsent(candidates), "unsent")
        has_key = col("req_number").isNotNull() & col("req_item").isNotNull()
        deduplicated = _latest_exports(unsent.filter(has_key))
        with self._runs.replace(settings.run_date) as run:
            deduplicated.select(columns).write.parquet(f"{run.path}/sent")
            write_load_file(deduplicated, run.path, settings)
            unsent.filter(~has_key).write.parquet(f"{run.path}/without_key")

    def _enter_published_runs(self) -> None:
        committed = set(self._table.batches())
        for run_date, folder in self._runs.current().items():
            if str(run_date) not in committed:
                sent = self._spark.read.schema(self._table.schema).parquet(
                    f"{folder}/sent"
                )
                self._table.write(sent, str(run_date))
