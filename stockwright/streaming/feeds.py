"""Read landed tables as streams and build jobs that write streams to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockwright.layouts import Extract
from stockwright.operators.normalize import normalize
from stockwright.settings import DEFAULT_CELL_RULES, CellRules
from stockwright.storage.files import is_file
from stockwright.storage.stored_table import StoredTable

MAX_BATCH_BYTES = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file at ``path`` as a stream.

    Micro-batch size is capped, so stopping while processing a backlog loses little progress.
    """
    file_limit = ("maxFilesPerTrigger", files_per_batch)
    byte_limit = ("maxBytesPerTrigger", MAX_BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(
        *file_limit if files_per_batch else byte_limit
    )
    # The file source requires a directory or a glob. Appending "{}" turns a file path into a glob.
    return reader.parquet(path + "{}" if is_file(spark, path) else path)


def read_extract_stream(
    spark: SparkSession,
    path: str,
    extract: Extract,
    rules: CellRules = DEFAULT_CELL_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landed ERP extract as a typed stream, dropping rows without a material."""
    columns_ddl = ", ".join(f"{name} string" for name in extract.names)
    schema = f"row_seq bigint, {columns_ddl}, loaded_at timestamp_ntz"
    raw = read_parquet_stream(spark, path, schema, files_per_batch)
    return normalize(raw, extract, rules, need_material=True)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job whose checkpoint and tables are stored under ``location``.

    To resume from the checkpoint, build the same job with the same location.
    """

    writer: DataStreamWriter
    location: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a Spark trigger, such as ``processingTime="5 minutes"``."""
        writer = self.writer.option("checkpointLocation", f"{self.location}/progress")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def build_append_job(df: DataFrame, location: str) -> StreamJob:
    """Build a job that appends to a Parquet table, whose commit log ensures exactly-once writes."""
    path = f"{location}/table"
    writer = df.writeStream.format("parquet").option("path", path)
    reader = df.sparkSession.read.schema(df.schema)
    return StreamJob(writer, location, lambda: reader.parquet(path))


def build_upsert_job(
    aggregates: DataFrame, keys: Sequence[str], location: str
) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregation into a table."""
    table = StoredTable(
        aggregates.sparkSession, f"{location}/table", aggregates.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.batches():
            # A replayed batch must still be evaluated, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()
        table.write(batch_df, str(batch_id))

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(writer, location, table.read)


def build_recompute_job(
    events: DataFrame,
    recompute: Callable[[DataFrame, StoredTable, StoredTable], DataFrame],
    schema: str,
    keys: Sequence[str],
    location: str,
    partition_events_by: Column | None = None,
) -> StreamJob:
    """Build a job that maintains a result that late events can change retroactively.

    Recomputing needs each key's event history, which for a hot key is too large for one entry in
    Spark's state store. Events are appended to a table instead. For each batch, ``recompute`` takes
    the new events, the full history table and the result table, and returns the rows to upsert.
    By default, events are partitioned by the result's ``keys``.
    """
    spark = events.sparkSession
    partition_by = keys if partition_events_by is None else partition_events_by
    history = StoredTable(
        spark, f"{location}/events", events.schema, partition_by=partition_by
    )
    table = StoredTable(spark, f"{location}/table", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = str(batch_id)
        history.write(batch_df, batch_key)
        if batch_key not in table.batches():
            table.write(
                recompute(history.read_batch(batch_key), history, table), batch_key
            )

    return StreamJob(
        events.writeStream.foreachBatch(process_batch), location, table.read
    )
