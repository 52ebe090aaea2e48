"""The run log: an append-only table of each run's metrics, warnings and outputs."""

from __future__ import annotations

import logging
import uuid
from datetime import date
from functools import reduce
from types import TracebackType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, explode, lit, struct

INFO = "INFO"
WARNING = "WARNING"
ERROR = "ERROR"

_FOLDER = "run_log"
_SCHEMA = (
    "logged_at timestamp, run_id string, run_date date,"
    " level string, event string, subject string, n_rows bigint, message string"
)

_logger = logging.getLogger(__name__)


def _log_entry(
    level: str,
    event: str,
    subject: Column | str | None,
    message: Column | str | None,
    n_rows: Column | None = None,
) -> Column:
    return struct(
        lit(level).alias("level"),
        lit(event).alias("event"),
        lit(subject).cast("string").alias("subject"),
        lit(n_rows).cast("bigint").alias("n_rows"),
        lit(message).cast("string").alias("message"),
    )


class RunLog:
    """Context manager that buffers the log entries of one run and appends them on exit.

    If the block raises, the buffered messages are appended together with the error.
    """

    def __init__(self, spark: SparkSession, output_dir: str, run_date: date) -> None:
        self._spark = spark
        self._path = f"{output_dir}/{_FOLDER}"
        self._run_date = run_date
        self._messages: list[Column] = []
        self._frames: list[DataFrame] = []

    def add(self, level: str, event: str, subject: str | None, message: str) -> None:
        """Buffer one message, and emit it immediately through Python's ``logging``."""
        _logger.log(logging.getLevelName(level), "%s: %s", event, message)
        self._messages.append(_log_entry(level, event, subject, message))

    def add_rows(
        self,
        df: DataFrame,
        level: str,
        event: str,
        subject: Column,
        message: Column | None = None,
        n_rows: Column | None = None,
    ) -> None:
        """Add one entry per row of ``df``, without collecting the rows to the driver."""
        entry = _log_entry(level, event, subject, message, n_rows)
        self._frames.append(df.select(entry.alias("entry")))

    def add_metrics(self, metrics: DataFrame) -> None:
        """Add the row count of each pipeline stage."""
        self.add_rows(metrics, INFO, "metric", col("metric"), n_rows=col("n_rows"))

    def add_warnings(self, warnings: DataFrame) -> None:
        """Add the violation count of each validation rule."""
        rule = col("rule")
        message = col("message")
        n_rows = col("n_rows")
        self.add_rows(warnings, WARNING, "validation", rule, message, n_rows)

    def __enter__(self) -> RunLog:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            self.add(
                INFO, "completed", None, f"The run for {self._run_date} is complete."
            )
            self._append(self._frames)
            return
        try:
            self.add(ERROR, "failed", kind.__name__, str(error))
            self._append([])
        except Exception:
            _logger.exception("The failure could not be added to the run log.")

    def _append(self, frames: list[DataFrame]) -> None:
        single_row = self._spark.range(1, numPartitions=1)
        messages = single_row.select(explode(array(*self._messages)).alias("entry"))
        entries = reduce(DataFrame.union, [*frames, messages]).select(
            current_timestamp().alias("logged_at"),
            lit(uuid.uuid4().hex).alias("run_id"),
            lit(self._run_date).alias("run_date"),
            "entry.*",
        )
        entries.hint("rebalance").write.mode("append").json(self._path)


def read_run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all run log entries under ``output_dir``."""
    return spark.read.schema(_SCHEMA).json(f"{output_dir}/{_FOLDER}")
