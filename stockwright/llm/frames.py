"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.storage.workspace import staged, stage_and_clean_up

KEY_FIELD = "key struct<doc_id: bigint, text_hash: bigint>"

_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process small slices, and both the JVM and Python retain memory from large batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a composite key that identifies documents even when ids are null or duplicated.

    Rows with the same id and text have the same key.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document ``key`` and ``text``, replacing null text with an empty string."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``rows``."""
    while any(name in existing.lower() for existing in rows.columns):
        name = f"{name}_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column.

    The struct is passed through ``explode`` so that it is evaluated once per row. The optimizer
    would inline a plain projection into every downstream filter.
    """
    temp_col = unused_column_name(rows, "record")
    rows = rows.withColumn(temp_col, explode(array(struct_col)))
    fields = rows.schema[temp_col].dataType.names
    return (
        rows.drop(*fields)
        .withColumns({f: col(temp_col)[f] for f in fields})
        .drop(temp_col)
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Join ``docs`` with ``findings``, which must have at most one row per document ``key``."""
    key_col = unused_column_name(docs, "key")
    findings = findings.withColumnRenamed("key", key_col)
    keyed_docs = docs.drop(*findings.columns).withColumn(key_col, document_key())
    return lookup_join(keyed_docs, findings, key_col).drop(key_col)


def broadcast_if_small(keys: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint to a staged table of fixed-width ``keys`` with up to ``max_rows`` rows.

    Broadcasting avoids shuffling the texts. Larger tables fall back to a regular join.
    """
    return broadcast(keys) if keys.count() <= max_rows else keys


def bounded_sample(
    rows: DataFrame, max_rows: int, hash_cols: Sequence[str]
) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``hash_cols``, independent of partitioning."""
    sample_key = pmod(xxhash64(*hash_cols), lit(1 << 52)) / (1 << 52)
    # Pre-filter to bound the rows sent to the final task, regardless of the number of input tasks.
    fraction = 2 * max_rows / max(rows.count(), 1)
    return rows.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the Spark session and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def settled(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared staging directory and clean up upstream shuffle files.

    Peak local disk usage for a multi-phase job is then that of its largest phase, not their sum.
    """
    with session_settings(rows.sparkSession, _PHASE_SETTINGS):
        return staged(rows, purpose)


def run_phase(
    purpose: str, phase_fn: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Run ``phase_fn``, stage its result with ``settled`` and delete its intermediate tables."""
    return stage_and_clean_up(lambda: phase_fn(*args), purpose, settled)
