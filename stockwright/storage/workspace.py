"""Checkpoint and staging storage that survives executor failures.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stockwright.storage.files import resolve_hadoop_path

_logger = logging.getLogger(__name__)
_staging_dirs: ContextVar[list[str]] = ContextVar("interim_folders")


@cache
def _warn_if_local_path(folder: str) -> None:
    _logger.warning("%s must be one network folder that every executor mounts.", folder)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    on_cluster = sc.master.partition("[")[0] != "local"
    if not checkpoint_dir:
        if on_cluster:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stockwright-")
    elif on_cluster and checkpoint_dir.startswith("file:"):
        _warn_if_local_path(checkpoint_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    temp_dir = new_work_dir(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _staging_dirs.get([]).append(temp_dir)
    return temp_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a staging table, so each reader can scan only the data it needs.

    Iterative algorithms should also use this instead of ``checkpoint``. A checkpoint retains the
    size estimate of its joins, which each iteration squares until query planning takes longer than
    execution.

    The table is written to its own temporary directory, deleted when the application exits.
    """
    return write_table(
        rows, f"{create_temp_dir(rows.sparkSession, purpose)}/rows", *partition_by
    )


def stage_and_clean_up(
    build: Callable[[], DataFrame],
    purpose: str,
    stage: Callable[[DataFrame, str], DataFrame] = staged,
) -> DataFrame:
    """Materialize the result of ``build`` with ``stage``, then delete its intermediate tables."""
    temp_dirs: list[str] = []
    token = _staging_dirs.set(temp_dirs)
    try:
        rows = build()
    finally:
        _staging_dirs.reset(token)
    table = stage(rows, purpose)
    for temp_dir in temp_dirs:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, temp_dir)
        file_system.delete(hadoop_path, True)
    return table
