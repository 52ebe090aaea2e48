"""Reshard a table of Parquet files to new capacities, rewriting only the files that must change.

A single scan computes the size of each block of rows in each file. A minimum-cost flow determines
how many bytes move from each old shard to each new one, and blocks are assigned to meet those
quotas. Files with reassigned blocks are split into new files without shuffling their rows. A
manifest of each shard's files, both existing and new, is written last. Existing files are never
modified or deleted.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from stockwright.llm.frames import settled, unused_column_name, text_or_empty
from stockwright.llm.transfers import Transfer, plan_transfers, allocate_in_order
from stockwright.storage.files import literal_path

# Identical texts in a file hash to the same block. A block that fits no shard is split by id hash.
_BLOCKS, _PARTS = 256, 16
# Each file's routing table takes 16 KB, so this caps a broadcast at 32 MB.
_FILES_PER_JOB = 2048

Quotas = dict[str, dict[int, int]]


def row_size() -> Column:
    """Return a row's size: the UTF-8 byte length of its text, plus one for the row itself."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def _part() -> Column:
    block = pmod(xxhash64(text_or_empty()), lit(_BLOCKS))
    return (block * _PARTS + pmod(xxhash64("doc_id"), lit(_PARTS))).cast("int")


def _file_metadata(df: DataFrame, field_name: str = "file_path") -> Column:
    return df.metadataColumn("_metadata")[field_name]


def _file_quotas(
    files_by_shard: Mapping[int, Mapping[str, int]], transfers: Sequence[Transfer]
) -> Quotas:
    """Return each affected file's byte quota per target shard. Retained bytes fill whole files first."""
    targets: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for source, target, size in sorted(
        transfers, key=lambda transfer: transfer.old != transfer.new
    ):
        targets[source].append((target, size))
    quotas: Quotas = defaultdict(dict)
    for source, file_sizes in files_by_shard.items():
        for file, target, size in allocate_in_order(
            file_sizes.items(), targets[source]
        ):
            if (target, size) != (source, file_sizes[file]):
                quotas[file][target] = size
    return dict(quotas)


def _route_blocks(quotas: Quotas, parts: pa.Table) -> pa.Table:
    """Route one file's parts, largest block first, to the shard with the most remaining quota."""
    file = parts["file"][0].as_py()
    remaining_quota = dict(quotas[file])
    sizes, routes = np.zeros((2, _BLOCKS, _PARTS), np.int64)
    sizes.flat[parts["part"].to_numpy()] = parts["size"].to_numpy()
    for block in np.argsort(-sizes.sum(axis=1), kind="stable"):
        block_fits = sizes[block].sum() <= max(remaining_quota.values())
        for part_idx in (
            [slice(None)] if block_fits else np.argsort(-sizes[block], kind="stable")
        ):
            shard = max(remaining_quota, key=remaining_quota.get)
            routes[block, part_idx] = shard
            remaining_quota[shard] -= sizes[block, part_idx].sum()
    return pa.table({"file": [file], "routes": [routes.ravel().astype(np.int32)]})


def _rewrite_files(
    df: DataFrame, parts: DataFrame, quotas: Quotas, output_dir: str
) -> DataFrame:
    """Split the files in ``quotas`` by shard into ``output_dir`` and return the new manifest rows."""

    def route_file(file_parts: pa.Table) -> pa.Table:
        return _route_blocks(quotas, file_parts)

    routes = parts.filter(col("file").isin(*quotas)).groupBy("file")
    routes = routes.applyInArrow(route_file, "file string, routes array<int>")
    file_col = unused_column_name(df, "file")
    routes_col = unused_column_name(df, "routes")
    affected_df = df.filter(_file_metadata(df).isin(*quotas)).withColumn(
        file_col, _file_metadata(df)
    )
    affected_df = affected_df.join(
        broadcast(routes.toDF(file_col, routes_col)), file_col
    )
    affected_df = affected_df.withColumn("shard", col(routes_col)[_part()]).drop(
        file_col, routes_col
    )
    affected_df.write.partitionBy("shard").parquet(output_dir)
    written_df = df.sparkSession.read.parquet(output_dir)
    by_file = written_df.groupBy("shard", _file_metadata(written_df).alias("file"))
    return by_file.agg(count("*").alias("rows"), lit(True).alias("rewritten"))


def reshard(
    df: DataFrame,
    capacities: Sequence[float],
    location: str,
    file_to_shard: Callable[[str], int] | None = None,
    zones: Mapping[int, str] | None = None,
    headroom: float = 0.0,
) -> list[Transfer]:
    """Redistribute ``df``, as read from Parquet, over shards 0, 1, ... and return the transfer plan.

    ``capacities`` are the relative shard sizes, and ``headroom`` is the fraction by which a shard
    may exceed its target to reduce data movement. ``file_to_shard`` maps a file URI to its current
    shard; by default each file is its own shard, numbered in name order. New files and the manifest
    are written to the new directory ``location``, which can be read with ``read_shards``.

    All columns must be stored in the files; directory partition columns are not supported.

    Every row is assigned to exactly one shard, and shard sizes match their targets up to the
    granularity of the smallest blocks. A null text counts as empty. Rows are never split, and rows
    in a file with the same id and text stay together. An empty table produces empty shards.
    """
    if min(capacities, default=0) < 0 or not sum(capacities):
        raise ValueError(
            "capacities must not be negative, and one at least must be positive"
        )
    parts = df.groupBy(_file_metadata(df).alias("file"), _part().alias("part"))
    parts = settled(
        parts.agg(F.sum(row_size()).alias("size"), count("*").alias("rows")), "parts"
    )
    # Safe to collect: one row per file, which Spark already keeps to plan the scan.
    file_stats = sorted(
        parts.groupBy("file").agg(F.sum("size"), F.sum("rows")).collect()
    )
    source_shards = [
        file_to_shard(file) if file_to_shard else i
        for i, (file, *_) in enumerate(file_stats)
    ]
    files_by_shard: dict[int, Counter[str]] = defaultdict(Counter)
    for shard, (file, size, _) in zip(source_shards, file_stats):
        files_by_shard[shard][file] = size

    shard_sizes = {
        shard: file_sizes.total() for shard, file_sizes in files_by_shard.items()
    }
    weights = [Fraction(capacity) for capacity in capacities]
    scale = sum(shard_sizes.values()) * (1 + Fraction(headroom)) / sum(weights)
    transfers = plan_transfers(
        shard_sizes, [math.ceil(scale * weight) for weight in weights], zones
    )
    quotas = _file_quotas(files_by_shard, transfers)

    unchanged_files = [
        (shard, file, row_count, False)
        for shard, (file, _, row_count) in zip(source_shards, file_stats)
        if file not in quotas
    ]
    manifest = df.sparkSession.createDataFrame(
        unchanged_files, "shard int, file string, rows bigint, rewritten boolean"
    )
    affected_files = list(quotas.items())
    for start in range(0, len(affected_files), _FILES_PER_JOB):
        batch_quotas = dict(affected_files[start : start + _FILES_PER_JOB])
        manifest = manifest.union(
            _rewrite_files(df, parts, batch_quotas, f"{location}/files-{start}")
        )
    shard_window = Window.partitionBy("shard").orderBy("rewritten", "file")
    manifest = manifest.withColumn(
        "first_slot", F.sum("rows").over(shard_window) - col("rows")
    )
    df.drop("shard", "slot").limit(0).write.parquet(f"{location}/columns")
    manifest.write.parquet(f"{location}/manifest")
    return transfers


def read_shards(spark: SparkSession, location: str) -> DataFrame:
    """Read the output of ``reshard``, adding each row's ``shard`` and zero-based ``slot`` within it."""
    schema_df = spark.read.parquet(f"{location}/columns")
    manifest = spark.read.parquet(f"{location}/manifest")
    paths = [literal_path(row.file) for row in manifest.select("file").collect()]
    df = spark.read.schema(schema_df.schema).parquet(*paths) if paths else schema_df
    file_col = unused_column_name(df, "file")
    first_slot_col = unused_column_name(df, "first")
    df = df.withColumns(
        {file_col: _file_metadata(df), "slot": _file_metadata(df, "row_index")}
    )
    # Safe to broadcast: the manifest is no larger than the file listing used to plan the scan.
    file_offsets = broadcast(
        manifest.select("file", "shard", "first_slot").toDF(
            file_col, "shard", first_slot_col
        )
    )
    sharded_df = df.join(file_offsets, file_col).withColumn(
        "slot", col(first_slot_col) + col("slot")
    )
    return sharded_df.drop(file_col, first_slot_col)
