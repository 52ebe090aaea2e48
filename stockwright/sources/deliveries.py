"""Select the files to process from the sites' deliveries, and resolve their headers.

A delivery is a row of ``file_id``, ``folder`` (the site), ``file_name``, ``received_at`` and
``file_bytes``. Layouts vary by site, so headers are resolved per file with column expressions.
"""

from __future__ import annotations

import operator
import posixpath
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)

from stockwright.layouts import FILE_KINDS, LIST_ROLES
from stockwright.session import shuffle_partitions
from stockwright.storage.files import resolve_hadoop_path, plain_path

DELIVERY_SCHEMA = "file_id bigint, folder string, file_name string, received_at timestamp_ntz, file_bytes binary"


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed deliveries table, ``export_files``."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        f"{data_dir}/export_files.parquet"
    )


def scan_deliveries(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read the files under ``path`` as deliveries.

    The site is the file's directory relative to ``path``. ``file_id`` is assigned in path order.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": pattern}
    files = spark.read.format("binaryFile").options(**options).load(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    root = file_system.makeQualified(hadoop_path).toUri().getPath()
    # Spark already has this listing. Broadcasting it in the join avoids shuffling file content.
    paths = sorted(map(plain_path, files.inputFiles()))
    folders = [posixpath.relpath(posixpath.dirname(file), root) for file in paths]
    listing = pa.table({"file_id": range(len(paths)), "path": paths, "folder": folders})
    listing = spark.createDataFrame(
        listing, "file_id bigint, path string, folder string"
    )
    files = files.withColumn("path", regexp_replace("path", r"\A[^/]*:(//[^/]*)?", ""))
    # The scan skips zero-byte files, but they must be reported as corrupt deliveries.
    empty_files = listing.join(files, "path", "anti")
    return (
        files.join(broadcast(listing), "path")
        .unionByName(empty_files, allowMissingColumns=True)
        .select(
            "file_id",
            "folder",
            substring_index("path", "/", -1).alias("file_name"),
            col("modificationTime").cast("timestamp_ntz").alias("received_at"),
            coalesce("content", lit(b"")).alias("file_bytes"),
        )
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files by ``file_id``. Spark skips the shuffle if the partitioning already matches.

    Compressed files are small but expensive to decode, so size must not determine the task count.
    """
    return files.repartition(shuffle_partitions(files), "file_id")


def with_kind(deliveries: DataFrame) -> DataFrame:
    """Add ``kind``, the report type parsed from the file name, or null if it is not recognized."""
    pattern = rf"\A({'|'.join(FILE_KINDS)})\.(?:xlsx|csv)\z"
    kind = nullif(regexp_extract("file_name", pattern, 1), lit(""))
    return deliveries.withColumn("kind", kind)


def select_latest_files(
    deliveries: DataFrame, kinds: Sequence[str] = FILE_KINDS
) -> DataFrame:
    """Return the latest delivery per site for each of ``kinds``, deduplicated by ``file_id``.

    Files are selected by their metadata, so their content is shuffled only once, for decoding.
    """
    candidates = with_kind(deliveries).filter(col("kind").isin(*kinds))
    latest_file_id = F.max(struct("received_at", "file_id"))["file_id"].alias("file_id")
    latest_ids = candidates.groupBy("folder", "kind").agg(latest_file_id)
    latest_files = repartition_files(candidates).join(latest_ids, "file_id", "semi")
    row_number = F.row_number().over(
        Window.partitionBy("file_id").orderBy("received_at")
    )
    return (
        latest_files.withColumn("_copy", row_number)
        .filter(col("_copy") == 1)
        .drop("_copy")
    )


def header_positions(expected_headers: Sequence[str]) -> Column:
    """Return an array of each expected header's first position in ``headers``, null if missing."""

    def find_position(header: Column) -> Column:
        return when(
            array_contains("headers", header), array_position("headers", header)
        )

    return transform(lit(list(expected_headers)), find_position).cast("array<int>")


def unmatched_names(names: list[str], positions: Column) -> Column:
    """Return the ``names`` whose entry in ``positions`` is null."""
    return F.filter(lit(names), lambda _, index: get(positions, index).isNull())


def keyword_position(keywords: Sequence[str]) -> Column:
    """Return the position of the first header containing all ``keywords``, ignoring case, or 0."""

    def contains_keywords(header: Column) -> Column:
        return reduce(
            operator.and_, [lower(header).contains(keyword) for keyword in keywords]
        )

    return array_position(transform("headers", contains_keywords), True)


def role_positions(kind: str) -> dict[str, Column]:
    """Map each role of a purchasing list to the position of its header, or null.

    If several roles match the same header, the last role takes precedence. The others get null and
    do not fall back to another header.
    """
    matches = [
        (role, keyword_position(keywords))
        for role, keywords in LIST_ROLES[kind].items()
    ]
    return {
        role: when(
            ~position.isin(0, *[later for _, later in matches[index + 1 :]]), position
        )
        for index, (role, position) in enumerate(matches)
    }
