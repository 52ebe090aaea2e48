"""A partitioned Parquet table with exactly-once writes for named batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from stockwright.algorithms.lookups import last_rows, lookup_join
from stockwright.storage.files import create_marker, list_directory
from stockwright.storage.versions import Version, VersionStore

_VERSION = "_version"
_PART = "part"
_BUCKETS_PREFIX = "buckets="
_COMPACTED_PREFIX = "compacted-"
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def content_digest(*columns: str) -> Column:
    """Return an aggregate checksum of the values in ``columns``, independent of row order."""
    hashes = xxhash64(
        to_json(struct(*columns), {"timestampNTZFormat": _TIMESTAMP_FORMAT})
    )
    return concat_ws("_", count("*"), F.sum(hashes.cast("decimal(20,0)")))


def _compaction_level(version: Version) -> int:
    """Return the number of times a version's rows have been compacted."""
    is_compacted = version.label.startswith(_COMPACTED_PREFIX)
    return int(version.label.removeprefix(_COMPACTED_PREFIX)) if is_compacted else 0


class StoredTable:
    """A table that persists between runs of an incremental job.

    Each batch is published as a new version containing only its own rows, and reads prune to the
    requested partitions. With ``keys``, writes are upserts; otherwise the table is append-only.
    When a partition has more than ``compact_after`` versions at one compaction level, only those
    versions are merged, so each row is rewritten only a logarithmic number of times.

    Args:
        partition_by: An integer expression, or columns to hash into buckets. Defaults to the keys.
            Its value must never change for a given key. The bucket count is fixed at the default
            parallelism of the table's first session.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition_by: Column | Sequence[str] | None = None,
        compact_after: int = 32,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._partition_by = self.keys if partition_by is None else partition_by
        self._compact_after = compact_after
        self._versions = VersionStore(spark, path)
        # Published versions are immutable, so their directory listings can be cached.
        self._entries_of = cache(lambda directory: list_directory(spark, directory))

    def batches(self) -> list[str]:
        """Return the names of all committed batches, oldest first."""
        return [
            version.label
            for version in self._versions.published()
            if not _compaction_level(version)
        ]

    def batch_for(self, prefix: str, digest: str) -> str:
        """Return the latest batch name for ``prefix`` if ``digest`` matches, or else a new name."""
        existing = [batch for batch in self.batches() if batch.startswith(f"{prefix}.")]
        candidate = f"{prefix}.{len(existing)}.{digest}"
        return (
            candidate
            if candidate in existing
            else f"{prefix}.{len(existing) + 1}.{digest}"
        )

    def write(self, df: DataFrame, batch: str) -> None:
        """Upsert ``df`` (at most one row per key), unless ``batch`` is already committed."""
        if batch.startswith(_COMPACTED_PREFIX):
            raise ValueError(
                f"batch names that start with {_COMPACTED_PREFIX!r} are reserved"
            )
        if batch not in self.batches():
            self._publish(df, batch)
            self._compact()

    def read(
        self, matching: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``near`` selects the entire partitions that its rows map to. ``matching`` filters rows with
        a semi join on all of its columns, which must include the partitioning columns and must
        never change for a given key.
        """
        live, filter_df = self._live(), matching if near is None else near
        if live and filter_df is not None:
            requested = {
                part for (part,) in filter_df.select(self._part).distinct().collect()
            }
            live = {
                part: versions for part, versions in live.items() if part in requested
            }
        return self._scan(live, matching)

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows written by ``batch``, including any superseded by later batches."""
        paths = {version.label: version.path for version in self._versions.published()}
        return self.spark.read.schema(self.schema).parquet(paths[batch]).drop(_PART)

    def obsolete(self) -> list[str]:
        """List superseded and uncommitted directories a retention job can delete between runs."""
        retained = {
            version.path for versions in self._live().values() for version in versions
        }
        # Retain the latest batch because a restarted job may read it again.
        retained.update(
            [v.path for v in self._versions.published() if not _compaction_level(v)][
                -1:
            ]
        )
        return [
            directory
            for directory in self._versions.folders()
            if directory not in retained
        ]

    @cached_property
    def _part(self) -> Column:
        if isinstance(self._partition_by, Column):
            return zeroifnull(self._partition_by)
        root = self._versions.root
        markers = [
            name
            for name in list_directory(self.spark, root)
            if name.startswith(_BUCKETS_PREFIX)
        ]
        if not markers:
            markers = [f"{_BUCKETS_PREFIX}{self.spark.sparkContext.defaultParallelism}"]
            create_marker(self.spark, f"{root}/{markers[0]}")
        n_buckets = int(markers[0].removeprefix(_BUCKETS_PREFIX))
        return pmod(xxhash64(lit(0), *self._partition_by), lit(n_buckets))

    def _live(self) -> dict[int, list[Version]]:
        """Return the live versions of each partition, oldest first."""
        live: dict[int, list[Version]] = defaultdict(list)
        for version in self._versions.published():
            for entry in self._entries_of(version.path):
                if entry.startswith(f"{_PART}="):
                    part = int(entry.partition("=")[2])
                    live[part] = [
                        v
                        for v in live[part]
                        if _compaction_level(v) >= _compaction_level(version)
                    ] + [version]
        return live

    def _scan(
        self, live: dict[int, list[Version]], matching: DataFrame | None = None
    ) -> DataFrame:
        if not live:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*nulls).filter(lit(False))
        storage_schema = StructType([*self.schema, StructField(_VERSION, LongType())])
        paths = [
            f"{v.path}/{_PART}={part}"
            for part, versions in live.items()
            for v in versions
        ]
        df = self.spark.read.schema(storage_schema).parquet(*paths)
        if matching is not None:
            df = lookup_join(df, matching.distinct(), matching.columns, "semi")
        if self.keys and len(paths) > len(live):
            df = last_rows(df, self.keys, _VERSION)
        return df.select(*self.schema.names)

    def _compact(self, level: int = 0) -> None:
        candidates = {
            part: [v for v in versions if _compaction_level(v) <= level]
            for part, versions in self._live().items()
        }
        to_compact = {
            part: versions
            for part, versions in candidates.items()
            if len(versions) > self._compact_after
        }
        if to_compact:
            self._publish(self._scan(to_compact), f"{_COMPACTED_PREFIX}{level + 1}")
            self._compact(level + 1)

    def _publish(self, df: DataFrame, label: str) -> None:
        with self._versions.publish(label) as version:
            metadata_columns = {
                _VERSION: lit(version.number).cast("long"),
                _PART: self._part,
            }
            df = df.to(self.schema.toNullable()).withColumns(metadata_columns)
            df.hint("rebalance", _PART).write.partitionBy(_PART).parquet(version.path)
