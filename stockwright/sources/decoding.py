"""Decode files stored in a binary column, in parallel across files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from stockwright.algorithms.lookups import lookup_join
from stockwright.sources import file_formats
from stockwright.sources.deliveries import repartition_files
from stockwright.sources.file_formats import CORRUPT_FILE_ERRORS, read_file_rows
from stockwright.storage.workspace import staged

# Pickle the readers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_formats)

_FILE_COLUMNS = ("file_id", "folder", "file_name", "kind")
_DECODED_SCHEMA = (
    "file_id bigint, folder string, file_name string, kind string,"
    " row_no bigint, cells array<string>, damage string"
)
_HEADERS = "headers"
_BATCH_ROWS = 8192


def cell_at(index: int) -> Column:
    """Return the element of ``cells`` at the 1-based position stored in ``positions[index]``."""
    return expr(f"try_element_at(cells, get(positions, {index}))")


@dataclass(frozen=True)
class DecodedFiles:
    """The decoded content of a set of files, staged so that each is decoded only once.

    Attributes:
        files: One row per file with ``file_id``, ``folder``, ``file_name``, ``kind``, ``headers``
            and ``damage``, which holds the error message for a corrupt file and is otherwise null.
        cells: The data rows of all files. Read them through ``rows`` or ``table``, which exclude
            the partial output of corrupt files.
    """

    files: DataFrame
    cells: DataFrame

    def sound(self, *kinds: str) -> DataFrame:
        """Return the readable files of the given kinds."""
        return self.files.filter(col("damage").isNull() & col("kind").isin(*kinds))

    def damaged(self) -> DataFrame:
        """Return the corrupt files with their error messages."""
        return self.files.filter(col("damage").isNotNull()).drop("headers")

    def rows(self, *kinds: str, **file_columns: Column) -> DataFrame:
        """Return the data rows of the readable files, with ``file_columns`` computed per file."""
        files = (
            self.sound(*kinds)
            .withColumns(file_columns)
            .select("file_id", *file_columns)
        )
        cells = self.cells.filter(col("part").isin(*kinds)).drop("part")
        return lookup_join(cells, files, "file_id", "inner")

    def table(
        self, kind: str, names: Sequence[str], positions: Column, **file_columns: Column
    ) -> DataFrame:
        """Return the rows of one kind with a string column for each of ``names``.

        ``positions`` is an array, computed from a file's ``headers``, of each column's 1-based
        position. A null position yields null values. If ``file_columns`` are given, as in
        ``rows``, the full ``cells`` array is kept as well.
        """
        rows = self.rows(kind, positions=positions.cast("array<int>"), **file_columns)
        cells = [cell_at(index).alias(name) for index, name in enumerate(names)]
        extra_columns = ["cells", *file_columns] if file_columns else []
        return rows.select("file_id", "folder", "row_no", *cells, *extra_columns)


def decode_files(files: DataFrame, with_rows: bool = True) -> DecodedFiles:
    """Decode ``file_bytes`` for each row of ``files``. Corrupt files do not fail the job.

    If ``with_rows`` is false, every file is still read in full, but only its headers are kept.
    """

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for values in zip(*batch.columns):
                file_id, folder, name, kind, content = [
                    value.as_py() for value in values
                ]
                headers, error_message = [], None
                try:
                    for row_no, cells in read_file_rows(name, content):
                        if row_no == 1:
                            headers = cells
                        elif with_rows:
                            yield file_id, folder, name, kind, row_no, cells, None
                except CORRUPT_FILE_ERRORS as error:
                    headers, error_message = [], f"{type(error).__name__}: {error}"
                # Emit the header row last, because only a full read shows if the file is corrupt.
                yield file_id, folder, name, kind, 1, headers, error_message

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_type, str_type = pa.int64(), pa.string()
        types = [
            int_type,
            str_type,
            str_type,
            str_type,
            int_type,
            pa.list_(str_type),
            str_type,
        ]
        schema = pa.schema(zip([*_FILE_COLUMNS, "row_no", "cells", "damage"], types))
        rows = decode_rows(batches)
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=schema
            )

    partitioned = repartition_files(files.select(*_FILE_COLUMNS, "file_bytes"))
    partition_key = when(col("row_no") == 1, _HEADERS).otherwise(col("kind"))
    decoded = staged(
        partitioned.mapInArrow(decode_batches, _DECODED_SCHEMA).withColumn(
            "part", partition_key
        ),
        "cells",
        "part",
    )
    header_rows = decoded.filter(col("part") == _HEADERS)
    return DecodedFiles(
        files=header_rows.select(
            *_FILE_COLUMNS, col("cells").alias("headers"), "damage"
        ),
        cells=decoded.select("file_id", "folder", "kind", "row_no", "cells", "part"),
    )
