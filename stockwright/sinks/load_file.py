"""Write and read the load file that the purchasing system imports.

The file is written in parallel as a directory of CSV part files, which form the complete file when
concatenated in name order. Fields are semicolon-delimited and quoted only where needed. Only the
first part file starts with a byte order mark.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    transform,
    when,
)

from stockwright.algorithms.ordering import range_partition, number_presorted_rows
from stockwright.operators.records import (
    FIELD_NAMES,
    ITEM_KEY,
    header_records,
    item_records,
    request_line_fields,
    requisition_fields,
    explode_records,
)
from stockwright.session import shuffle_partitions
from stockwright.settings import RunSettings
from stockwright.sources.scans import CSV_DIALECT
from stockwright.storage.files import write_text
from stockwright.storage.versions import DatedOutputs

HEADER_RECORD_COUNT = 2
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spark pads part numbers to five digits. Beyond that, name order would not match record order.
_MAX_PART_FILES = 99_999
_DIALECT = {**CSV_DIALECT, "lineSep": "\n", "emptyValue": ""}

_logger = logging.getLogger(__name__)


def load_file_path(base_dir: str, run_date: date) -> str:
    """Return the path of the load file for ``run_date`` under ``base_dir``."""
    return f"{base_dir}/procurement_load_{run_date:%Y%m%d}"


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    exceeds_limit = shuffle_partitions(df) > _MAX_PART_FILES
    partitioned = (
        df.repartitionByRange(_MAX_PART_FILES, *order)
        if exceeds_limit
        else range_partition(df, order)
    )
    return partitioned.sortWithinPartitions(*order)


def _header_rows(items: DataFrame, prefix: str) -> DataFrame:
    return explode_records(
        items.sparkSession.range(1, numPartitions=1), header_records(prefix)
    )


def build_load_records(
    items: DataFrame, records: Column, order: Sequence[str] = ITEM_KEY, prefix: str = ""
) -> DataFrame:
    """Return the two header records followed by each item's ``records``, sorted by ``order``.

    ``prefix`` is prepended to the first field of the first record.
    """
    return _header_rows(items, prefix).union(
        explode_records(_range_partition_and_sort(items, order), records)
    )


def _needs_quotes(text: Column) -> Column:
    return reduce(or_, [text.contains(char) for char in ';"\r\n'])


def _quote_if_needed(field: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(field, quote, lit('""')), quote)
    return when(_needs_quotes(field), quoted).otherwise(field)


def format_record(fields: Sequence[Column]) -> Column:
    """Format a record as a load file line, padded to 34 fields and quoted only where needed.

    Most records need no quoting, so a single check on the whole record skips the per-field checks.
    """
    values = [coalesce(field.cast("string"), lit("")) for field in fields]
    padding = [lit("")] * (len(FIELD_NAMES) - len(fields))
    quoted_line = concat_ws(";", transform(array(*values), _quote_if_needed), *padding)
    unquoted_line = concat_ws(";", *values, *padding)
    return when(_needs_quotes(concat(*values)), quoted_line).otherwise(unquoted_line)


def write_records(
    items: DataFrame,
    lines: Sequence[Column],
    path: str,
    order: Sequence[str] = ITEM_KEY,
) -> None:
    """Write a load file to ``path``, which must not exist yet, and warn if it has no items.

    ``lines`` are built with ``format_record``, and the non-null ones are written for each item.
    Preformatted lines are much cheaper to write than rows of 34 mostly empty or constant fields.
    """
    header_line = format_record([col(name) for name in FIELD_NAMES])
    headers = _header_rows(items, BYTE_ORDER_MARK).select(header_line.alias("text"))
    body = _range_partition_and_sort(items, order).select(
        concat_ws("\n", *lines).alias("text")
    )
    write_text(headers.union(body), path, ".csv")
    if (
        len(scan_load_file(items.sparkSession, path).take(HEADER_RECORD_COUNT + 1))
        == HEADER_RECORD_COUNT
    ):
        _logger.warning("There is nothing to buy, so %s holds only its headers.", path)


def write_load_file(items: DataFrame, base_dir: str, settings: RunSettings) -> str:
    """Write a load file under ``base_dir`` with two records per item, and return its path."""
    path = load_file_path(base_dir, settings.run_date)
    records = requisition_fields(items, settings), request_line_fields(items, settings)
    write_records(items, [format_record(fields) for fields in records], path)
    return path


def publish_load_file(items: DataFrame, output_dir: str, settings: RunSettings) -> str:
    """Publish the run date's load file under ``output_dir``, replacing any previous version."""
    with DatedOutputs(items.sparkSession, output_dir).replace(
        settings.run_date
    ) as version:
        return write_load_file(items, version.path, settings)


def write_site_load_files(
    items: DataFrame, sites: DataFrame, base_dir: str, settings: RunSettings
) -> str:
    """Write one load file per site, partitioned as ``folder=<site>`` under the returned path.

    A site with nothing to buy gets only the headers. A large site spans several part files.
    """
    headers = sites.select("folder", header_records(BYTE_ORDER_MARK).alias("records"))
    body = items.select(
        "folder", *ITEM_KEY, item_records(items, settings).alias("records")
    )
    # The header rows get a null key, which sorts first within their site.
    combined = body.unionByName(headers, allowMissingColumns=True)
    order = ["folder", *ITEM_KEY]
    # Creating a file per site has a fixed overhead regardless of size, so use full parallelism.
    partitioned = combined.repartitionByRange(
        min(shuffle_partitions(combined), _MAX_PART_FILES), *order
    )
    rows = explode_records(partitioned, col("records"), keep=[*order, "position"])
    # This sort must come last. Otherwise the writer adds its own sort on the partition column
    # alone, which reorders a site's records if it spills.
    sorted_rows = rows.sortWithinPartitions(*order, "position").select(
        "folder", *FIELD_NAMES
    )
    path = load_file_path(base_dir, settings.run_date)
    sorted_rows.write.partitionBy("folder").options(**_DIALECT).csv(path)
    return path


def scan_load_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a load file in no guaranteed order, with empty fields as null."""
    schema = ", ".join(f"{name} string" for name in FIELD_NAMES)
    return spark.read.schema(schema).options(**_DIALECT, multiLine=True).csv(path)


def read_load_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a load file and add ``record_no``, their 1-based position in it."""
    numbered = number_presorted_rows(
        scan_load_file(spark, path), col("_metadata.file_name"), "record_no"
    )
    return numbered.select("record_no", *FIELD_NAMES).fillna("")
