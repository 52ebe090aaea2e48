"""Check the sites' deliveries for missing files, corruption and header problems before planning."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    lit,
    size,
    try_element_at,
    when,
)

from stockwright.layouts import ERP_EXTRACTS, ERP_KINDS, LIST_ROLES, Field
from stockwright.sinks.run_log import ERROR, RunLog
from stockwright.sources.decoding import DecodedFiles
from stockwright.sources.deliveries import keyword_position, role_positions

# The kinds whose content is read. Unit conversion files are only checked for existence.
READ_KINDS = (*ERP_KINDS, *LIST_ROLES)


def _headers_for_kind(predicate: Callable[[Field], bool]) -> Column:
    """Return the ERP headers of the row's ``kind`` whose fields satisfy ``predicate``."""
    branches = [
        when(col("kind") == e.kind, lit([f.header for f in e.fields if predicate(f)]))
        for e in ERP_EXTRACTS
    ]
    return coalesce(*branches)


def _absent_headers(predicate: Callable[[Field], bool]) -> Column:
    return array_except(_headers_for_kind(predicate), "headers")


def _kinds_where(kinds: Sequence[str], predicate: Callable[[Column], Column]) -> Column:
    """Return the comma-separated ``kinds`` that satisfy an aggregate ``predicate`` for a site."""
    return concat_ws(
        ",", *[when(predicate(col("kind") == kind), kind) for kind in kinds]
    )


def preflight(deliveries: DataFrame, decoded: DecodedFiles) -> DataFrame:
    """Return one row per site with every issue that blocks planning, so all can be fixed at once.

    ``missing_files``, ``damaged_files`` and ``lacking_headers`` list the affected kinds. ``ready``
    is true when all three are empty.
    """
    is_readable = col("damage").isNull()
    file_checks = decoded.files.select(
        "folder",
        "kind",
        (~is_readable).alias("damaged"),
        (is_readable & (size(_absent_headers(lambda field: field.required)) > 0)).alias(
            "lacking"
        ),
    )
    all_sites = deliveries.select("folder")
    site_issues = (
        file_checks.unionByName(all_sites, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            _kinds_where(ERP_KINDS, lambda is_kind: count_if(is_kind) == 0).alias(
                "missing_files"
            ),
            _kinds_where(
                READ_KINDS, lambda is_kind: bool_or(is_kind & col("damaged"))
            ).alias("damaged_files"),
            _kinds_where(
                ERP_KINDS, lambda is_kind: bool_or(is_kind & col("lacking"))
            ).alias("lacking_headers"),
        )
    )
    is_ready = concat("missing_files", "damaged_files", "lacking_headers") == ""
    return site_issues.withColumn("ready", is_ready)


def header_drift(decoded: DecodedFiles) -> DataFrame:
    """Count the ERP files with a missing or unknown header, per kind and header.

    A missing optional column silently changes the plan, so this schema drift is worth monitoring.
    """
    actual_headers = array_remove(array_compact("headers"), "")
    findings = {
        "absent_required": _absent_headers(lambda field: field.required),
        "absent_optional": _absent_headers(lambda field: not field.required),
        "unknown": array_except(actual_headers, _headers_for_kind(lambda field: True)),
    }
    return (
        decoded.sound(*ERP_KINDS)
        .withColumns(findings)
        .unpivot(["kind", "folder"], list(findings), "finding", "found")
        .withColumn("header", explode("found"))
        .groupBy("kind", "header", "finding")
        .agg(count("*").alias("n_files"), F.min("folder").alias("first_folder"))
    )


def header_roles(decoded: DecodedFiles) -> DataFrame:
    """Return one row per purchasing list file and role, with the matching header, if any."""

    def resolve_roles(kind: str) -> DataFrame:
        positions = {
            role: position.cast("int")
            for role, position in role_positions(kind).items()
        }
        files = decoded.sound(kind).withColumns(positions)
        return files.unpivot(
            ["file_id", "kind", "headers"], list(positions), "role", "column_no"
        )

    header = try_element_at("headers", "column_no").alias("header")
    roles = reduce(DataFrame.unionByName, map(resolve_roles, LIST_ROLES))
    return roles.select("file_id", "kind", "role", header, "column_no")


def log_missing_join_keys(decoded: DecodedFiles, log: RunLog) -> None:
    """Log an error for each list with no join key because a later role took its material header."""
    missing_key_conditions = [
        (col("kind") == kind)
        & (keyword_position(roles["material"]) > 0)
        & role_positions(kind)["material"].isNull()
        for kind, roles in LIST_ROLES.items()
    ]
    log.add_rows(
        decoded.sound(*LIST_ROLES).filter(reduce(operator.or_, missing_key_conditions)),
        ERROR,
        "list_without_key",
        subject=col("folder"),
        message=format_string(
            "The material header of %s also fits a later role.", "file_name"
        ),
    )
