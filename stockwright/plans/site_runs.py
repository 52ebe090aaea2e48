"""Run the daily job for multiple sites at once, each with its own input folder.

All sites share one Spark plan, with the folder included in every key. This avoids processing a
whole site in a single task and reuses the daily job's rule expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    format_string,
    lit,
    when,
)

from stockwright import layouts
from stockwright.algorithms.lookups import compute_per_key, lookup_join
from stockwright.functions.optional import ABSENT_COLUMNS, OWN_COLUMNS
from stockwright.operators.decisions import filter_purchases
from stockwright.operators.normalize import nullify_missing_markers, normalize
from stockwright.operators.profiles import PLANNING_PARAMETERS
from stockwright.operators.records import ITEM_KEY, select_export_columns
from stockwright.operators.validation import (
    FLAGS,
    count_warnings,
    drop_nonpositive,
    apply_validation_rules,
)
from stockwright.plans.purchase_plan import build_plan_items, full_profiles
from stockwright.settings import CellRules, RunSettings
from stockwright.sinks.audit import AUDIT_COLUMNS, write_audit
from stockwright.sinks.load_file import write_site_load_files
from stockwright.sinks.run_log import ERROR, INFO, WARNING, RunLog
from stockwright.sources.decoding import DecodedFiles, decode_files
from stockwright.sources.deliveries import (
    select_latest_files,
    header_positions,
    role_positions,
    unmatched_names,
    with_kind,
)
from stockwright.sources.inputs import PlanInputs
from stockwright.sources.inspection import READ_KINDS, preflight, log_missing_join_keys
from stockwright.sources.site_requisitions import site_requisitions
from stockwright.storage.versions import DatedOutputs
from stockwright.storage.workspace import checkpoint, staged

_SITE_MATERIAL_KEY = ("folder", "material")


@dataclass(frozen=True)
class SiteRuns:
    """Published outputs of a multi-site run.

    Attributes:
        load_files: Directory containing each site's load file under ``folder=<site>``.
        audit: Path to the audit rows for all sites, sorted by site to enable data skipping.
        plan: Validated rows for all planned sites; ``row_seq`` is the source file row number.
        warnings: Number of affected items per site and validation rule.
        sites: Preflight results for all sites, including skipped ones.
    """

    load_files: str
    audit: str
    plan: DataFrame
    warnings: DataFrame
    sites: DataFrame


def _absent_columns() -> Column:
    """Return an array of the expected plan columns that are missing from a file's header."""
    planning_fields = [
        field for field in layouts.MATERIALS.fields if field.name in PLANNING_PARAMETERS
    ]
    erp_fields = {
        layouts.REQUISITIONS.kind: layouts.REQUISITIONS.fields,
        layouts.MATERIALS.kind: planning_fields,
    }
    missing_by_kind = {
        kind: unmatched_names(
            [f.name for f in fields], header_positions([f.header for f in fields])
        )
        for kind, fields in erp_fields.items()
    }
    for kind in layouts.LIST_ROLES:
        positions_by_role = role_positions(kind)
        has_join_key = positions_by_role.pop("material").isNotNull()
        missing_columns = unmatched_names(
            list(positions_by_role), array(*positions_by_role.values())
        )
        missing_by_kind[kind] = when(has_join_key, missing_columns).otherwise(
            lit(list(positions_by_role))
        )
    return coalesce(
        *[
            when(col("kind") == kind, columns)
            for kind, columns in missing_by_kind.items()
        ]
    )


def describe_sites(deliveries_df: DataFrame, decoded: DecodedFiles) -> DataFrame:
    """Return each site's preflight result with its delivered file ``kinds`` and missing columns."""
    kinds_df = (
        with_kind(deliveries_df)
        .groupBy("folder")
        .agg(collect_set("kind").alias("kinds"))
    )
    # Each site has one current file per kind, so collect_list returns at most seven entries.
    missing_columns = array_join(flatten(collect_list(_absent_columns())), ",").alias(
        ABSENT_COLUMNS
    )
    missing_columns_df = decoded.files.groupBy("folder").agg(missing_columns)
    return (
        preflight(deliveries_df, decoded)
        .join(kinds_df, "folder")
        .join(missing_columns_df, "folder", "left")
    )


def _site_inputs(decoded: DecodedFiles, rules: CellRules) -> PlanInputs:
    def read_table(kind: str, columns: list[str], positions: Column) -> DataFrame:
        df = decoded.table(kind, columns, positions)
        return df.selectExpr("folder", "row_no AS row_seq", *columns)

    def read_extract(extract: layouts.Extract) -> DataFrame:
        raw_df = read_table(
            extract.kind, extract.names, header_positions(extract.headers)
        )
        return normalize(raw_df, extract, rules, need_material=True)

    def read_purchasing_list(kind: str) -> DataFrame:
        positions_by_role = role_positions(kind)
        return nullify_missing_markers(
            read_table(
                kind, list(positions_by_role), array(*positions_by_role.values())
            ),
            rules,
            positions_by_role,
        )

    return PlanInputs(
        requisitions=site_requisitions(decoded, rules).withColumnRenamed(
            "row_no", "row_seq"
        ),
        reservations=read_extract(layouts.RESERVATIONS),
        stock=read_extract(layouts.STOCK),
        orders=read_extract(layouts.ORDERS),
        master=read_extract(layouts.MATERIALS),
        supplier_items=read_purchasing_list(layouts.SUPPLIER_ITEM_LIST),
        items=read_purchasing_list(layouts.ITEM_LIST),
    )


def plan_sites(
    decoded: DecodedFiles, ready_sites_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build the plan with validation flags for ``ready_sites_df`` (``describe_sites`` rows)."""
    ready_files_df = decoded.files.join(ready_sites_df, "folder", "semi")
    inputs = _site_inputs(replace(decoded, files=ready_files_df), settings.cells)
    site_metadata_df = ready_sites_df.select("folder", "kinds", ABSENT_COLUMNS)
    list_columns_with_defaults = {
        name: when(array_contains("kinds", kind), col(name)).otherwise("")
        for kind in layouts.LIST_ROLES
        for name in layouts.list_columns(kind)
    }

    def build_site_profiles(materials_df: DataFrame) -> DataFrame:
        profiles_df = full_profiles(inputs, materials_df, _SITE_MATERIAL_KEY)
        return lookup_join(profiles_df, site_metadata_df, "folder").withColumns(
            list_columns_with_defaults
        )

    profiled_df = compute_per_key(
        inputs.requisitions, _SITE_MATERIAL_KEY, build_site_profiles
    )
    check_units = array_contains("kinds", layouts.UNIT_CONVERSION)
    return apply_validation_rules(
        build_plan_items(profiled_df, check_units), settings
    ).drop("kinds")


def _log_site_issues(sites_df: DataFrame, log: RunLog) -> None:
    site = col("folder")
    error_message = format_string(
        "Not planned. Missing files: [%s]. Damaged files: [%s]. Lacking headers: [%s].",
        "missing_files",
        "damaged_files",
        "lacking_headers",
    )
    log.add_rows(
        sites_df.filter(~col("ready")), ERROR, "site_not_ready", site, error_message
    )
    missing_kind = explode(array_except(lit(list(layouts.LIST_ROLES)), "kinds"))
    missing_lists_df = sites_df.filter("ready").withColumn("kind", missing_kind)
    warning_message = format_string("No %s found; its fields stay empty.", "kind")
    log.add_rows(missing_lists_df, WARNING, "absent_list", site, warning_message)


def run_sites(
    deliveries_df: DataFrame, output_dir: str, settings: RunSettings
) -> SiteRuns:
    """Run the job on each ready site's latest files and log why other sites were skipped."""
    spark = deliveries_df.sparkSession
    with RunLog(spark, output_dir, settings.run_date) as log:
        decoded = decode_files(select_latest_files(deliveries_df, READ_KINDS))
        sites_df = checkpoint(describe_sites(deliveries_df, decoded))
        ready_sites_df = sites_df.filter("ready")
        plan_df = plan_sites(decoded, ready_sites_df, settings)
        plan_df = select_export_columns(
            plan_df, "folder", *AUDIT_COLUMNS, *FLAGS, OWN_COLUMNS
        )
        flagged_df = staged(plan_df, "site-plans")
        validated_df = drop_nonpositive(flagged_df)
        with DatedOutputs(spark, output_dir).replace(settings.run_date) as version:
            load_files_dir = write_site_load_files(
                filter_purchases(validated_df), ready_sites_df, version.path, settings
            )
            sorted_df = validated_df.orderBy("folder", *ITEM_KEY)
            audit_path = write_audit(sorted_df, version.path, settings.run_date)
        _log_site_issues(sites_df, log)
        log_missing_join_keys(decoded, log)
        warnings_df = count_warnings(flagged_df, settings, "folder")
        log.add_warnings(
            warnings_df.withColumn("rule", concat_ws("/", "folder", "rule"))
        )
        log.add(INFO, "output", "load_files", load_files_dir)
        log.add(INFO, "output", "audit", audit_path)
    return SiteRuns(load_files_dir, audit_path, validated_df, warnings_df, sites_df)
