"""Track file arrivals to detect when a site is ready for planning and when it needs a rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from stockwright.algorithms.lookups import lookup_join
from stockwright.layouts import ERP_KINDS
from stockwright.sources.deliveries import with_kind
from stockwright.storage.stored_table import StoredTable
from stockwright.streaming.feeds import StreamJob, build_recompute_job

_SCHEMA = (
    "folder string, n_deliveries bigint, n_erp_kinds int, complete_at timestamp_ntz,"
    " n_after_complete bigint"
)


def _recompute_site_arrivals(
    arrivals: DataFrame, history: StoredTable, _: StoredTable
) -> DataFrame:
    """Recompute stats for sites with new deliveries. Late data can move ``complete_at`` earlier."""
    deliveries = history.read(matching=arrivals.select("folder")).distinct()
    first_arrivals = [
        F.min(when(col("kind") == kind, col("received_at"))) for kind in ERP_KINDS
    ]
    n_kinds = sum(received_at.isNotNull().cast("int") for received_at in first_arrivals)
    complete_at = when(n_kinds == len(ERP_KINDS), greatest(*first_arrivals))
    sites = deliveries.groupBy("folder").agg(
        n_kinds.alias("n_erp_kinds"), complete_at.alias("complete_at")
    )
    requires_rerun = col("kind").isin(*ERP_KINDS) & (
        col("received_at") > col("complete_at")
    )
    return (
        lookup_join(deliveries, sites, "folder")
        .groupBy(*sites.columns)
        .agg(
            count("*").alias("n_deliveries"),
            count_if(requires_rerun).alias("n_after_complete"),
        )
    )


def track_site_deliveries(deliveries: DataFrame, location: str) -> StreamJob:
    """Track each site's deliveries, when all five extracts had arrived, and later ERP deliveries.

    File contents are never read.
    """
    events = with_kind(deliveries).select("folder", "file_id", "kind", "received_at")
    return build_recompute_job(
        events, _recompute_site_arrivals, _SCHEMA, ["folder"], location
    )
