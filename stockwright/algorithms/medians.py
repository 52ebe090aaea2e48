"""Exact and approximate medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, percentile, rint, transform

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.ordering import GroupOrder

_BINS_PER_UNIT = 1000


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``n_rows`` and the exact ``median`` for each group.

    For an even count, the median is the mean of the two middle values. Spark's built-in median
    collects all distinct values of a group in one task; this uses distributed ranking instead.
    """
    order = GroupOrder(keys, [value_col])
    counts = order.sliced(df.groupBy(*keys, value_col).count())
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("n_rows"))
    ranked = lookup_join(
        order.total_before(counts, below=col("count")), group_sizes, keys
    )
    cumulative_count = col("below") + col("count")
    return (
        ranked.filter(col("n_rows").between(2 * col("below"), 2 * cumulative_count))
        .groupBy(*keys, "n_rows")
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"))
    )


def _log_bin(log_value: Column) -> Column:
    return rint(log_value * _BINS_PER_UNIT).cast("int")


def approx_log_median(log_value: Column) -> Column:
    """Return an aggregate expression for the median of natural logarithms, accurate to 0.001.

    This corresponds to 0.1% of the original value. The aggregation state is one count per bin,
    about 2,300 bins per order of magnitude spanned, regardless of the row count. Unlike a sketch,
    it gives the same result for any partitioning.
    """
    return median(_log_bin(log_value)) / _BINS_PER_UNIT


def approx_log_quartiles(log_value: Column) -> Column:
    """Like ``approx_log_median``, but return an array of the three quartiles."""
    quartiles = percentile(_log_bin(log_value), [0.25, 0.5, 0.75])
    return transform(quartiles, lambda quartile: quartile / _BINS_PER_UNIT)
