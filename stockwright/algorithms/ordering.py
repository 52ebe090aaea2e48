"""Row numbers, running totals and lag/lead values without sorting a whole group in one task.

A standard window processes each group in a single task. This module range-partitions rows into
similarly sized slices, so a large group spans many of them. Windows run within each slice, and one
carry value per slice boundary combines the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.session import shuffle_partitions
from stockwright.storage.workspace import checkpoint

SLICE = "_slice"


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` into partitions with similar row counts.

    Spark coalesces partitions by byte size, which tends to recombine a hot group because it
    compresses well. Coalescing is therefore only allowed when there are more partitions than cores.
    """
    num_partitions = shuffle_partitions(df)
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartitionByRange(*order_by)
    return df.repartitionByRange(num_partitions, *order_by)


@dataclass(frozen=True)
class GroupOrder:
    """An ascending sort order for rows within groups.

    Call ``sliced`` once, then run any of the scan methods on its result or a filtered subset of it.
    Each scan adds one column per keyword argument.

    Attributes:
        keys: The grouping columns. Null is treated as a regular value.
        order: The sort columns, which must order a group's rows without ties.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add a slice id to each row. Range bounds are sampled, so checkpoint to keep ids stable."""
        partitioned = range_partition(df, [*self.keys, *self.order])
        return checkpoint(partitioned.withColumn(SLICE, spark_partition_id()))

    def total_before(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add the sum over the preceding rows of the group, or 0 for its first row."""
        return self._scan(df, amounts, F.sum, _null_safe_add, asc)

    def max_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the maximum non-null value over the preceding rows of the group.

        For a struct that starts with the sort columns, this is the previous row's value.
        """
        return self._scan(df, values, F.max, greatest, asc)

    def min_after(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the minimum non-null value over the following rows of the group.

        For a struct that starts with the sort columns, this is the next non-null value.
        """
        return self._scan(df, values, F.min, least, desc)

    def _cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to groups that come first in some slice. Only these can span a slice boundary."""
        if not self.keys:
            return df
        first_groups = df.groupBy(SLICE).agg(F.min(struct(*self.keys)).alias("group"))
        return lookup_join(
            df, broadcast(first_groups.select("group.*")), self.keys, "semi"
        )

    def _scan(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        agg_fn: Callable[[Column], Column],
        merge_fn: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        slice_window = preceding.partitionBy(SLICE, *self.keys).orderBy(
            *map(direction, self.order)
        )
        carry_window = preceding.partitionBy(*self.keys).orderBy(direction(SLICE))
        carry_cols = {name: f"_carried_{name}" for name in values}
        carry_df = (
            self._cut_groups(df)
            .groupBy(SLICE, *self.keys)
            .agg(
                *[
                    agg_fn(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .withColumns(
                {
                    name: agg_fn(col(name)).over(carry_window)
                    for name in carry_cols.values()
                }
            )
            .dropna(how="all", subset=list(carry_cols.values()))
        )
        result_cols = {
            name: merge_fn(col(carry_cols[name]), agg_fn(value).over(slice_window))
            for name, value in values.items()
        }
        # Hash partitioning would put some slices in the same task and scatter each slice across
        # all tasks' files.
        partitioned = df.repartitionById(shuffle_partitions(df), SLICE)
        # Each boundary splits at most one group, so there are fewer carry rows than slices.
        joined = lookup_join(partitioned, broadcast(carry_df), [SLICE, *self.keys])
        return joined.withColumns(result_cols).drop(*carry_cols.values())


def with_run_offsets(sizes: DataFrame) -> DataFrame:
    """Add ``_start``, the first row number of each ``_run``, given its ``_size``.

    The input is small: one row per partition or file split, as in Spark's own scan planning.
    """
    preceding_runs = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn(
        "_start", _null_safe_add(F.sum("_size").over(preceding_runs), lit(1))
    )


def number_presorted_rows(
    df: DataFrame,
    run_id: Column,
    output_col: str,
    pin: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add 1-based row numbers to already sorted rows without shuffling them.

    ``run_id`` identifies a contiguous run of rows within one partition, such as the whole partition
    or a file split. Runs are numbered in ``run_id`` order. ``pin`` materializes the indexed rows.
    """
    indexed = pin(
        df.withColumns({"_run": run_id, "_place": monotonically_increasing_id()})
    )
    sizes = indexed.groupBy("_run").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offsets = with_run_offsets(sizes).selectExpr("_run", "_start - _first AS _shift")
    return (
        indexed.join(broadcast(offsets), "_run")
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_run", "_place", "_shift")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers in the given order, using a parallel range sort."""
    sorted_df = range_partition(df, order_by).sortWithinPartitions(*order_by)
    return number_presorted_rows(sorted_df, spark_partition_id(), output_col)
