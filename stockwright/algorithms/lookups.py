"""Per-key deduplication and skew-resistant lookup joins."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from stockwright.session import shuffle_partitions

# Hot keys are salted finely enough that an average task holds at least this many salt buckets.
_SALTS_PER_TASK = 16


def _as_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which has few rows per key, to ``df``, whose keys may be skewed.

    Join keys must have the same type on both sides. The join is null-safe, so filter null keys out
    of ``lookup_df`` if they should not match.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise
    splits hot keys across tasks. It only splits a join that has its own shuffle on both sides, not
    one that reuses the partitioning of an upstream aggregate or join. Adding a join-specific hash
    to the condition prevents that reuse.
    """
    left_keys = _as_key_list(keys)
    right_keys = [f"_lookup_{key}" for key in left_keys]
    seed = lit(zlib.crc32(" ".join([how, *df.columns, *lookup_df.columns]).encode()))
    condition = [xxhash64(seed, *left_keys) == xxhash64(seed, *right_keys)]
    condition += [
        col(left).eqNullSafe(col(right)) for left, right in zip(left_keys, right_keys)
    ]
    renamed = lookup_df.withColumnsRenamed(dict(zip(left_keys, right_keys)))
    return df.join(renamed, condition, how).drop(*right_keys)


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` without broadcasting, for a ``lookup_df`` that grows with the input.

    Spark greatly underestimates the in-memory size of a few columns read from a compressed file,
    and would broadcast millions of such rows without measuring them first.
    """
    return lookup_join(df, lookup_df.hint("merge"), keys, how)


def compute_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute columns once per distinct key and join them back to ``df``, salting hot keys.

    ``transform`` receives a DataFrame with one row per key and adds columns to it. Keys must not be
    null, so wrap nullable columns in a struct.

    Hot keys are salted by ``row_seq`` in proportion to their share of the rows, and only their
    results are replicated. This balances tasks up front, even when a partition is too small for
    AQE to split but is expensive to process downstream.
    """
    keys = _as_key_list(keys)
    # The joins below imply this filter. Applying it here lets the total reuse their scan and shuffle.
    non_null = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    counts = non_null.groupBy(*keys).agg(count("*").alias("_rows"))
    row_fraction = col("_rows") / counts.agg(F.sum("_rows")).scalar()
    num_salts = ceil(row_fraction * (_SALTS_PER_TASK * shuffle_partitions(df)))
    distinct_keys = counts.select(*keys, num_salts.alias("_salts"))
    # The fractions sum to 1, so the task count bounds the number of keys with multiple salts.
    hot_keys = broadcast(distinct_keys.filter("_salts > 1"))
    salt_expr = "pmod(xxhash64(row_seq), coalesce(_salts, 1)) AS _salt"
    salted = df.join(hot_keys, keys, "left").selectExpr("*", salt_expr)
    replicated = transform(distinct_keys).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) AS _salt"
    )

    # Material codes share long prefixes, so a leading hash key makes the join's sort cheap.
    join_keys = ["_hash", *keys, "_salt"]
    key_hash = xxhash64(*keys, "_salt")
    # This matches the join's own shuffle. Making it explicit also keeps the scan and the decision
    # logic in separate stages when the per-key results are broadcast; fused into one stage, their
    # generated code is too large for the JIT.
    repartitioned = salted.withColumn("_hash", key_hash).repartition(*join_keys)
    added_cols = [
        name for name in replicated.columns if name not in [*join_keys, "_salts"]
    ]
    joined = repartitioned.join(
        replicated.withColumn("_hash", key_hash), join_keys, "left"
    )
    return joined.select(*df.columns, *added_cols)


def _pick_rows(
    df: DataFrame,
    keys: list[str],
    order_by: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_rows(
    df: DataFrame, keys: str | Sequence[str], order_by: Column | str = "row_seq"
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, using map-side aggregation."""
    return _pick_rows(df, _as_key_list(keys), order_by, min_by)


def last_rows(
    df: DataFrame, keys: str | Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, using map-side aggregation."""
    return _pick_rows(df, _as_key_list(keys), order_by, max_by)
