"""Tiled many-to-many joins for keys that can be skewed on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stockwright.algorithms.lookups import shuffle_lookup_join
from stockwright.session import shuffle_partitions

TILE_ROWS = 256


def _tile_counts(
    df: DataFrame, key: str, tile_rows: int, min_rows: int = 1
) -> DataFrame:
    counts = (
        df.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") >= min_rows)
    )
    return counts.select(key, ceil(col("_rows") / tile_rows).alias("_tiles"))


def _assign_tiles(df: DataFrame, tile_counts: DataFrame, key: str) -> DataFrame:
    tile_id = pmod(xxhash64(*df.columns), col("_tiles"))
    return shuffle_lookup_join(df, tile_counts, key, "inner").withColumn(
        "_tile", tile_id
    )


def _sort_merge_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    num_partitions = shuffle_partitions(left)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on ``key``, distributing the matches of a hot key across many tasks.

    A many-to-many join can produce a large output from small inputs, which AQE cannot predict.
    Each key's right rows are hashed into tiles of about ``tile_rows`` rows, and each left row is
    replicated to every tile of its key.
    """
    tile_counts = _tile_counts(right, key, tile_rows)
    replicated = shuffle_lookup_join(left, tile_counts, key, "inner").withColumn(
        "_tile", explode(sequence(lit(0), col("_tiles") - 1))
    )
    tiled = _assign_tiles(right, tile_counts, key)
    return _sort_merge_join(
        replicated.drop("_tiles"), tiled.drop("_tiles"), [key, "_tile"]
    ).drop("_tile")


def tiled_self_join(
    df: DataFrame, key: str, member_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each unordered pair of members that share a ``key``, as ``low`` and ``high``.

    Members must be unique within a key. Work is distributed as in ``tiled_join``. Only tiles with
    ``i <= j`` are joined, so no pair of tiles is processed twice.
    """
    df = df.select(key, member_col)
    tiled = _assign_tiles(df, _tile_counts(df, key, tile_rows, min_rows=2), key)
    left = tiled.selectExpr(
        key,
        f"{member_col} AS _a",
        "_tile AS _i",
        "explode(sequence(_tile, _tiles - 1)) AS _j",
    )
    right = tiled.selectExpr(
        key, f"{member_col} AS _b", "explode(sequence(0, _tile)) AS _i", "_tile AS _j"
    )
    pairs = _sort_merge_join(left, right, [key, "_i", "_j"]).filter(
        "_i < _j OR _a < _b"
    )
    return pairs.selectExpr(key, "least(_a, _b) AS low", "greatest(_a, _b) AS high")
