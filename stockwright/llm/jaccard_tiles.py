"""Task-level kernel of the Jaccard join: filter and verify candidate pairs from two tiles of sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockwright.llm import text_arrays as arrays

# Struct fields of each set in a tile.
MEMBER_FIELDS = ("set_id", "copies", "size", "matches", "prefix_length", "shingles")
FOREST_SCHEMA = "set_id bigint, root bigint, links bigint"

_MATRIX_COLUMNS = 4096


class _Tile(NamedTuple):
    """Shingle sets in columnar form. The first four arrays are per set, the rest per shingle."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    matches: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray
    in_prefix: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> _Tile:
        *scalar_columns, prefix_lengths, shingles = members.flatten()
        set_indices, positions = arrays.expand_runs(shingles.value_lengths().to_numpy())
        in_prefix = positions < prefix_lengths.to_numpy()[set_indices]
        set_arrays = [column.to_numpy() for column in scalar_columns]
        return cls(*set_arrays, set_indices, shingles.flatten().to_numpy(), in_prefix)


def _count_overlaps(
    left: _Tile, left_mask: np.ndarray, right: _Tile, right_mask: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left/right pair of sets, among those the masks select."""
    common_shingles = np.intersect1d(
        left.shingles[left_mask], right.shingles[right_mask]
    )

    def iter_incidence_blocks(tile: _Tile, mask: np.ndarray) -> Iterator[np.ndarray]:
        indices = np.flatnonzero(mask)
        indices = indices[np.isin(tile.shingles[indices], common_shingles)]
        indices = indices[np.argsort(tile.shingles[indices])]
        columns = np.searchsorted(common_shingles, tile.shingles[indices])
        for start, stop in pairwise(
            [*range(0, len(common_shingles), _MATRIX_COLUMNS), len(common_shingles)]
        ):
            chunk = slice(*np.searchsorted(columns, [start, stop]))
            matrix = np.zeros((len(tile.ids), stop - start), np.float32)
            matrix[tile.owners[indices[chunk]], columns[chunk] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left.ids), len(right.ids)), np.int64)
    for left_block, right_block in zip(
        iter_incidence_blocks(left, left_mask), iter_incidence_blocks(right, right_mask)
    ):
        overlaps += (left_block @ right_block.T).astype(np.int64)
    return overlaps


def _find_similar_pairs(
    left: _Tile, right: _Tile, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the in-tile indices of pairs that pass the candidate filters and Jaccard threshold."""
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    prefix_overlaps = _count_overlaps(left, left.in_prefix, right, right.in_prefix)
    candidates = prefix_overlaps >= np.minimum.outer(left.matches, right.matches)
    candidates &= 100 * min_sizes >= percent * max_sizes
    if left is right:
        candidates &= np.less.outer(left.ids, right.ids)
    left_mask = candidates.any(axis=1)[left.owners]
    right_mask = candidates.any(axis=0)[right.owners]
    overlaps = _count_overlaps(left, left_mask, right, right_mask)
    return np.nonzero(
        candidates & (100 * overlaps >= percent * (min_sizes + max_sizes - overlaps))
    )


def _find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's connected component, given edges in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def verify_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the union-find forest of each row's tile pair. A null second tile means a self-join."""
    for batch in batches:
        forests = []
        for left_members, right_members in zip(*batch.columns):
            left = _Tile.of(left_members.values)
            right = _Tile.of(right_members.values) if right_members.is_valid else left
            left_idx, right_idx = _find_similar_pairs(left, right, percent)
            ids, endpoints = np.unique(
                np.r_[left.ids[left_idx], right.ids[right_idx]], return_inverse=True
            )
            link_counts = np.bincount(
                endpoints, np.r_[right.copies[right_idx], left.copies[left_idx]]
            )
            roots = _find_roots(len(ids), endpoints, np.roll(endpoints, len(left_idx)))
            forests.append(np.stack([ids, ids[roots], link_counts.astype(np.int64)]))
        yield pa.record_batch(list(np.hstack(forests)), ["set_id", "root", "links"])
