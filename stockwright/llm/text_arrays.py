"""Texts as flat NumPy arrays of words or characters, for the operators that work inside tasks.

A task takes its rows in slices of about a megabyte, so its memory follows the longest single text
and not the size of its partition. ``offsets`` always say where each text starts in a flat array,
and end with that array's length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = ord(" ")

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 2048
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def offsets_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several runs of the given sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of several runs of the given sizes: its run, and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - offsets_from_sizes(sizes)[run]


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a value differs from the one before it."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut never-null ``texts`` into ranges that hold a bounded number of rows and bytes."""
    sizes = pc.binary_length(texts).to_numpy() + _SLICE_BYTES // _SLICE_ROWS
    cuts = run_starts(offsets_from_sizes(sizes)[:-1] // _SLICE_BYTES)
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(texts)]))


def map_slices(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Turn each slice of ``rows``, which have a never-null ``text``, into columns of ``schema``."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"]):
                yield pa.record_batch(list(function(batch[part])), schema=layout)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(task, schema)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """A column that ``function`` computes from slices of the never-null ``text``."""

    def task(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[part]) for part in iter_slices(texts)])

    return arrow_udf(task, result_type)(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space of all texts, and their offsets."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(is_word), offsets_from_sizes(is_word)[pieces.offsets.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of ``data``, taken eight bytes at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts * data.itemsize
    sizes = (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    eight_from = np.ndarray(data.nbytes, np.uint64, padded, strides=(1,))
    span, place = expand_runs((sizes + 7) // 8)
    surplus_bits = 8 * np.maximum(8 * (place + 1) - sizes[span], 0).astype(np.uint64)
    parts = eight_from[first[span] + 8 * place] << surplus_bits
    parts = mix64(parts + (place + 1).astype(np.uint64) * _GOLDEN)
    return mix64(
        np.add.reduceat(parts, np.flatnonzero(place == 0)) + sizes.astype(np.uint64)
    )


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(words):
        return np.empty(0, np.uint64)
    _, bounds, data = words.buffers()
    bounds = np.frombuffer(bounds, np.int32, len(words) + 1, 4 * words.offset).astype(
        np.int64
    )
    return span_hashes(np.frombuffer(data, np.uint8), bounds[:-1], bounds[1:])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` consecutive hashes, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(width):
        combined *= _GOLDEN
        combined += hashes[step : step + count]
    return mix64(combined).view(np.int64)


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each non-empty range of hashes. A long range costs no more than a short."""
    if not len(starts):
        return np.empty(0, np.uint64)
    inverse = np.uint64(pow(int(_GOLDEN), -1, 1 << 64))
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base)) for base in (_GOLDEN, inverse)
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((sums[ends] - sums[starts]) * inverses[starts])


def window_positions(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window that lies within one text: that text, and its flat start position."""
    text, place = expand_runs(np.maximum(np.diff(offsets) - width + 1, 0))
    return text, offsets[text] + place


def code_points(texts: Sequence[str], form: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts in a Unicode normal form, each text between two spaces."""
    padded = [f" {unicodedata.normalize(form, text)} " for text in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return points, offsets_from_sizes([len(text) for text in padded])


def map_characters(
    points: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """``function`` of each character. It is called once per distinct character."""
    table = np.zeros(int(points.max(initial=0)) + 1, dtype)
    table[points] = 1
    present = np.flatnonzero(table)
    table[present] = [function(chr(point)) for point in present]
    return table[points]


def collapse_spaces(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each run of spaces within a text to one space."""
    keep = points != SPACE
    keep[1:] |= points[:-1] != SPACE
    keep[offsets[:-1]] = True
    kept = np.flatnonzero(keep)
    return points[kept], np.searchsorted(kept, offsets)
