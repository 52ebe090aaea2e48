"""Detect benchmark items in a corpus, even if their numbers, names or units were changed.

Texts are normalized to templates: lowercase tokens without punctuation, with a typed placeholder
(slot) for each number, name and unit. Sliding windows over the corpus templates are hash-joined
with the benchmark's. Verbatim matches always count. Template matches count only if the matched span
fills its slots consistently, so "Ann gives Bob 3 of Ann's pens" matches "Li gives Omar 7 of Li's
pens", but not "Li gives Omar 7 of Kim's pens".

A window that is mostly slots is extended until it contains enough literals. An item with too few
literals for that is matched as a single template, and one with no literals only matches verbatim.

The corpus is scanned once and not shuffled. A size-capped Bloom filter discards nearly all corpus
windows before the join; a larger benchmark only lets more of them through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.llm import text_arrays as arrays
from stockwright.llm.frames import (
    KEY_FIELD,
    broadcast_if_small,
    document_key,
    select_keyed_texts,
    settled,
    unused_column_name,
    join_findings,
)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed and currency. Plurals ending in "s" also match.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
    inches ft foot feet yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l
    milliliter millilitre liter litre pint quart gallon second minute hour day week month year mph
    kph cent dollar euro yen rupee peso usd eur percent degree
""".split()
# Common sentence-initial words, which are not treated as names even when capitalized.
OPENING_WORDS = """
    a after all an and are as at before but by calculate can compute determine did do does each
    every find for from given he her his how i if in is it its let no of on or she so suppose that
    the their then there these they this those to was we were what when where which while who why
    with you
""".split()

_GAP, _DIGIT, _LETTER, _CAPITAL = range(4)
_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
# 32 MB, enough for about ten million benchmark windows before the false positive rate rises.
_MAX_FILTER_CELLS = 1 << 22
_WINDOW_FIELDS = f"{KEY_FIELD}, window bigint, start int, tokens array<bigint>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window_tokens: Number of tokens per window. A shorter item forms a single window.
        min_item_tokens: Minimum item length in tokens. Shorter items are too generic and skipped.
        min_consistency: Minimum fraction of a span's slots that must be filled without conflict.
            Below this threshold, only verbatim window matches count.
        min_tokens: Number of matched tokens from one item that is sufficient to flag a document.
        min_coverage: Matched fraction of an item's tokens that is sufficient to flag a document.
    """

    window_tokens: int = 8
    min_item_tokens: int = 4
    min_consistency: float = 0.9
    min_tokens: int = 13
    min_coverage: float = 0.6


class _Tokens(NamedTuple):
    """Flattened token hashes and kinds for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


def _character_kind(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    return _DIGIT if character.isdigit() else _GAP


def _split_tokens(texts: Sequence[str]) -> _Tokens:
    """Tokenize texts into words and numbers, keeping "." and "," between digits.

    Each token takes the kind of its first character.
    """
    code_points, offsets = arrays.code_points(texts, "NFKC")
    kinds = arrays.map_characters(code_points, _character_kind, np.uint8)
    sep_idx = np.flatnonzero((code_points == ord(".")) | (code_points == ord(",")))
    kinds[sep_idx[(kinds[sep_idx - 1] == _DIGIT) & (kinds[sep_idx + 1] == _DIGIT)]] = (
        _DIGIT
    )
    bounds = arrays.run_starts(np.minimum(kinds, _LETTER))
    is_token = kinds[bounds[:-1]] != _GAP
    starts = bounds[:-1][is_token]
    ends = bounds[1:][is_token]
    lowercased = arrays.map_characters(
        code_points, lambda c: ord(c.lower()[0]), np.uint32
    )
    hashes = arrays.span_hashes(lowercased, starts, ends)
    return _Tokens(hashes, kinds[starts], np.searchsorted(starts, offsets))


def _classify_tokens(texts: pa.Array) -> _Tokens:
    """Tokenize texts and classify each token as a literal or a number, name or unit slot."""
    hashes, first_char_kinds, offsets = _split_tokens(texts.to_pylist())

    def is_in(words: Sequence[str]) -> np.ndarray:
        word_hashes = pa.array(_split_tokens(words).hashes)
        return pc.is_in(pa.array(hashes), word_hashes).to_numpy(zero_copy_only=False)

    conditions = [
        (first_char_kinds == _DIGIT) | is_in(NUMBER_WORDS),
        is_in([unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")]),
        (first_char_kinds == _CAPITAL) & ~is_in(OPENING_WORDS),
    ]
    return _Tokens(
        hashes, np.select(conditions, [_NUMBER, _UNIT, _NAME], _LITERAL), offsets
    )


def _template_hashes(tokens: _Tokens) -> np.ndarray:
    placeholders = arrays.mix64(np.arange(_UNIT + 1, dtype=np.uint64))[tokens.kinds]
    return np.where(tokens.kinds == _LITERAL, tokens.hashes, placeholders)


def _extend_windows(
    tokens: _Tokens, text_idx: np.ndarray, pos: np.ndarray, width: int
) -> np.ndarray:
    """Hash every minimal extension of the given windows that contains enough literals."""
    is_literal = tokens.kinds == _LITERAL
    min_literals = (width + 1) // 2
    literal_pos = np.flatnonzero(is_literal)
    cum_literals = arrays.offsets_from_sizes(is_literal)
    window_idx, n_left = arrays.expand_runs(
        min_literals - (cum_literals[pos + width] - cum_literals[pos]) + 1
    )
    text_idx = text_idx[window_idx]
    pos = pos[window_idx]
    bounds = cum_literals[tokens.offsets]
    first = cum_literals[pos] - n_left
    in_bounds = (first >= bounds[text_idx]) & (
        first + min_literals <= bounds[text_idx + 1]
    )
    text_idx = text_idx[in_bounds]
    pos = pos[in_bounds]
    first = first[in_bounds]
    starts = np.minimum(pos, literal_pos[first])
    ends = np.maximum(pos + width, literal_pos[first + min_literals - 1] + 1)
    hashes = arrays.range_hashes(_template_hashes(tokens), starts, ends) + (
        pos - starts
    ).astype(np.uint64)
    return np.stack([text_idx, pos, arrays.mix64(hashes).view(np.int64)])


def _hash_windows(tokens: _Tokens, width: int, extend: bool) -> np.ndarray:
    """Return the text index, flat position and hash of each verbatim and template window.

    Verbatim matching is case-insensitive. If slots outnumber literals, the template alone would
    match any list of names or numbers, so the surrounding context must match as well.
    """
    text_idx, pos = arrays.window_positions(tokens.offsets, width)
    template_hashes = arrays.window_hashes(_template_hashes(tokens), width)
    cum_slots = arrays.offsets_from_sizes(tokens.kinds != _LITERAL)
    n_slots = cum_slots[pos + width] - cum_slots[pos]
    sparse_idx = np.flatnonzero((n_slots > 0) & (2 * n_slots <= width))
    is_dense = 2 * n_slots > width
    windows = [
        np.stack([text_idx, pos, arrays.window_hashes(tokens.hashes, width)[pos]]),
        np.stack(
            [text_idx[sparse_idx], pos[sparse_idx], template_hashes[pos[sparse_idx]]]
        ),
    ]
    if extend:
        windows.append(
            _extend_windows(tokens, text_idx[is_dense], pos[is_dense], width)
        )
    return np.hstack(windows)


def _hash_whole_templates(
    tokens: _Tokens,
    text_idx: np.ndarray,
    pos: np.ndarray,
    sizes: np.ndarray,
    window_tokens: int,
) -> np.ndarray:
    """Hash the ranges that have at least one literal, but too few for a template window.

    Returns the text index, position, hash and size of each range.
    """
    cum_literals = arrays.offsets_from_sizes(tokens.kinds == _LITERAL)
    n_literals = cum_literals[pos + sizes] - cum_literals[pos]
    mask = (n_literals > 0) & (2 * n_literals < np.minimum(sizes, window_tokens))
    text_idx = text_idx[mask]
    pos = pos[mask]
    sizes = sizes[mask]
    hashes = arrays.range_hashes(_template_hashes(tokens), pos, pos + sizes)
    return np.stack([text_idx, pos, hashes.view(np.int64), sizes])


def _window_contents(
    values: np.ndarray, pos: np.ndarray, widths: np.ndarray
) -> pa.ListArray:
    window_idx, offset = arrays.expand_runs(widths)
    flat_values = values[pos[window_idx] + offset].astype(np.int64)
    return pa.ListArray.from_arrays(arrays.offsets_from_sizes(widths), flat_values)


def _bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the four bits that each window sets in its Bloom filter cell."""
    return np.bitwise_or.reduce(
        [1 << ((hashes >> shift) & 63) for shift in (40, 46, 52, 58)]
    )


def _item_windows(rule: ContaminationConfig, batch: pa.RecordBatch) -> list:
    tokens = _classify_tokens(batch["text"])
    windows = []
    sizes = np.diff(tokens.offsets)
    for width in range(
        min(rule.min_item_tokens, rule.window_tokens), rule.window_tokens + 1
    ):
        text_idx, pos, hashes = _hash_windows(
            tokens, width, width == rule.window_tokens
        )
        matches_width = np.minimum(sizes[text_idx], rule.window_tokens) == width
        windows.append(
            np.stack([text_idx, pos, hashes, np.full_like(pos, width)])[
                :, matches_width
            ]
        )
    text_idx = np.flatnonzero(sizes >= min(rule.min_item_tokens, rule.window_tokens))
    whole_templates = _hash_whole_templates(
        tokens, text_idx, tokens.offsets[text_idx], sizes[text_idx], rule.window_tokens
    )
    text_idx, pos, hashes, widths = np.hstack([whole_templates, *windows])
    is_whole = np.arange(len(text_idx)) < whole_templates.shape[1]
    window_cols = [batch["key"].take(text_idx), hashes, pos - tokens.offsets[text_idx]]
    token_cols = [
        _window_contents(values, pos, widths)
        for values in (tokens.hashes, tokens.kinds)
    ]
    return [
        *window_cols,
        *token_cols,
        sizes[text_idx],
        _bloom_filter_bits(hashes),
        is_whole,
    ]


def _candidate_windows(
    rule: ContaminationConfig,
    widths: Sequence[int],
    whole_sizes: Sequence[int],
    cells: Broadcast,
    batch: pa.RecordBatch,
) -> list:
    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        bits = _bloom_filter_bits(hashes)
        return np.flatnonzero(
            cells.value[hashes & (len(cells.value) - 1)] & bits == bits
        )

    tokens = _classify_tokens(batch["text"])
    candidates = []
    for width in widths:
        text_idx, pos, hashes = _hash_windows(
            tokens, width, width == rule.window_tokens
        )
        hits = probe_bloom_filter(hashes)
        candidates.append(
            np.stack(
                [text_idx[hits], pos[hits], hashes[hits], np.full_like(hits, width)]
            )
        )
    for size in whole_sizes:
        text_idx, pos = arrays.window_positions(tokens.offsets, size)
        whole_templates = _hash_whole_templates(
            tokens, text_idx, pos, np.full_like(pos, size), rule.window_tokens
        )
        candidates.append(whole_templates[:, probe_bloom_filter(whole_templates[2])])
    text_idx, pos, hashes, sizes = np.hstack(candidates)
    window_cols = [batch["key"].take(text_idx), hashes, pos - tokens.offsets[text_idx]]
    return [*window_cols, _window_contents(tokens.hashes, pos, sizes)]


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    cells = np.zeros(min(1 << n_windows.bit_length(), _MAX_FILTER_CELLS), np.int64)
    cell_idx = col("window").bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = windows.groupBy(cell_idx).agg(bit_or("bits").alias("bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _is_consistent(aligned: Column, min_consistency: float) -> Column:
    """Check that repeated item slots map to the same value and distinct names stay distinct."""

    def count_conflicts(slots: Column, side: str) -> Column:
        pair_hashes = transform(
            slots, lambda slot: xxhash64(slot["asked"], slot["found"])
        )
        return F.size(array_distinct(pair_hashes)) - F.size(array_distinct(slots[side]))

    slots = F.filter(aligned, lambda token: token["kind"] != _LITERAL)
    names = F.filter(aligned, lambda token: token["kind"] == _NAME)
    n_consistent = (
        F.size(slots)
        - count_conflicts(slots, "asked")
        - count_conflicts(names, "found")
    )
    return n_consistent >= min_consistency * F.size(slots)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document ``key`` and matching benchmark item.

    ``coverage`` is the fraction of the item's tokens that matched, and ``changed_slots`` is the
    number of slots that have a different value in the document.
    """
    items = select_keyed_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    schema = f"{_WINDOW_FIELDS}, kinds array<bigint>, item_tokens int, bits bigint, whole boolean"
    item_windows = settled(
        arrays.map_slices(items, partial(_item_windows, rule), schema), "benchmark"
    )
    size, is_whole = F.size("tokens"), col("whole")
    size_aggs = [
        collect_set(when(condition, size)) for condition in (~is_whole, is_whole)
    ]
    n_windows, widths, whole_sizes = item_windows.agg(count("*"), *size_aggs).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )
    find_candidates = partial(
        _candidate_windows,
        rule,
        widths or [rule.window_tokens],
        whole_sizes,
        bloom_filter,
    )
    candidates = arrays.map_slices(
        select_keyed_texts(docs), find_candidates, _WINDOW_FIELDS
    )

    item_windows = item_windows.withColumnsRenamed(
        {"key": "item", "start": "item_start", "tokens": "asked"}
    )
    aligned = expr(
        "transform(tokens, (found, i) ->"
        " struct(item_start + i AS place, kinds[i] AS kind, asked[i] AS asked, found AS found))"
    )
    # Windows in a matched span overlap and share a shift. The item's size bounds their count.
    sorted_tokens = col("ranked")
    verbatim = flatten(collect_set(when(col("tokens") == col("asked"), aligned)))
    is_consistent = _is_consistent(col("aligned"), rule.min_consistency)
    spans = (
        lookup_join(candidates, item_windows, "window", "inner")
        .groupBy("key", "item", "item_tokens", expr("start - item_start AS shift"))
        .agg(
            sort_array(flatten(collect_set(aligned))).alias("ranked"),
            verbatim.alias("verbatim"),
        )
        .withColumn(
            "aligned",
            F.filter(
                sorted_tokens, lambda t, i: ~t.eqNullSafe(get(sorted_tokens, i - 1))
            ),
        )
        .withColumn(
            "aligned", when(is_consistent, col("aligned")).otherwise(col("verbatim"))
        )
    )

    def count_positions(tokens: Column) -> Column:
        return F.size(array_distinct(flatten(collect_set(tokens["place"]))))

    changed = F.filter("aligned", lambda token: token["asked"] != token["found"])
    return (
        spans.groupBy("key", "item", "item_tokens")
        .agg(
            count_positions(col("aligned")).alias("matched"),
            count_positions(changed).alias("changed_slots"),
        )
        .withColumn("coverage", col("matched") / col("item_tokens"))
        .filter(
            (col("matched") >= rule.min_tokens) | (col("coverage") >= rule.min_coverage)
        )
        .select("key", col("item.doc_id").alias("item_id"), "coverage", "changed_slots")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the columns of each document's highest-coverage match.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. Coverage ties are
    broken by the lowest item id. A clean document has a null ``item_id``, and 0 for ``coverage``
    and ``changed_slots``.

    Null and empty texts never match on either side, and an empty benchmark leaves every document
    clean. Ids may be null or duplicated. Rows with the same id and text are counted once, and each
    receives the same result.
    """
    sort_key = struct(-col("coverage"), "item_id", "coverage", "changed_slots")
    best_matches = find_benchmark_matches(docs, benchmark, rule).groupBy("key")
    best_matches = best_matches.agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    best_matches = best_matches.select(
        "key", "n_items", "best.item_id", "best.coverage", "best.changed_slots"
    )
    metrics = {
        name: coalesce(name, lit(0))
        for name in ("n_items", "coverage", "changed_slots")
    }
    annotated = join_findings(docs, settled(best_matches, "contamination"))
    return annotated.withColumns(
        {"contaminated": col("n_items").isNotNull(), **metrics}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag as contaminated."""
    key_col = unused_column_name(docs, "key")
    matched_keys = (
        find_benchmark_matches(docs, benchmark, rule)
        .select(col("key").alias(key_col))
        .distinct()
    )
    matched_keys = broadcast_if_small(settled(matched_keys, "contamination"))
    return lookup_join(
        docs.withColumn(key_col, document_key()), matched_keys, key_col, "anti"
    ).drop(key_col)
