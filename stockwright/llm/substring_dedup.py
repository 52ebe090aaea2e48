"""Remove passages that occur earlier in the corpus, using relative Lempel-Ziv parsing.

1. Each sliding window of words is anchored at its minimizer, the n-gram with the lowest hash.
   Identical windows share an anchor, so only text around repeated anchors is split into blocks.
2. An index maps every window in these blocks to the first block that contains it.
3. Each block is greedily factorized against all its reference blocks from the index, and against
   its own earlier words. Factors at least one window long are the duplicate spans.

A greedy parse alone would miss a repeated window that crosses the end of a factor, so those
windows are checked too. Hashes are used only to find references; factors are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.llm import text_arrays as arrays
from stockwright.llm.expressions import matches, replace_spans
from stockwright.llm.frames import (
    KEY_FIELD,
    select_keyed_texts,
    run_phase,
    settled,
    text_or_empty,
    join_findings,
)

_WORD_WITH_SPACE = r"(?:\A\s+)?\S+\s*"
_POSITION_BITS = 32
_COMPARISON_BATCH_SIZE = 512


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Matching and block size settings for substring deduplication.

    Attributes:
        window_words: Minimum number of consecutive words that count as a duplicate.
        anchor_words: Words per anchor. Smaller values give fewer anchors but more false positives.
        block_windows: Maximum windows per block, which bounds the memory used by a single parse.
    """

    window_words: int = 20
    anchor_words: int = 8
    block_windows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.window_words:
            raise ValueError("an anchor must have from one word to a whole window")


def _select_anchors(repeats: SubstringDedupConfig, batch: pa.RecordBatch) -> list:
    """Return one row per anchor occurrence, with the range of windows that share it."""
    words, offsets = arrays.split_words(batch["text"])
    ngram_hashes = arrays.window_hashes(arrays.word_hashes(words), repeats.anchor_words)
    text_idx, starts = arrays.window_positions(offsets, repeats.window_words)
    # Pack the position into the low bits so that ties resolve to the leftmost n-gram.
    minimizers = (ngram_hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(ngram_hashes)
    )
    for _ in range(repeats.window_words - repeats.anchor_words):
        minimizers = np.minimum(minimizers[:-1], minimizers[1:])
    anchor_positions = minimizers[starts] & ((1 << _POSITION_BITS) - 1)
    run_starts = arrays.run_starts(anchor_positions)
    text_idx = text_idx[run_starts]
    counts = np.diff(run_starts, append=len(anchor_positions))
    doc_ids = batch["key"].field("doc_id").take(text_idx)
    return [
        ngram_hashes[anchor_positions[run_starts]],
        doc_ids,
        starts[run_starts] - offsets[text_idx],
        counts,
    ]


def _split_into_blocks(repeats: SubstringDedupConfig, batch: pa.RecordBatch) -> list:
    """Merge each text's ranges of candidate windows and split them into blocks."""
    words, offsets = arrays.split_words(batch["text"])
    range_starts, counts = (
        column.to_numpy() for column in batch["stretches"].flatten().flatten()
    )
    range_idx, local_idx = arrays.expand_runs(counts)
    text_idx = arrays.expand_runs(batch["stretches"].value_lengths().to_numpy())[0][
        range_idx
    ]
    starts = offsets[text_idx] + range_starts[range_idx] + local_idx
    # Texts that share an id receive each other's ranges, which may be out of bounds.
    is_candidate = np.zeros(len(words), bool)
    is_candidate[starts[starts + repeats.window_words <= offsets[text_idx + 1]]] = True
    starts = np.flatnonzero(is_candidate)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    run_starts = arrays.run_starts(starts + text_idx - np.arange(len(starts)))
    _, local_idx = arrays.expand_runs(np.diff(run_starts, append=len(starts)))
    split_points = np.flatnonzero(local_idx % repeats.block_windows == 0)
    sizes = np.diff(split_points, append=len(starts)) + repeats.window_words - 1
    text_idx = text_idx[split_points]
    starts = starts[split_points]
    block_idx, local_idx = arrays.expand_runs(sizes)
    blocks = pa.ListArray.from_arrays(
        arrays.offsets_from_sizes(sizes), words.take(starts[block_idx] + local_idx)
    )
    return [
        batch["key"].take(text_idx),
        starts - offsets[text_idx],
        pc.binary_join(blocks, " "),
    ]


def _find_candidate_blocks(docs: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Return blocks that cover every repeated window, with ids assigned in corpus order."""
    texts = select_keyed_texts(docs)
    schema = "anchor bigint, doc_id bigint, first int, windows int"
    anchors = arrays.map_slices(texts, partial(_select_anchors, repeats), schema)
    anchors = settled(anchors, "anchors")
    repeated_anchors = (
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = lookup_join(anchors, repeated_anchors, "anchor", "semi").groupBy(
        "doc_id"
    )
    candidates = candidates.agg(
        collect_set(struct("first", "windows")).alias("stretches")
    )
    candidates = settled(candidates, "suspects")
    texts = lookup_join(texts.select("key.doc_id", "*"), candidates, "doc_id", "inner")
    schema = f"{KEY_FIELD}, start int, text string"
    blocks = arrays.map_slices(
        texts, partial(_split_into_blocks, repeats), schema
    ).distinct()
    blocks = blocks.orderBy(
        col("key.doc_id").asc_nulls_last(), "key.text_hash", "start"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _fingerprints(repeats: SubstringDedupConfig, batch: pa.RecordBatch) -> list:
    words, offsets = arrays.split_words(batch["text"])
    block_idx, starts = arrays.window_positions(offsets, repeats.window_words)
    hashes = arrays.window_hashes(arrays.word_hashes(words), repeats.window_words)
    return [hashes[starts], batch["block"].take(block_idx)]


def _find_references(blocks: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Pair each ``block`` with every earlier ``reference`` where one of its windows first occurs.

    An exact duplicate of an earlier block needs no other reference and is excluded from the index.
    """
    hashed_blocks = blocks.select(
        "block", "text", unhex(sha2("text", 256)).alias("digest")
    )
    distinct_blocks = hashed_blocks.groupBy("digest", "text").agg(
        F.min("block").alias("block")
    )
    distinct_blocks = settled(distinct_blocks, "distinct-blocks")
    digest_lookup = distinct_blocks.selectExpr("digest", "block AS reference")
    exact_matches = lookup_join(
        hashed_blocks.drop("text"), digest_lookup, "digest", "inner"
    )

    schema = "fingerprint bigint, block bigint"
    windows = arrays.map_slices(
        distinct_blocks.drop("digest"), partial(_fingerprints, repeats), schema
    )
    index = windows.groupBy("fingerprint").agg(
        F.min("block").alias("reference"), F.max("block").alias("last")
    )
    window_matches = lookup_join(
        windows, index.filter("reference < last").drop("last"), "fingerprint", "inner"
    )
    reference_pairs = window_matches.drop("fingerprint").union(
        exact_matches.drop("digest")
    )
    return reference_pairs.filter("reference < block").distinct()


def _with_references(blocks: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Prepend each block's references to its ``text``, one per line, and add their ``origins``."""
    reference_pairs = run_phase("references", _find_references, blocks, repeats)
    block_struct = struct(
        "block", struct("key.doc_id", "start").alias("origin"), "text"
    )
    block_lookup = blocks.select(
        col("block").alias("reference"), block_struct.alias("part")
    )
    references = lookup_join(
        reference_pairs, block_lookup, "reference", "inner"
    ).groupBy("block")
    references = references.agg(sort_array(collect_list("part")).alias("references"))
    lines = concat(coalesce("references", array()), array(block_struct))
    return blocks.join(references, "block", "left").select(
        "key",
        lines["origin"].alias("origins"),
        array_join(lines["text"], "\n").alias("text"),
    )


def _longest_match(words: np.ndarray, sources: np.ndarray, pos: int) -> tuple[int, int]:
    """Return the source and length of the longest match at ``pos``. Ties go to the first source."""
    length = 0
    while True:
        offsets = np.arange(
            length, min(length + _COMPARISON_BATCH_SIZE, len(words) - pos)
        )
        is_match = words[sources[:, None] + offsets] == words[pos + offsets]
        match_lengths = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
        sources = sources[match_lengths == match_lengths.max()]
        length += match_lengths.max()
        if match_lengths.max() < _COMPARISON_BATCH_SIZE:
            return sources[0], length


def _factorize(
    words: np.ndarray, hashes: np.ndarray, target_start: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and source of each factor of at least ``width`` words.

    ``words[target_start:]`` is factorized against all preceding words. ``hashes`` holds the hash of
    the window at each position.
    """
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    lower_bounds = np.searchsorted(sorted_hashes, hashes[target_start:])
    candidates = target_start + np.flatnonzero(
        order[lower_bounds] < np.arange(target_start, len(hashes))
    )
    while len(candidates):
        pos = candidates[0]
        sources = order[
            lower_bounds[pos - target_start] : np.searchsorted(
                sorted_hashes, hashes[pos], "right"
            )
        ]
        source, length = _longest_match(words, sources[sources < pos], pos)
        if length >= width:
            yield pos, length, source
        # Boundary check: resume at the first window that extends past this factor.
        candidates = candidates[
            np.searchsorted(candidates, pos + max(length - width + 1, 1)) :
        ]


def _parse_factors(repeats: SubstringDedupConfig, batch: pa.RecordBatch) -> list:
    width = repeats.window_words
    lines = pc.split_pattern(batch["text"], "\n")
    words, offsets = arrays.split_words(lines.flatten())
    # End each block with a unique sentinel so that no factor crosses into the next block.
    sentinels = -np.arange(1, len(offsets))
    words = np.insert(
        words.dictionary_encode().indices.to_numpy(), offsets[1:], sentinels
    )
    offsets = offsets + np.arange(len(offsets))
    hashes = arrays.window_hashes(arrays.mix64(words.astype(np.uint64)), width)
    row_offsets = lines.offsets.to_numpy()
    records = []
    for row in range(len(batch)):
        begin, target_start, end = offsets[
            [row_offsets[row], row_offsets[row + 1] - 1, row_offsets[row + 1]]
        ]
        factors = _factorize(
            words[begin:end], hashes[begin : end - width], target_start - begin, width
        )
        records += [
            (row, begin + pos, length, begin + source)
            for pos, length, source in factors
        ]
    row, pos, length, source = np.array(records, np.int64).reshape(-1, 4).T
    doc_ids, block_starts = batch["origins"].flatten().flatten()
    shift = block_starts.to_numpy() - offsets[:-1]
    start = pos + shift[row_offsets[row + 1] - 1]
    source_line = np.searchsorted(offsets, source, "right") - 1
    return [
        batch["key"].take(row),
        start,
        start + length,
        doc_ids.take(source_line),
        source + shift[source_line],
    ]


def _duplicate_spans(docs: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    blocks = _with_references(
        run_phase("blocks", _find_candidate_blocks, docs, repeats), repeats
    )
    schema = f"{KEY_FIELD}, start int, end int, source_doc_id bigint, source_start int"
    factors = arrays.map_slices(blocks, partial(_parse_factors, repeats), schema)
    span = struct("start", "end", "source_doc_id", "source_start")
    return factors.groupBy("key").agg(
        sort_array(collect_list(span)).alias("duplicate_spans")
    )


def remove_repeated_passages(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Add ``duplicate_spans``, ``n_removed`` and ``kept_text`` to every row.

    A word is removed if it falls in a window that also occurs earlier, either in a document with a
    smaller id or at an earlier position in the same one. Windows are matched against the original
    input, not the deduplicated text. Words are delimited by ASCII whitespace and are removed
    together with their trailing whitespace.

    A span has a ``start`` and an exclusive ``end`` as word offsets, plus the ``source_doc_id`` and
    ``source_start`` of an earlier occurrence. Spans are sorted and may overlap.

    Null text is treated as empty, and text shorter than a window is unchanged. Null ids sort last.
    Different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and all receive the same result.
    """
    text = text_or_empty()
    spans = coalesce("duplicate_spans", array())
    # Each factor ends after the previous one, so only adjacent spans need an overlap check.
    removed_counts = transform(
        spans,
        lambda span, i: span["end"] - greatest(span["start"], get(spans, i - 1)["end"]),
    )
    deduplicated_text = replace_spans(matches(text, _WORD_WITH_SPACE), spans, "")
    return join_findings(
        docs, run_phase("spans", _duplicate_spans, docs, repeats)
    ).withColumns(
        {
            "duplicate_spans": spans,
            "n_removed": aggregate(
                removed_counts, lit(0).cast("bigint"), lambda acc, n: acc + n
            ),
            "kept_text": when(size(spans) > 0, deduplicated_text).otherwise(text),
        }
    )
