"""Test the array expressions and hash functions used by the operators."""

from __future__ import annotations

import operator
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, split

from stockwright.llm import text_arrays as arrays
from stockwright.llm.expressions import replace_spans, prefix_scan
from stockwright.llm.frames import bounded_sample
from tests.llm.corpora import words
from tests.tables import values


def test_prefix_scan_computes_running_sums_for_varying_lengths(spark):
    df = spark.range(20).selectExpr(
        "id", "filter(sequence(0, id), n -> n > 0) AS numbers"
    )
    rows = values(df.withColumn("sums", prefix_scan(col("numbers"), operator.add)))
    assert [sums for *_, sums in rows] == [
        list(accumulate(numbers)) for _, numbers, _ in rows
    ]


def test_replace_spans_merges_overlapping_but_not_adjacent_spans(spark):
    spans = expr("array((0, 1), (2, 6), (3, 4), (5, 7), (7, 8))")
    spans = spans.cast("array<struct<start: int, end: int>>")
    replaced = replace_spans(split(lit("abcdefghi"), ""), spans, "_")
    assert spark.range(1).select(replaced).first()[0] == "_b__i"


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(5000, numPartitions=n) for n in (1, 7)
    )
    sample = values(bounded_sample(single_partition_df, 50, ["id"]), "id")
    assert len(sample) == 50
    assert values(bounded_sample(multi_partition_df, 50, ["id"]), "id") == sample


@given(st.lists(st.text("ab\0é😀 \t\n\x0b\xa0", max_size=40), min_size=2, max_size=8))
def test_word_hashes_match_iff_words_match(texts):
    flat_words, offsets = arrays.split_words(pa.array(texts)[1:])
    assert [
        flat_words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == [*map(words, texts[1:])]
    tokens = flat_words.to_pylist()
    hashes = arrays.word_hashes(flat_words).tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_slices_cover_all_rows_and_respect_row_limit():
    batches = list(arrays.iter_slices(pa.array([""] * 5000 + ["x" * 3_000_000, "y"])))
    assert [batch.start for batch in batches] == [
        0,
        *[batch.stop for batch in batches[:-1]],
    ]
    assert batches[-1] == slice(5001, 5002)
    assert max(batch.stop - batch.start for batch in batches) <= 2048
