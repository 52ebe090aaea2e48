"""Test substring deduplication against a reference that tracks previously seen word windows."""

from __future__ import annotations

import random

import pytest

from stockwright.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_document,
    make_documents_df,
    replace_words,
    generate_text,
    words,
)


def reference_substring_dedup(rows: list, window_size: int) -> dict:
    seen, result = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        tokens, removed = words(row[1]), set()
        for start in range(len(tokens) - window_size + 1):
            window = " ".join(tokens[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        result[row] = len(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]
    return result


def assert_matches_reference(actual: dict, rows: list, window_size: int) -> None:
    deduplicated = {
        row: (n_removed, words(text)) for row, (n_removed, text, _) in actual.items()
    }
    assert deduplicated == reference_substring_dedup(rows, window_size)
    tokens_by_row = {row: words(row[1]) for row in rows}
    for row, (_, _, spans) in actual.items():
        for start, end, source_id, source_start in spans:
            sources = [
                tokens
                for (doc_id, _), tokens in tokens_by_row.items()
                if doc_id == source_id
            ]
            source_end = source_start + end - start
            assert tokens_by_row[row][start:end] in [
                tokens[source_start:source_end] for tokens in sources
            ]


PASSAGE = generate_text(1, 60)
PASSAGE_WORDS = PASSAGE.split()
ROWS = [
    (5, f"{generate_text(2, 30)} {PASSAGE}"),
    (6, f"  before\n{PASSAGE.replace(' ', chr(9))}\nafter  it\n"),
    (7, " ".join(PASSAGE_WORDS[:19])),
    (8, " ".join(PASSAGE_WORDS[:20])),
    (9, PASSAGE.upper()),
    (10, "again " * 3000),
    (11, f"{generate_text(3, 25)} between {generate_text(3, 25)}"),
    *[
        (doc_id, replace_words(generate_text(4, 700), doc_id, 9))
        for doc_id in range(20, 40)
    ],
    *EDGE_CASE_ROWS,
    (9100, LONG_TEXT[5000:300_000]),
    (
        9101,
        f"{generate_text(902, 40)} {generate_text(903, 60)} {generate_text(904, 40)}",
    ),
]


@pytest.fixture(scope="module")
def found(spread):
    result_df = remove_repeated_passages(make_documents_df(spread, ROWS))
    return collect_by_document(result_df, "n_removed", "kept_text", "duplicate_spans")


def test_removed_windows_match_reference(found):
    assert_matches_reference(found, ROWS, 20)


def test_preserves_whitespace_in_remaining_text(found):
    assert found[ROWS[1]] == (60, "  before\nafter  it\n", [(1, 61, 5, 30)])


def test_removes_overlapping_duplicates_within_document(found):
    assert found[10, "again " * 3000][:2] == (2999, "again ")


def test_deduplicates_across_anchor_and_block_boundaries(spark):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(40)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows),
        SubstringDedupConfig(6, anchor_words=3, block_windows=4),
    )
    assert_matches_reference(
        collect_by_document(result_df, "n_removed", "kept_text", "duplicate_spans"),
        rows,
        6,
    )
