"""Tests for quality metrics, rejection rules and rule evaluation order."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, repeat, sha2

from stockwright.llm.quality_rules import (
    RuleEstimate,
    check_quality,
    drop_low_quality,
    estimate_rules,
    first_rejection,
    order_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_document,
    make_documents_df,
    generate_text,
    words,
)
from tests.tables import values

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts, each rejected by exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_words": f"{generate_text(2, 5)} {generate_text(3, 39)} {generate_text(2, 5)}",
    "stutter": " ".join(f"{word} {word}" for word in generate_text(4, 20).split()),
    "symbols": generate_text(5, 20) + "###",
    "word_length": " ".join(
        generate_text(seed, 6).replace(" ", "") for seed in range(12)
    ),
    "duplicate_lines": "".join(
        f"{'a' * 30}\n{generate_text(seed, 3)}\n" for seed in range(9)
    ),
    "capitals": generate_text(6, 30).upper(),
    "few_letters": " ".join(map(str, range(100, 130))),
}
BOUNDARY_TEXTS = [
    generate_text(1, 10),
    f"{generate_text(2, 5)} {generate_text(3, 40)} {generate_text(2, 5)}",
    generate_text(5, 20) + "##",
]
DUPLICATE_LINES_TEXT = "a b\n \na b\r\na b\n \n\nc\na b"
ROWS = [
    *enumerate(
        [*LOW_QUALITY_TEXTS.values(), *BOUNDARY_TEXTS, DUPLICATE_LINES_TEXT, "x " * 6]
    ),
    *EDGE_CASE_ROWS,
]


def reference_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def checked(spark):
    result_df = check_quality(make_documents_df(spark, ROWS), sample_rows=8)
    return collect_by_document(result_df, "kept", "rejected_by", *METRIC_COLUMNS)


def test_metrics_match_reference(checked):
    assert {row: result[2:] for row, result in checked.items()} == {
        r: reference_metrics(r[1]) for r in ROWS
    }


def test_rules_reject_low_quality_text_and_accept_boundary_values(checked):
    verdicts = {text: result[:2] for (_, text), result in checked.items()}
    assert [verdicts[text] for text in LOW_QUALITY_TEXTS.values()] == [
        (False, rule) for rule in LOW_QUALITY_TEXTS
    ]
    assert [verdicts[text] for text in BOUNDARY_TEXTS] == [(True, None)] * 3
    assert verdicts[None] == verdicts[""] == (False, "too_short")


def test_drop_low_quality_matches_check_quality(spark, checked):
    filtered_df = drop_low_quality(make_documents_df(spark, ROWS), sample_rows=8)
    assert values(filtered_df) == values(
        make_documents_df(spark, [row for row in ROWS if checked[row][0]])
    )


def test_orders_rules_by_marginal_rejections_per_second():
    cost_seconds = {"twin": 3.0, "idle": 0.5, "dear": 10.0, "cheap": 1.0, "broad": 2.0}
    outcome_counts = {("broad", "twin"): 40, ("cheap",): 10, ("dear",): 25, (): 25}
    estimates = order_rules(
        cost_seconds,
        {frozenset(fired): count for fired, count in outcome_counts.items()},
    )
    assert [estimate.name for estimate in estimates] == [
        "broad",
        "cheap",
        "dear",
        "idle",
        "twin",
    ]
    assert [estimate.rejection_rate for estimate in estimates] == [
        0.4,
        10 / 60,
        0.5,
        0,
        0,
    ]


def test_estimate_rules_orders_slow_rule_last(spark):
    sample_df = make_documents_df(
        spark, [(n, generate_text(n, 50)) for n in range(40)], partitions=1
    )
    is_even = col("doc_id") % 2 == 0
    slow_rule = (sha2(repeat("text", 20_000), 512) != "") & is_even
    estimates = estimate_rules(sample_df, {"slow": slow_rule, "fast": is_even})
    assert [(estimate.name, estimate.rejection_rate) for estimate in estimates] == [
        ("fast", 0.5),
        ("slow", 0),
    ]


def test_first_rejection_short_circuits_later_rules(spark):
    rules = {"zero": col("id") == 0, "large": 6 / col("id") < 3}
    rejected_by = first_rejection(rules, [RuleEstimate(name, 1, 0) for name in rules])
    actual = values(spark.range(4).select("id", rejected_by))
    assert actual == [(0, "zero"), (1, None), (2, None), (3, "large")]
