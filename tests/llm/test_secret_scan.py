"""Tests for secret detection and redaction. All keys and passwords here are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from stockwright.llm.queries import secret_findings
from stockwright.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    fit_secret_model,
    redact_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_document,
    make_documents_df,
    generate_text,
)
from tests.tables import make_df, values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
FRAGMENTS = [
    "token=",
    "API_KEY': \"",
    "Passwd :",
    "ſecret=",
    "AKIA",
    "AKIA0000TEST0",
    "0123abcd",
]
FRAGMENTS += ["made.up-value", "deadbeef", "X", "7", " ", "\n", "😀", "é"]
IDENTIFIERS = """
    getUserAccountBalance internationalization XMLHttpRequestUpload DEFAULT_RETRY_INTERVAL
    docs/guides/getting-started ArrayIndexOutOfBoundsException read_parquet_footer_v2
    Content-Security-Policy responsibilities summer-holiday-photos-2024
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        bootstrap_samples(make_documents_df(spark, [(1, generate_text(1, 500))]))
    )


def reference_secret_scan(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    rows = [
        *enumerate([*texts, "😀 token=0123456789abcdef\n" * 20_000]),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_by_document(
        find_secrets(make_documents_df(spark, rows), model), "secrets"
    )
    pattern_spans = {
        row: [span for span in spans if span.kind != "random"]
        for row, spans in actual.items()
    }
    assert pattern_spans == {row: reference_secret_scan(row[1]) for row in rows}


def test_reported_assignment_span_includes_name_and_value(spark, tmp_path):
    expected = {
        '😀 Token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "password: only-eleven api_key=AKIA0000TEST000000": "assign:22:48,access:30:48",
        "secret=q7Zx9Kp2Vw4Jm8Rt5Yb3": "assign:0:27",
        None: "",
    }
    make_documents_df(spark, enumerate(expected)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(
        secret_findings(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected.values())
    ]


def test_model_flags_unseen_random_strings_but_not_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    alphabets += ["0123456789ABCDEF", string.ascii_letters + string.digits + "+/"]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    docs = make_documents_df(
        spark, enumerate(f"see {token}." for token in [*keys, *IDENTIFIERS])
    )
    actual = [
        spans for _, spans in values(find_secrets(docs, model), "doc_id", "secrets")
    ]
    assert actual[: len(keys)].count([("random", 4, 36)]) >= 0.97 * len(keys)
    assert [
        token for token, spans in zip(IDENTIFIERS, actual[len(keys) :]) if spans
    ] == []


def test_model_learns_random_class_from_labels(spark):
    samples = [
        ("xyz" * 30, True),
        ("abc" * 30, False),
        (None, True),
        ("abc" * 99, None),
    ]
    model = fit_secret_model(make_df(spark, "sample is_random", samples))
    result_df = find_secrets(
        make_documents_df(spark, [(1, "xyz" * 6), (2, "ABC" * 6)]), model
    )
    assert values(result_df, "doc_id", "secrets") == [(1, [("random", 0, 18)]), (2, [])]


def test_redaction_replaces_only_secrets(spark, model):
    texts = [
        "😀 token = 'x-0123456789abcdef-y' é AKIA0000TEST000000",
        "password: short",
        None,
    ]
    redacted_df = redact_secrets(
        make_documents_df(spark, enumerate(texts)), model, "<>"
    )
    assert values(redacted_df) == [
        (0, "😀 token = '<>' é <>"),
        (1, texts[1]),
        (2, None),
    ]
