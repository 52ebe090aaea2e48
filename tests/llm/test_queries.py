"""Test the corpus queries on sample tables against reference SQL, held-out labels and invariants."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from tokenizers import Tokenizer

from stockwright.llm import queries, statements
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.test_secret_scan import reference_secret_scan
from tests.tables import values


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return dict(
        values(queries.read_table(spark, medium_dir, "documents"), "doc_id", "text")
    )


def assert_no_udfs_or_cross_joins(df, capsys) -> None:
    df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.quality_verdicts, statements.QUALITY_MEASURES_SQL),
        (queries.url_verdicts, statements.LISTED_SITE_RULES_SQL),
    ],
    ids=["components", "passages", "quality", "sites"],
)
def test_query_matches_reference_sql(spark, medium_dir, capsys, query, statement):
    result_df = query(spark, medium_dir)
    expected = run_sql(statement, medium_dir)
    assert_tables_equal(result_df.select(expected.column_names), expected)
    assert_no_udfs_or_cross_joins(result_df, capsys)


def test_secret_findings_match_reference_hashes_and_counts(
    spark, medium_dir, texts, capsys
):
    result_df = queries.secret_findings(spark, medium_dir)
    assert_no_udfs_or_cross_joins(result_df, capsys)
    for row in result_df.collect():
        spans = reference_secret_scan(texts[row.doc_id], whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:4] == tuple(map(serialized.count, ("assign", "access", "hex")))


def test_toxicity_f1_on_held_out_labels(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    rows = scores_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows)
    true_positives = sum(row.toxic * row.predicted for row in rows)
    assert 2 * true_positives / sum(row.toxic + row.predicted for row in rows) >= 0.8


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.predicted_languages(spark, medium_dir).where("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_contamination_flags_all_exact_matches_with_few_false_positives(
    spark, medium_dir, texts
):
    items = values(queries.read_table(spark, medium_dir, "benchmark"), "text")
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result_df = queries.benchmark_contamination(spark, medium_dir)
    flagged_ids = values(result_df.where("contaminated"), "doc_id")
    assert expected_ids and expected_ids <= set(flagged_ids)
    assert len(flagged_ids) <= 1.5 * len(expected_ids)


def test_shards_are_balanced_and_contain_all_documents(spark, medium_dir, texts):
    sharded_df = queries.balanced_shards(spark, medium_dir)
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in texts.items()
    ]
    assert values(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = values(sharded_df.groupBy("shard").agg(F.sum("size").alias("size")), "size")
    assert len(sizes) == 8
    assert sizes[-1] <= 1.01 * sizes[0]


def test_packing_preserves_token_count_with_little_padding(spark, medium_dir, texts):
    pieces_df = queries.packed_pieces(spark, medium_dir)
    n_tokens, n_sequences = pieces_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    assert n_tokens == sum(len(encoding) + 1 for encoding in encodings)
    assert n_tokens >= 0.99 * 4096 * n_sequences
