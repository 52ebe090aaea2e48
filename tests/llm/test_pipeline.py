"""Test the five pipeline stages end to end, on a corpus with one test case per stage."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from stockwright.llm.queries import default_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    words,
)
from tests.tables import values

# Dummy credential for testing redaction.
TEXT_WITH_SECRET = f"{generate_text(5, 50)} password = made-up-for-a-test"


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = generate_text(1, 200)
    benchmark_text = generate_text(2, 30)
    dropped_texts = [
        generate_text(3, 50).upper(),
        clean_text,
        replace_words(clean_text, 0, 2),
        f"{generate_text(4, 99)} {benchmark_text}",
    ]
    rows = [
        (1, clean_text),
        *enumerate(dropped_texts, start=2),
        (6, TEXT_WITH_SECRET),
        *EDGE_CASE_ROWS,
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = make_documents_df(spark, [(1, benchmark_text)]).toDF("item_id", "text")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    packed_ids = {}
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    for doc_id, n_tokens, _, ids in values(
        chunks, "doc_id", "doc_tokens", "start", "ids"
    ):
        packed_ids.setdefault((doc_id, n_tokens), []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )

    expected_rows = [
        (1, clean_text),
        (6, TEXT_WITH_SECRET.replace("made-up-for-a-test", "[SECRET]")),
    ]
    expected_rows += [row for row in EDGE_CASE_ROWS if len(words(row[1])) >= 10]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    encoded_rows = [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        for doc_id, text in expected_rows
    ]
    assert packed_ids == {(doc_id, len(ids)): ids for doc_id, ids in encoded_rows}


def test_redaction_updates_n_chars(spark):
    docs = make_documents_df(spark, [(1, TEXT_WITH_SECRET), (2, None)]).withColumn(
        "n_chars", length("text")
    )
    redacted = corpus_pipeline.redact(spark, docs, "")
    assert values(redacted, "n_chars") == [
        None,
        len(TEXT_WITH_SECRET) - len("made-up-for-a-test") + 8,
    ]
