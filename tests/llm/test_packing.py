"""Test that sequence packing round-trips the token ids of each full document."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockwright.llm.packing import PackingConfig, assemble_sequences, pack_documents
from stockwright.llm.queries import default_tokenizer_path
from stockwright.llm.tokenizing import TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.tables import values


def decode_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


def make_docs_with_lengths(spark, *lengths: int, partitions: int = 1):
    """Create documents with the given token counts, including the EOS token."""
    rows = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    return make_documents_df(spark, rows, partitions).sortWithinPartitions("doc_id")


def collect_sequences(chunks: list) -> list[list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return list(sequences.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, max_ids=500)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    fragments = [*"aB3.'sΣ😀\u0301\xa0\x1c\0 \t\n\x0b", "<|endoftext|>", "the", "'ll"]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_every_token_appears_in_exactly_one_chunk(spark):
    rng = random.Random(0)
    config = PackingConfig(512, open_windows=4, max_padding=8, fan_in=2)
    rows = [
        *[(n, generate_text(n, rng.randrange(300))) for n in range(200)],
        *EDGE_CASE_ROWS,
    ]
    chunks = pack_documents(
        make_documents_df(spark, rows, 5), default_tokenizer_path(), config
    ).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert expected == Counter(
        (chunk.doc_id, chunk.doc_tokens, *indexed_token)
        for chunk in chunks
        for indexed_token in enumerate(decode_token_ids(chunk.ids), chunk.start)
    )
    sequence_lengths = sorted(
        sum(chunk.length for chunk in sequence)
        for sequence in collect_sequences(chunks)
    )
    assert 512 - 8 <= sequence_lengths[1] <= sequence_lengths[-1] <= 512


def test_packs_by_best_fit_and_evicts_fullest_window(spark):
    docs = make_docs_with_lengths(spark, 5, 7, 2, 6, 5, 4)
    chunks = pack_documents(
        docs, default_tokenizer_path(), PackingConfig(10, open_windows=2)
    ).collect()
    doc_ids_by_sequence = sorted(
        [chunk.doc_id for chunk in sequence] for sequence in collect_sequences(chunks)
    )
    assert doc_ids_by_sequence == [[0, 4], [1, 2], [3, 5]]


def test_splits_poorly_fitting_documents_and_pads_last_sequence(spark):
    config = PackingConfig(12, open_windows=2, max_padding=0)
    for n_docs, last_length, padded_length in [(9, 3, 12), (8, 8, 8)]:
        docs = make_docs_with_lengths(spark, *[7] * n_docs, partitions=3)
        chunks = pack_documents(docs, default_tokenizer_path(), config)
        (n_tokens, ids), *full_sequences = values(
            assemble_sequences(chunks, 12, pad_id=258), "n_tokens", "ids"
        )
        assert [n_tokens for n_tokens, _ in full_sequences] == [12] * (7 * n_docs // 12)
        assert (n_tokens, decode_token_ids(ids)[n_tokens:]) == (
            last_length,
            [258] * (padded_length - last_length),
        )
