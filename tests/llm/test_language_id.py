"""Test language profiles against a reference implementation and on held-out synthetic texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from stockwright.llm.language_id import EncodingConfig, fit_profiles, identify_languages
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_document,
    make_documents_df,
    generate_text,
)
from tests.tables import make_df, values

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [*SYLLABLES[:7], *"ix ol un ép ar et is".split()],
    "cc": "да не мо ру ки ло жи".split(),
    "dd": "山 川 日 月 火 水 木 金".split(),
}


def reference_encode(text: str, encoding: EncodingConfig) -> np.ndarray:
    normalized = f" {' '.join(re.findall('[a-zé]+', text.lower()))} "
    vector = np.zeros(encoding.dimensions)
    for trigram, count in Counter(
        normalized[i : i + 3] for i in range(len(normalized) - 2)
    ).items():
        a, b, c = encoding.letter_vectors(np.array([*map(ord, trigram)]))
        vector += count.bit_length() * np.roll(a, 2) * np.roll(b, 1) * c
    return vector


def test_prototypes_and_cosine_scores_match_reference(spark):
    encoding = EncodingConfig(dimensions=256)
    texts = ["Abc, abc: ABC é 12", generate_text(1, 2000), "a"]
    train_df = make_df(spark, "lang text", [("x", text) for text in texts]).repartition(
        2
    )
    profiles = fit_profiles(train_df, encoding)
    vectors = [reference_encode(text, encoding) for text in texts]
    prototype = sum(vectors) / np.linalg.norm(sum(vectors))
    assert profiles.prototypes[0] == pytest.approx(prototype)
    scores = collect_by_document(
        identify_languages(make_documents_df(spark, enumerate(texts)), profiles),
        "score",
    )
    expected_scores = [
        max(vector @ prototype / np.linalg.norm(vector), 0) for vector in vectors
    ]
    assert [scores[row] for row in enumerate(texts)] == pytest.approx(expected_scores)


def test_classifies_held_out_and_edge_case_texts(spark):
    train_rows = [
        (lang, generate_text(seed, 200, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(9)
    ]
    train_rows += [(None, "unlabelled"), ("empty", "123"), ("aa", None)]
    profiles = fit_profiles(make_df(spark, "lang text", train_rows))
    assert profiles.languages == tuple(LANGUAGES)
    held_out = {
        generate_text(seed, 30, syllables): lang
        for lang, syllables in LANGUAGES.items()
        for seed in range(10, 40)
    }
    docs = make_documents_df(
        spark, [*enumerate(held_out), *EDGE_CASE_ROWS, (0, "12 ™ \u0301")]
    )
    predictions = collect_by_document(
        identify_languages(docs, profiles), "lang_pred", "score"
    )
    predictions = {text: prediction for (_, text), prediction in predictions.items()}
    assert {text: predictions[text][0] for text in held_out} == held_out
    assert (
        predictions[None] == predictions[""] == predictions["12 ™ \u0301"] == ("und", 0)
    )
    assert predictions[LONG_TEXT][0] == "aa"


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    train_df = make_df(spark, "lang text", [("b", "same text"), ("a", "same text")])
    predictions = identify_languages(
        make_documents_df(spark, [(1, "text")]), fit_profiles(train_df)
    )
    assert values(predictions, "lang_pred") == ["a"]
    with pytest.raises(ValueError, match="distinct values"):
        fit_profiles(train_df, max_languages=1)
