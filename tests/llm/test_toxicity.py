"""Tests for text normalization, toxicity scoring and lexicon fitting. The insults are synthetic."""

from __future__ import annotations

import math
import random

import pytest

from stockwright.llm.toxicity import (
    Lexicon,
    fit_lexicon,
    normalize_texts,
    score_toxicity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_document,
    make_documents_df,
    generate_text,
)
from tests.tables import make_df, values

LEXICON = Lexicon(
    {"idiot": 3, "trash": 2, "dumb*": 1, "go away": 4}, ["trash can", "dumbbell*"]
)


@pytest.mark.parametrize(
    "disguised",
    "IDIOT!! 1d10t id!ot іdіоt ΙDΙΟΤ ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id\u200bi\xadot (idiot)$$$".split(),
)
def test_normalizes_obfuscated_words(disguised):
    assert normalize_texts([disguised]) == [" idiot "]


def test_normalization_preserves_numbers_and_accents():
    assert normalize_texts(["$tup1d, $5 in 2024 é", "", "?!"]) == [
        " stupid 5 in 2024 é ",
        " ",
        " ",
    ]


def test_scores_use_length_normalized_weight_sum(spark):
    def expected_score(weight, n_words):
        return pytest.approx(1 / (1 + math.exp(4 - weight * 100 / (n_words + 100))))

    cases = {
        "you 1d10t, idiot TRA$H": expected_score(8, 4),
        "idiots are idiotic": expected_score(0, 3),
        "dumber than dumbbells": expected_score(1, 3),
        "trash in the trash\ncan": expected_score(2, 5),
        "trash cannot": expected_score(2, 2),
        "just go... away": expected_score(4, 3),
        f"{generate_text(1, 899)} idiot": expected_score(3, 900),
        LONG_TEXT + " idiot" * 5000: expected_score(15_000, 205_000),
    }
    rows = [*enumerate(cases), *EDGE_CASE_ROWS]
    actual = collect_by_document(
        score_toxicity(make_documents_df(spark, rows), LEXICON), "score"
    )
    assert actual == {row: cases.get(row[1], expected_score(0, 0)) for row in rows}


def test_fit_lexicon_learns_stems_of_unknown_insults(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        insults = [
            f"zorgl{rng.choice('aeiou')}{rng.choice('bcdfgkmnp')}" for _ in range(4)
        ]
        return " ".join([generate_text(doc_id, 120), *insults * (doc_id % 5 == 0)])

    docs = make_documents_df(spark, [(n, make_text(n)) for n in range(400)])
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
    ]
    corpus_df = docs.union(make_documents_df(spark, EDGE_CASE_ROWS))
    lexicon = fit_lexicon(corpus_df, make_df(spark, "doc_id toxic", labels))
    flagged_df = score_toxicity(docs.filter("doc_id >= 300"), lexicon).filter(
        "score >= 0.3"
    )
    assert values(flagged_df, "doc_id") == list(range(300, 400, 5))


def test_fit_lexicon_returns_seed_for_single_class_labels(spark):
    labels_df = make_df(spark, "doc_id toxic", [(1, 0), (2, 1)])
    assert (
        fit_lexicon(make_documents_df(spark, [(1, "fine")]), labels_df, LEXICON)
        == LEXICON
    )


def test_seed_lexicon_works_without_labels(spark):
    docs = make_documents_df(spark, [(1, "oh, shut up"), (2, "the trash can is full")])
    assert values(score_toxicity(docs).filter("score >= 0.5"), "doc_id") == [1]
