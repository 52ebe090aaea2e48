"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from stockwright.llm.jaccard_join import (
    SimilarityConfig,
    choose_required_matches,
    drop_near_duplicates,
    jaccard_join,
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
from tests.tables import values

SMALL_TILES = SimilarityConfig(tile_sets=8)


def corpus() -> list:
    rng = random.Random(0)
    cluster_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    shared_prefix = generate_text(3, 80)
    threshold_text = generate_text(4, 8)
    texts = [replace_words(cluster_text, seed, rng.randrange(6)) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{shared_prefix} {generate_text(seed, rng.randrange(30))}"
        for seed in range(100, 130)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(60)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *zip(
            range(500, 503),
            [threshold_text, threshold_text.rsplit(" ", 1)[0], generate_text(5, 7)],
        ),
        *zip(range(600, 605), ["One two", " ONE\n\ttwo ", "one two three", "É", "é"]),
        (700, replace_words(LONG_TEXT, 0, 2000)),
        (9500, replace_words(generate_text(903, 60), 0, 1)),
        (9501, generate_text(904, 40) + " more"),
        (None, generate_text(907, 30)),
    ]


def brute_force_jaccard_join(rows: list, similarity: SimilarityConfig) -> dict:
    def extract_shingles(text):
        tokens = [w.encode().lower() for w in words(text)]
        width = similarity.shingle_words
        return {
            tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
        } - {()}

    shingles = {row: extract_shingles(row[1]) for row in rows}
    components, degrees = {row: {row} for row in shingles}, dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    component_ids = {
        row: min({i for i, _ in components[row]} - {None}, default=None)
        for row in shingles
    }
    return {
        row: (len(shingles[row]), component_ids[row], degrees[row]) for row in shingles
    }


@pytest.mark.parametrize(
    "similarity", [SMALL_TILES, SimilarityConfig(shingle_words=3, percent=50)]
)
def test_components_and_link_counts_match_brute_force(spread, similarity):
    rows = corpus()
    result = jaccard_join(make_documents_df(spread, rows), similarity)
    actual = collect_by_document(result, "n_shingles", "component_id", "n_links")
    assert actual == brute_force_jaccard_join(rows, similarity)
    component_ids = {
        doc_id: component_id for (doc_id, _), (_, component_id, _) in actual.items()
    }
    assert [component_ids[i] for i in (501, 601, 602, 604, 9003)] == [
        500,
        600,
        602,
        604,
        9003,
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    rows = corpus()
    expected = [
        row
        for row, result in brute_force_jaccard_join(rows, SMALL_TILES).items()
        if result[1] == row[0]
    ]
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows), SMALL_TILES)
    assert values(deduplicated) == values(make_documents_df(spark, expected))


def test_prefix_extends_while_next_shingle_is_rare(spark):
    def get_required_matches(*doc_frequencies):
        return choose_required_matches(
            lit(list(doc_frequencies)), lit(2), lit(100), lit(4)
        )

    match_counts = [
        get_required_matches(3, 3, 3, 900, 900, 900),
        get_required_matches(3, 3, 3, 4, 900, 900),
        get_required_matches(*[3] * 6),
    ]
    assert tuple(spark.range(1).select(*match_counts).first()) == (1, 2, 4)
