"""Test detection of benchmark items, verbatim or with new slot values. Questions are synthetic."""

from __future__ import annotations

import pytest

from stockwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_document,
    make_documents_df,
    generate_text,
)
from tests.tables import values

QUESTION_TEMPLATE = (
    "{0} walks {3} {4} to the market and then meets {1} near the old bridge."
    " How far has {2} walked when they both return home?"
)
QUESTION_TEXT = QUESTION_TEMPLATE.format("Ann", "Bob", "Ann", 3, "miles")
PLAIN_TEXT = generate_text(1, 40)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEXT),
    (2, PLAIN_TEXT),
    (2, PLAIN_TEXT),
    (3, PLAIN_TEXT),
    (4, "name the deepest lake on earth"),
    (5, "yes or no"),
    (6, "1 1 2 3 5 8 13 21 34 55"),
    (7, None),
    (None, generate_text(2, 20)),
]
CLEAN_RESULT = (False, 0, None, 0.0, 0)
CASES = {
    f"{generate_text(3, 50)} {QUESTION_TEXT} {generate_text(4, 50)}": (
        True,
        1,
        1,
        1.0,
        0,
    ),
    QUESTION_TEXT.upper().replace(" ", "!!\n"): (True, 1, 1, 1.0, 0),
    QUESTION_TEMPLATE.format("Li", "Omar", "Li", "12.5", "km"): (True, 1, 1, 1.0, 5),
    QUESTION_TEMPLATE.format("Bob", "Ann", "Bob", "seven", "miles"): (
        True,
        1,
        1,
        1.0,
        4,
    ),
    QUESTION_TEMPLATE.format("Li", "Omar", "Omar", 4, "km"): CLEAN_RESULT,
    QUESTION_TEMPLATE.format("Li", "Li", "Li", 4, "km"): CLEAN_RESULT,
    QUESTION_TEMPLATE.format("Ann", "Bob", "Kim", 3, "miles"): (True, 1, 1, 18 / 25, 0),
    QUESTION_TEMPLATE.format("Kim", "Bob", "Ann", 3, "miles"): (True, 1, 1, 24 / 25, 0),
    f"{LONG_TEXT} {PLAIN_TEXT}": (True, 2, 2, 1.0, 0),
    " ".join(PLAIN_TEXT.split()[:20] + ["inserted"] + PLAIN_TEXT.split()[20:]): (
        True,
        2,
        2,
        1.0,
        0,
    ),
    " ".join(PLAIN_TEXT.split()[:13]): (True, 2, 2, 13 / 40, 0),
    " ".join(PLAIN_TEXT.split()[:12]): CLEAN_RESULT,
    "Quiz: name the deepest lake on Earth!": (True, 1, 4, 1.0, 0),
    "say yes or no": CLEAN_RESULT,
    "so 1, 1, 2, 3, 5, 8, 13, 21, 34, 55": (True, 1, 6, 1.0, 0),
    "so 7, 7, 8, 9, 10, 11, 12, 13, 14, 15": CLEAN_RESULT,
    generate_text(2, 20): (True, 1, None, 1.0, 0),
}
ROWS = [
    *enumerate(CASES),
    *EDGE_CASE_ROWS,
    (9008, generate_text(2, 20)),
    (None, generate_text(2, 20)),
]


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).toDF("item_id", "text")


@pytest.fixture(scope="module")
def found(spread):
    result = find_contamination(
        make_documents_df(spread, ROWS), make_benchmark_df(spread, BENCHMARK_ITEMS)
    )
    return collect_by_document(
        result, "contaminated", "n_items", "item_id", "coverage", "changed_slots"
    )


@pytest.mark.parametrize("row", ROWS, ids=range(len(ROWS)))
def test_reports_expected_contamination_per_document(found, row):
    assert found[row] == CASES.get(row[1], CLEAN_RESULT)


def test_detects_slot_heavy_items_with_substituted_values(spark):
    def format_range(start, count):
        return " ".join(map(str, range(start, start + count)))

    weights_template = "{} has {} kg, {} has {} kg and {} has {} kg. How many kg?"
    items = [
        "Convert 5 km to miles",
        weights_template.format("Tom", 3, "Ann", 5, "Bob", 7),
        f"sort these {format_range(0, 30)} by size",
        f"the mean of {format_range(0, 12)}",
    ]
    cases = {
        f"{generate_text(3, 20)} Convert 12 kg to pounds {generate_text(4, 20)}": (
            True,
            1,
            0,
            1.0,
            3,
        ),
        "Convert 12 kg or pounds": CLEAN_RESULT,
        weights_template.format("Li", 4, "Omar", 6, "Kim", 9): (True, 1, 1, 1.0, 6),
        f"so 1 2 {weights_template.format('Li', 4, 'Omar', 6, 'Kim', 9)} 19 in all": (
            True,
            1,
            1,
            1.0,
            6,
        ),
        weights_template.format("Li", 4, "Li", 6, "Li", 9): CLEAN_RESULT,
        f"now sort these {format_range(100, 30)} by size please": (True, 1, 2, 1.0, 30),
        f"add these {format_range(100, 30)} by hand": CLEAN_RESULT,
        f"find the mean of {format_range(100, 12)} please": (True, 1, 3, 1.0, 12),
        f"the sum of {format_range(100, 12)}": CLEAN_RESULT,
        format_range(100, 50): CLEAN_RESULT,
    }
    docs = make_documents_df(spark, enumerate(cases))
    result = find_contamination(docs, make_benchmark_df(spark, enumerate(items)))
    actual = collect_by_document(
        result, "contaminated", "n_items", "item_id", "coverage", "changed_slots"
    )
    assert {text: detection for (_, text), detection in actual.items()} == cases


def test_drops_only_contaminated_rows(spark):
    decontaminated = drop_contaminated(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    clean_rows = [
        row for row in ROWS if CASES.get(row[1], CLEAN_RESULT) == CLEAN_RESULT
    ]
    assert values(decontaminated) == values(make_documents_df(spark, clean_rows))


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        make_documents_df(spark, [(1, QUESTION_TEXT)]), make_benchmark_df(spark, [])
    )
    assert values(result, "contaminated") == [False]
