"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

SYLLABLES = "ba de fo gu hi ka mo ne pu ra se to vu wa".split()


def generate_text(seed: int, n_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    """Generate random pseudowords, varied enough to avoid accidental n-gram matches."""
    rng, syllables = random.Random(seed), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_by_document(df: DataFrame, *columns: str) -> dict[Row, object]:
    """Collect ``columns`` keyed by ``(doc_id, text)``. Duplicate keys must have equal values."""
    values_by_doc = {}
    for doc_id, text, *column_values in df.select("doc_id", "text", *columns).collect():
        value = column_values[0] if len(column_values) == 1 else tuple(column_values)
        assert values_by_doc.setdefault((doc_id, text), value) == value
    return values_by_doc


LONG_TEXT = generate_text(900, 200_000)

# Nulls, blanks, unusual whitespace and scripts, a very long text, and duplicate ids and rows.
EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "no\xa0break\u2003space\x85and\x1cnul\x00 stay within words"),
    (9005, "😀 𝒳 İstanbul ΣΟΦΟΣ 漢字 e\u0301 ǅ"),
    (9006, LONG_TEXT),
    (9007, generate_text(901, 40)),
    (9007, generate_text(901, 40)),
    (9008, generate_text(902, 40)),
    (9008, generate_text(903, 60)),
    (None, generate_text(904, 40)),
    (None, None),
    (-(2**63), generate_text(905, 40)),
    (2**63 - 1, generate_text(906, 40)),
]
