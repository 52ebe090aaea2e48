"""Fuzzy-match supplier names entered on requisitions to approved suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from stockwright.algorithms.lookups import first_rows, lookup_join
from stockwright.functions.text import normalize_company_name


def _with_signatures(names: DataFrame, column: str) -> DataFrame:
    """Explode each name into hash signatures of itself and its single-character deletions.

    Two names within an edit distance of one always share a signature.
    """
    position = col("_cut")
    variant = concat(left(col(column), position), substr(col(column), position + 2))
    exploded = names.withColumn("_cut", explode(sequence(lit(0), length(column))))
    return exploded.withColumn("signature", xxhash64(variant)).drop("_cut")


def match_supplier_names(requisitions: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Match each entered name to a supplier within one edit, ignoring case and legal form.

    Matches are ranked by Levenshtein distance (``edits``), then supplier input order. Signatures
    are the blocking key, so only names that share one are compared.
    """
    normalized = normalize_company_name(col("vendor_name"))
    entered = (
        requisitions.filter(col("vendor_name").isNotNull())
        .groupBy("vendor_name")
        .agg(count("*").alias("n_rows"))
        .withColumn("typed", normalized)
    )
    approved = suppliers.select(
        "row_seq", "vendor_number", normalized.alias("listed")
    ).dropna()
    approved = first_rows(approved.filter(col("listed") != ""), "listed")
    entered_signatures = _with_signatures(entered.select("typed").distinct(), "typed")
    edit_distance = when(
        col("typed") != "", levenshtein("typed", "listed", threshold=1)
    )
    matches = (
        lookup_join(
            entered_signatures,
            _with_signatures(approved, "listed"),
            "signature",
            "inner",
        )
        .select("typed", edit_distance.alias("edits"), "row_seq", "vendor_number")
        .filter(col("edits") >= 0)
    )
    best_matches = first_rows(matches, "typed", struct("edits", "row_seq"))
    return lookup_join(entered, best_matches, "typed").select(
        "vendor_name", "n_rows", "vendor_number", "edits"
    )
