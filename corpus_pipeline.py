"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns. See each stage's operator for how it handles nulls,
duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from stockwright.llm.decontamination import drop_contaminated
from stockwright.llm.frames import run_phase
from stockwright.llm.jaccard_join import drop_near_duplicates
from stockwright.llm.packing import pack_documents
from stockwright.llm.quality_rules import drop_low_quality
from stockwright.llm.queries import default_tokenizer_path, read_table
from stockwright.llm.secret_scan import (
    bootstrap_samples,
    fit_secret_model,
    redact_secrets,
)
from stockwright.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present. Keeps all rows."""
    redacted = redact_secrets(docs, fit_secret_model(bootstrap_samples(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences: one row per chunk, with its ids and a checksum."""
    return pack_documents(docs, default_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def _run_through_stage(spark: SparkSession, sf_dir: str, last: int) -> DataFrame:
    """Run stages 0 through ``last``, deleting each intermediate table once the next is written."""
    name, stage = STAGES[last]
    if last == 0:
        return stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return stage(
        spark,
        run_phase(f"before-{name}", _run_through_stage, spark, sf_dir, last - 1),
        sf_dir,
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing intermediate results to Parquet."""
    return _run_through_stage(spark, sf_dir, len(STAGES) - 1)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet table for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
