"""Queries that apply each corpus operator to a full table and return a compact per-row report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    sha2,
    size,
    transform,
)

from stockwright.llm.decontamination import find_contamination
from stockwright.llm.expressions import extract_words
from stockwright.llm.frames import text_or_empty
from stockwright.llm.jaccard_join import jaccard_join
from stockwright.llm.language_id import fit_profiles, identify_languages
from stockwright.llm.packing import pack_documents
from stockwright.llm.quality_rules import QualityLimits, base_rules, check_quality
from stockwright.llm.resharding import read_shards, reshard, row_size
from stockwright.llm.secret_scan import (
    PATTERN_KINDS,
    bootstrap_samples,
    find_secrets,
    fit_secret_model,
)
from stockwright.llm.substring_dedup import remove_repeated_passages
from stockwright.llm.toxicity import fit_lexicon, score_toxicity
from stockwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_block_rules,
    create_site_list,
    generate_weak_labels,
)
from stockwright.storage.workspace import create_temp_dir

TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
# Allowlist and blocklist entries as (verdict, host, path).
LISTED_SITES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by id hash. A null id gives null: neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with 25% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    lexicon = fit_lexicon(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of similar documents."""
    components = jaccard_join(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def balanced_shards(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reshard the table into eight equal shards and return each document's shard and slot."""
    location = location or create_temp_dir(spark, "shards")
    reshard(read_table(spark, data_dir, "documents"), [1] * NUM_SHARDS, location)
    return read_shards(spark, location).select(
        "doc_id",
        row_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern matches, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    model = fit_secret_model(bootstrap_samples(docs))
    return find_secrets(docs, model, whole_assignments=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with numbers and names changed."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "changed_slots"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path or default_tokenizer_path())
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site list, falling back to mined rules."""
    pages = read_table(spark, data_dir, "pages")
    sites = create_site_list(spark, LISTED_SITES)
    return classify_urls(
        pages, sites, mine_block_rules(generate_weak_labels(pages, sites))
    ).select("page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.withColumn("kept", extract_words(col("kept_text"))).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with 20% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    return identify_languages(docs, fit_profiles(docs.filter(~held_out))).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it fails a base rule and whether it passes all rules."""
    limits = QualityLimits()
    checked_df = check_quality(read_table(spark, data_dir, "documents"), limits)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = greatest(
        *base_rules({name: col(name) for name in metric_names}, limits).values()
    )
    return checked_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )
