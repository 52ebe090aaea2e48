"""Test every operator and pipeline stage with empty input and column name collisions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES
from stockwright.llm.decontamination import find_contamination
from stockwright.llm.jaccard_join import jaccard_join
from stockwright.llm.language_id import fit_profiles, identify_languages
from stockwright.llm.quality_rules import check_quality
from stockwright.llm.queries import LISTED_SITES, read_table
from stockwright.llm.resharding import read_shards, reshard
from stockwright.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    fit_secret_model,
)
from stockwright.llm.substring_dedup import remove_repeated_passages
from stockwright.llm.toxicity import fit_lexicon, score_toxicity
from stockwright.llm.url_filter import (
    classify_urls,
    mine_block_rules,
    create_site_list,
    generate_weak_labels,
)
from stockwright.storage.workspace import staged, create_temp_dir
from tests.llm.corpora import make_documents_df, generate_text

# Input columns named like internal columns must be preserved; those named like outputs may be overwritten.
INTERNAL_COLUMNS = (
    "key record split_words place file routes first tokens digest _metadata a.b".split()
)
OUTPUT_COLUMNS = """
    score kept n_words rejected_by secrets contaminated item_id n_shingles component_id n_removed
    kept_text lang_pred shard slot host rule verdict confidence ids length
""".split()


def _run_resharding(spark, docs, _):
    output_dir = create_temp_dir(spark, "shards")
    reshard(staged(docs, "input"), [1, 1], output_dir)
    return read_shards(spark, output_dir)


def _run_url_filter(spark, docs, _):
    sites = create_site_list(spark, LISTED_SITES)
    return classify_urls(
        docs, sites, mine_block_rules(generate_weak_labels(docs, sites))
    )


STEPS = {
    "toxicity": lambda _, docs, __: score_toxicity(docs, fit_lexicon(docs, docs)),
    "jaccard_join": lambda _, docs, __: jaccard_join(docs),
    "resharding": _run_resharding,
    "secret_scan": lambda _, docs, __: find_secrets(
        docs, fit_secret_model(bootstrap_samples(docs))
    ),
    "decontamination": lambda spark, docs, folder: find_contamination(
        docs, read_table(spark, folder, "benchmark")
    ),
    "url_filter": _run_url_filter,
    "substring_dedup": lambda _, docs, __: remove_repeated_passages(docs),
    "language_id": lambda _, docs, __: identify_languages(docs, fit_profiles(docs)),
    "quality_rules": lambda _, docs, __: check_quality(docs),
    **{f"{name} stage": stage for name, stage in STAGES},
}


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir):
    """Run the selected test cases concurrently, since a single small job leaves cores idle."""

    def run_step(step: str, size: int):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        extra_columns = dict.fromkeys(
            [*INTERNAL_COLUMNS, *OUTPUT_COLUMNS, "lang", "url"], lit("own")
        )
        docs = make_documents_df(
            session, [(n, generate_text(n, 30)) for n in range(size)], partitions=1
        )
        docs = docs.withColumns({**extra_columns, "toxic": col("doc_id")})
        return docs.toArrow(), STEPS[step](session, docs, small_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(run_step, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("size", [0, 2])
@pytest.mark.parametrize("step", STEPS)
def test_preserves_rows_and_passthrough_columns(request, outcomes, step, size):
    docs, result = outcomes[request.node.name].result()
    assert len(result) == size
    assert len(set(result.column_names)) == len(result.column_names)
    if step != "packing stage":
        assert (
            result.select(INTERNAL_COLUMNS).to_pylist()
            == docs.select(INTERNAL_COLUMNS).to_pylist()
        )
    if step.endswith("stage") and step != "packing stage":
        assert result.column_names == docs.column_names
        assert (
            result.sort_by("doc_id").to_pylist() == docs.sort_by("doc_id").to_pylist()
        )
