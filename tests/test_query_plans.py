"""Regression tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockwright import InputFolder, buy_lines
from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.similarity import (
    build_connectivity_edges,
    similarity_join,
    similarity_self_join,
)
from stockwright.catalog import get_query_registry
from stockwright.settings import REPORT_SETTINGS
from stockwright.sources.deliveries import (
    select_latest_files,
    read_deliveries,
    repartition_files,
)
from tests.tables import make_df, values


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "request_line_records",
        "reservation_pegging",
        "supplier_name_match",
        "top_suppliers",
    ],
)
def test_avoids_python_udfs_cross_joins_and_single_partition_shuffles(
    spread, small_dir, explain, name
):
    plan = explain(get_query_registry()[name](spread, small_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    # Allow SinglePartition only for a global sum, where each upstream task sends one partial sum.
    assert not re.search(
        r"SinglePartition(?!.*\n.*keys=\[\], functions=\[partial_sum)", plan
    )


def test_unused_columns_and_tables_are_pruned(spark, small_dir, explain):
    plan = explain(
        get_query_registry()["coverage_trace"](spark, small_dir), "formatted"
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "material:string",
        "row_seq:bigint,material:string",
        "row_seq:bigint,material:string,requested_qty:string",
        "material:string,unrestricted_stock:string",
        "material:string,open_qty:string",
    }


def test_material_filter_is_pushed_down(spark, small_dir, explain):
    plan = explain(
        get_query_registry()["clean_requisitions"](spark, small_dir), "formatted"
    )
    assert re.search(r"PushedFilters: .*Not\(In\(material", plan)


def test_profile_joins_add_no_extra_shuffles(spread, small_dir, explain):
    df = get_query_registry()["buy_list"](spread, small_dir)
    df.collect()
    shuffle_stage_pattern = (
        r"ShuffleQueryStage.*\n.*- Exchange hashpartitioning.*plan_id=(\d+)"
    )
    shuffles = set(re.findall(shuffle_stage_pattern, explain(df)))
    # One shuffle for each of the seven table summaries, plus one for each side of the final join.
    assert len(shuffles) == 9


@pytest.mark.parametrize("name", ["consolidated_plan", "buy_list"])
def test_leading_sort_key_is_a_hash_not_material_code(spread, folder_of, explain, name):
    plan = explain(get_query_registry()[name](spread, folder_of().path))
    assert set(re.findall(r"- Sort \[(\w+)#", plan)) == {"_digest", "_hash"}


def test_aqe_skew_join_applies_to_chained_aggregate_lookups(spark, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key_expr = "if(id % 2 = 0, 0, id % 999) AS key"
    skewed_df = session.range(200_000, numPartitions=8).selectExpr("id", key_expr)
    counts_df, max_ids_df = [
        skewed_df.groupBy("key").agg(agg_expr) for agg_expr in (count("*"), F.max("id"))
    ]
    joined_df = lookup_join(lookup_join(skewed_df, counts_df, "key"), max_ids_df, "key")
    assert joined_df.toArrow().num_rows == 200_000
    assert explain(joined_df).count("skew=true") == 2


def test_descriptions_are_not_broadcast_despite_small_size_estimate(
    spark, folder_of, explain
):
    descriptions = {"A": "a b c d", "B": "d c b a", "C": "a b c d e"}
    master_rows = [
        {"material": code, "description": text} for code, text in descriptions.items()
    ]
    pairs_df = get_query_registry()["similar_materials"](
        spark, folder_of(material_master=master_rows).path
    )
    assert "Broadcast" not in explain(pairs_df)
    assert values(pairs_df) == [("A", "B", 1.0), ("A", "C", 0.8), ("B", "C", 0.8)]


def test_token_sets_are_not_broadcast_despite_small_size_estimate(spark, explain):
    token_sets_df = make_df(spark, "wording", [("a b c d",), ("a b c d e f g h i",)])
    for pairs_df in (
        similarity_self_join(token_sets_df),
        similarity_join(token_sets_df, token_sets_df),
        build_connectivity_edges(token_sets_df),
    ):
        assert "Broadcast" not in explain(pairs_df)


def test_file_content_is_shuffled_once(spread, small_dir, explain):
    plan = explain(
        repartition_files(select_latest_files(read_deliveries(spread, small_dir))),
        "formatted",
    )
    assert len(re.findall(r"\) Exchange\nInput .*file_bytes", plan)) == 1


def test_building_a_plan_triggers_no_spark_jobs(spark, small_dir):
    inputs = InputFolder(spark, small_dir).plan_inputs()
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "building")
    buy_lines(inputs, REPORT_SETTINGS)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("building")


@pytest.mark.parametrize("name", ["audit_preview", "request_line_records"])
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, explain, name):
    df = get_query_registry()[name](spark, small_dir)
    df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert max(map(int, method_sizes)) < 8000
