"""Tests for transfer plan optimality and resharding round trips."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given
from hypothesis import strategies as st

from stockwright.llm.resharding import read_shards, reshard, row_size
from stockwright.llm.transfers import Transfer, plan_transfers
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.tables import values

AMOUNTS = st.lists(st.integers(0, 50), max_size=7)
SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def make_parquet_table(spark, folder, *rows_per_file):
    folder.mkdir()
    for index, rows in enumerate(rows_per_file):
        records = [dict(zip(SCHEMA.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMA), folder / f"{index} 100%+[a].parquet"
        )
    return spark.read.parquet(str(folder))


def get_shard_sizes(sharded_df) -> list[int]:
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in values(sharded_df.select("shard", "slot", row_size())):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return [sizes[shard] for shard in range(max(sizes) + 1)]


@given(AMOUNTS, AMOUNTS, st.lists(st.sampled_from("ab"), min_size=7, max_size=7))
def test_plan_minimizes_cross_shard_and_cross_zone_transfers(sizes, capacities, zones):
    assume(sum(sizes) <= sum(capacities))
    plan = plan_transfers(dict(enumerate(sizes)), capacities, dict(enumerate(zones)))
    assert [
        sum(t.size for t in plan if t.old == old) for old in range(len(sizes))
    ] == sizes
    assert all(
        sum(t.size for t in plan if t.new == n) <= capacity
        for n, capacity in enumerate(capacities)
    )
    for locations in (range(7), zones):
        surplus = Counter()
        for sign, amounts in ((1, sizes), (-1, capacities)):
            for shard, amount in enumerate(amounts):
                surplus[locations[shard]] += sign * amount
        assert (
            sum(t.size for t in plan if locations[t.old] != locations[t.new])
            == (+surplus).total()
        )


def test_plan_scales_to_many_shards_and_rejects_insufficient_capacity():
    plan = plan_transfers(dict.fromkeys(range(4000), 5), [4] * 5000)
    assert sum(t.size for t in plan if t.old != t.new) == 4000
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers({0: 5}, [4])


def test_splits_skewed_group_and_sizes_shards_by_capacity(spark, tmp_path):
    rows = [(n, generate_text(n if n % 2 else 0, 20)) for n in range(3000)]
    input_df = make_parquet_table(spark, tmp_path / "in", rows[:2400], rows[2400:])
    reshard(input_df, [1, 1, 0, 2], f"{tmp_path}/out")
    sharded_df = read_shards(spark, f"{tmp_path}/out")
    assert values(sharded_df, "doc_id", "text") == rows
    sizes = get_shard_sizes(sharded_df)
    assert [size / sum(sizes) for size in sizes] == pytest.approx(
        [0.25, 0.25, 0, 0.5], abs=0.002
    )


def test_files_without_moved_rows_are_not_rewritten(spark, tmp_path):
    rows_per_file = [
        [(n, f"{n:09}") for n in range(start, start + 100)]
        for start in range(0, 400, 100)
    ]
    input_df = make_parquet_table(spark, tmp_path / "in", *rows_per_file)
    plan = reshard(
        input_df, [3, 2, 3], f"{tmp_path}/out", lambda file: int("/in/3" in file)
    )
    assert plan == [Transfer(0, 0, 1500), Transfer(0, 2, 1500), Transfer(1, 1, 1000)]
    unchanged_df = spark.read.parquet(f"{tmp_path}/out/manifest").filter(
        "NOT rewritten"
    )
    assert [file.rpartition("/")[2][0] for file in values(unchanged_df, "file")] == [
        "0",
        "3",
    ]
    assert get_shard_sizes(read_shards(spark, f"{tmp_path}/out")) == [1500, 1000, 1500]


def test_edge_case_rows_are_assigned_exactly_once(spark, tmp_path):
    input_df = make_parquet_table(spark, tmp_path / "in", EDGE_CASE_ROWS, [])
    reshard(input_df, [1, 1], f"{tmp_path}/out")
    sharded_df = read_shards(spark, f"{tmp_path}/out")
    assert values(sharded_df, "doc_id", "text") == values(input_df)
    assert sum(get_shard_sizes(sharded_df)) == sum(
        len((text or "").encode()) + 1 for _, text in EDGE_CASE_ROWS
    )
