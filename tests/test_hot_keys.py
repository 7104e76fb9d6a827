"""Tests for data skew: with a hot key, results stay exact and work is distributed across tasks."""

import pytest
from pyspark.sql import functions as F

from docshelf.operators.joins import broadcast_if_small, join_lookup
from docshelf.operators.ranking import rank_within_groups, top_per_group
from docshelf.operators.versions import audit_writes
from docshelf.sources.table import Layout, Table
from tests.helpers import make_df, get_physical_plan, collect_sorted, settings

# Lower the thresholds so that Spark treats a few thousand rows as a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    key_expr = "if(id % 3 = 0, 'hot', string(id % 1000)) AS key"
    return spark.range(30_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_with_aggregate_splits_skewed_partition(spark, skewed, how):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_join_keys_do_not_match(spark):
    df = make_df(spark, "a STRING, b STRING", [("x", None), ("x", "y")])
    assert collect_sorted(join_lookup(df, df, ["a", "b"])) == [("x", "y")]
    assert collect_sorted(join_lookup(df, df, ["a", "b"], "left_anti")) == [("x", None)]


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, skewed, max_rows, broadcast):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = skewed.join(broadcast_if_small(spark.range(10), max_rows), "id")
        assert len(joined_df.collect()) == 10
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast


def test_top_per_group_applies_small_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["key"], ["id"], 5, "place"))
    assert "5, Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("limit", [999, 1000, 4000])
def test_top_per_group_returns_complete_results_for_large_limit(skewed, limit):
    hot_df = top_per_group(skewed, ["key"], ["id"], limit, "place").where("key = 'hot'")
    assert sorted(collect_sorted(hot_df, "place", "id")) == [
        (i + 1, 3 * i) for i in range(limit)
    ]


def test_ranks_match_row_number_across_range_partitions(spark, skewed):
    with settings(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        ranked_df = rank_within_groups(skewed, ["key"], [F.desc("id")], "place")
        actual = collect_sorted(ranked_df, "id", "place")
    row_number_expr = "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    assert actual == collect_sorted(skewed.selectExpr("id", row_number_expr))


def test_audit_writes_handles_identical_arrival_times_across_slices(spark, skewed):
    changes_df = skewed.selectExpr(
        "id AS change_id",
        "timestamp_ntz'2025-07-01' AS received_at",
        "'north' AS writer_region",
        "'saws' AS category_name",
        "key AS id",
        "pmod(hash(id), 50) + id DIV 1000 AS _ts",
        "'tag' AS _etag",
    )
    max_ts_by_key, expected = {}, {}
    for change_id, key, ts in sorted(
        collect_sorted(changes_df, "change_id", "id", "_ts")
    ):
        max_ts = max_ts_by_key.get(key, ts)
        outcome = "replaced" if ts > max_ts else "lost" if ts < max_ts else "repeat"
        expected[change_id] = outcome if key in max_ts_by_key else "created"
        max_ts_by_key[key] = max(max_ts, ts)
    with settings(spark, LARGE_TABLE_CONF):
        audit_df = audit_writes(changes_df.limit(0), changes_df, slice_writes=100)
        assert sorted(collect_sorted(audit_df, "change_id", "outcome")) == list(
            expected.items()
        )


def test_small_lookup_does_not_shuffle_table_after_large_upsert(
    spark, skewed, tmp_path
):
    table = Table.create(
        spark, str(tmp_path), skewed.schema, ["key", "id"], Layout("key")
    )
    table.append(skewed)
    table.upsert(skewed)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        matched_df = table.read_matching(
            make_df(spark, "key STRING, id BIGINT", [("hot", 3)])
        )
        plan_above_scan = get_physical_plan(matched_df).split("FileScan")[0]
        assert matched_df.collect() == [(3, "hot")]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_skewed_bucket_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = Table.create(
        spark, str(tmp_path), skewed.schema, ["key", "id"], Layout("key")
    )
    with settings(spark, LARGE_TABLE_CONF):
        table.append(skewed)
    rows_per_file = (
        table.read_partition("hot").groupBy(F.input_file_name()).count().collect()
    )
    assert sum(count for _, count in rows_per_file) == 10_000
    assert max(count for _, count in rows_per_file) <= 2500
    assert len({path.rsplit("/", 2)[0] for path, _ in rows_per_file}) == 1
