"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re

import pyarrow.parquet as pq
import pytest
from parcelback.operators.updates import compute_history_changes
from parcelback.plans import audits, evaluation, history, profiling
from parcelback.plans.features import feature_table
from parcelback.plans.inputs import Exports
from parcelback.sources.sinks import write_table
from parcelback.sources.workspace import materialize
from tests.support import LARGE_INPUT_SETTINGS, get_physical_plan, settings


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, tiny_dir):
    plan = get_physical_plan(profiling.test_slice_stats(spark, tiny_dir))
    assert "GreaterThanOrEqual(order_create_date,2025-10-01)" in plan
    assert "LessThan(order_create_date,2025-10-11)" in plan
    assert "buyer_terminal" not in plan


def test_all_history_windows_share_one_scan_and_one_sort(spark, tiny_dir):
    plan = get_physical_plan(
        history.build_daily_entity_history(Exports(spark, tiny_dir).history_lines())
    )
    assert [
        count_plan_nodes(plan, name)
        for name in ("Scan parquet", "Exchange", "Sort", "Window")
    ] == [1, 3, 1, 1]


def test_feature_table_uses_four_sort_merge_joins(spark, tiny_dir):
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan = get_physical_plan(feature_table(Exports(spark, tiny_dir)))
    # Broadcast joins: three summary tables, plus two codebooks joined once to pack and once to unpack.
    assert (
        count_plan_nodes(plan, "SortMergeJoin"),
        count_plan_nodes(plan, "BroadcastHashJoin"),
    ) == (4, 3 + 2 * 2)
    shuffle_inputs = " ".join(
        re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    )
    assert "order_price#" in shuffle_inputs
    assert not re.search(
        r"\b(category_name|microcat_name|city|delivery_service|split)#", shuffle_inputs
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.score_curve,
        evaluation.holdout_metrics,
        audits.join_coverage,
        history.history_with_label_lag,
    ],
)
def test_plan_has_no_single_partition_or_broadcast(spark, tiny_dir, job):
    assert not re.search(
        "SinglePartition|Broadcast|CartesianProduct|Python",
        get_physical_plan(job(spark, tiny_dir)),
    )


def test_history_update_filters_to_affected_ids_before_first_shuffle(spark, tiny_dir):
    lines_df = materialize(Exports(spark, tiny_dir).history_lines())
    history_df = materialize(history.build_daily_entity_history(lines_df))
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan_tree = get_physical_plan(
            compute_history_changes(history_df, lines_df, lines_df.limit(3))
        ).split("\n\n")[0]
    pre_shuffle_nodes = plan_tree[: plan_tree.index("Generate")].rsplit(
        "- Exchange", 1
    )[1]
    assert "BroadcastHashJoin LeftSemi" in pre_shuffle_nodes


def test_row_group_size_is_configurable(spark, tmp_path):
    write_table(
        spark.range(200_000, numPartitions=1).selectExpr("xxhash64(id) AS x"),
        f"{tmp_path}/t",
        256 << 10,
    )
    (part_file,) = tmp_path.glob("t/*.parquet")
    assert pq.ParquetFile(part_file).num_row_groups > 3
