"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.support import SHUFFLE_ONLY_CONF, override_spark_conf
from tests.tables import write_tables
from tunefold.limits import HOT_KEY_ROWS, MAX_LOOKUP_BYTES
from tunefold.plans import diagnostics, preparation, serving, updating

SHUFFLE_NO_SKEW_CONF = SHUFFLE_ONLY_CONF | {
    HOT_KEY_ROWS.setting: str(HOT_KEY_ROWS.default)
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        diagnostics.expected_percentile_rank,
        diagnostics.model_list_agreement,
        diagnostics.saved_model_loss,
        serving.recommend_with_fallback,
        serving.similar_tracks,
        serving.sort_scored_pairs,
        serving.track_audiences,
        updating.fold_in_new_tracks,
    ],
)
def test_plan_has_no_cross_join_global_window_or_row_wise_python_udf(
    spark, awkward_dir, either_plan, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


@pytest.mark.parametrize("job", [serving.recommend_unheard_tracks])
def test_large_tables_are_not_broadcast(spark, awkward_dir, plan_of, job):
    with override_spark_conf(spark, SHUFFLE_NO_SKEW_CONF):
        plan = plan_of(job(spark, awkward_dir))
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan
    assert all(
        "LocalTableScan" in source
        for source in re.findall(r"BroadcastExchange.*\n(.*)", plan)
    )


@pytest.mark.parametrize(
    ("n_users", "shuffles"), [(10, ["u_id"]), (20_000, ["user_id", "user_id"])]
)
def test_count_filter_is_pushed_down_and_plays_are_shuffled_once(
    spark, tmp_path, plan_of, n_users, shuffles
):
    users = [(f"U{i}", i) for i in range(n_users)]
    plays = [(user, "T", 1) for user, _ in users]
    data_dir = write_tables(
        tmp_path, plays_train=plays, user_index=users, track_index=[("T", 0)]
    )
    with override_spark_conf(
        spark, SHUFFLE_NO_SKEW_CONF | {MAX_LOOKUP_BYTES.setting: "10000"}
    ):
        plan = plan_of(preparation.build_rating_matrix(spark, data_dir))
    assert "GreaterThan(count,0)" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == shuffles


def test_unused_columns_are_pruned_and_model_filter_is_pushed_down(
    spark, small_dir, plan_of
):
    assert "count:bigint" not in plan_of(preparation.truth_sets(spark, small_dir))
    assert "EqualTo(model_name,als_0_40_21)" in plan_of(
        serving.recommend_top_500(spark, small_dir)
    )
