"""Tests for the CLI, including an end-to-end training and evaluation pipeline."""

import pytest

from tests.support import assert_results_equal
from tunefold.cli import build_parser, main
from tunefold.jobs import JOBS
from tunefold.sources.models import ModelStore


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_pipeline_steps_read_upstream_outputs_from_subset_to_evaluation(
    spark, small_dir, tmp_path
):
    # Later steps get a data directory without training plays, and the last step gets a nonexistent one.
    ids_dir, out_dir = tmp_path / "ids", str(tmp_path)
    ids_dir.mkdir()
    for name in ("user_index", "track_index", "plays_validation", "plays_test"):
        (ids_dir / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    train_cmd = f"train_on_table {ids_dir} --out-dir {out_dir}/models --rank 3 --table {out_dir}"
    steps = [
        f"subset_training_users {small_dir} --out-dir {out_dir} --fraction 0.5",
        f"index_training_plays {ids_dir} --table {out_dir}/training_plays/in_subset=true --out-dir {out_dir}/index",
        f"filter_low_counts {ids_dir} --index-dir {out_dir}/index --out-dir {out_dir}",
        f"log_compress_counts {ids_dir} --index-dir {out_dir}/index --out-dir {out_dir}",
        f"{train_cmd}/filtered_pairs.parquet --family filter",
        f"{train_cmd}/log_pairs.parquet --family log --weight log_count",
        f"evaluate_from_indexed_splits {ids_dir} --models-dir {out_dir}/models --out-dir {out_dir}/held --result {out_dir}/both",
        f"evaluate_models_validation nowhere --models-dir {out_dir}/models --index-dir {out_dir}/held --result {out_dir}/again",
    ]
    assert [main(step.split()) for step in steps] == [0] * len(steps)
    store = ModelStore(spark, f"{out_dir}/models")
    tables = [
        spark.read.parquet(f"{out_dir}/{name}_pairs.parquet")
        for name in ("filtered", "log")
    ]
    assert [store.record(name)["n_pairs"] for name in store.names()] == [
        table.count() for table in tables
    ]
    assert tables[1].count() < JOBS["build_rating_matrix"](spark, small_dir).count()
    all_metrics = spark.read.parquet(f"{out_dir}/both")
    val_metrics = spark.read.parquet(f"{out_dir}/again")
    assert_results_equal(
        all_metrics.filter("split_name = 'validation' AND mean_ap > 0").select(
            val_metrics.columns
        ),
        val_metrics,
    )
