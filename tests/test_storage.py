"""Tests for input validation, overwrite protection and recovery from interrupted writes."""

from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALSModel

from tests.dense import select
from tests.support import assert_results_equal, to_sorted_rows
from tests.tables import LEGACY_MODELS, write_tables
from tunefold.errors import ModelNotFoundError, TunefoldError
from tunefold.plans.diagnostics import audit_saved_models
from tunefold.plans.migration import export_saved_models, import_mllib_models
from tunefold.plans.serving import publish_recommendations
from tunefold.plans.staged import evaluate_from_indexed_splits
from tunefold.runtime import create_small_df
from tunefold.sources import files, versioned
from tunefold.sources.dataset import Dataset, scan_interactions
from tunefold.sources.models import ModelStore
from tunefold.sources.scratch import resolve_output_folder
from tunefold.sources.versioned import ChangeSet, VersionedTables


def stop(*_):
    raise KeyboardInterrupt


def test_scan_renames_columns_and_upcasts_integers(spark, tmp_path):
    path = tmp_path / "plays.parquet"
    pq.write_table(
        pa.table(
            {
                "n": pa.array([2], pa.int32()),
                "extra": [0],
                "user_id": ["U"],
                "song": ["T"],
            }
        ),
        path,
    )
    plays = scan_interactions(spark, str(path), {"song": "track_id", "n": "count"})
    assert_results_equal(
        plays, pa.table({"user_id": ["U"], "track_id": ["T"], "count": [2]})
    )


def test_output_defaults_to_unique_folder_under_checkpoint_dir(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_default_output_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(TunefoldError, match="spark.checkpoint.dir"):
        resolve_output_folder(cluster_session, None)


def test_rejects_partially_written_and_wrong_rank_models(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data = Dataset(spark, awkward_dir)
    store = ModelStore(spark, str(tmp_path))
    spec = data.model_specs[0]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish", stop)
        store.save(spec, data.models([spec.name]), awkward_dir)
    for operation in (store.load, store.put_in_service):
        with pytest.raises(ModelNotFoundError):
            operation(spec.name)

    store.save(replace(spec, rank=spec.rank + 1), data.models([spec.name]), awkward_dir)
    with pytest.raises(PySparkException, match="does not have the model's rank"):
        store.load(spec.name).tracks.collect()


def test_audit_reports_dictionary_and_rank_mismatches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        saved_models=[("model", "plain", 0, 1, 2)],
        user_index=[("a", 0), ("b", 1), ("c", 2)],
        user_factors=[(0, "model", [1, 2, 3]), (9, "model", [1, 2])],
    )
    assert to_sorted_rows(audit_saved_models(spark, data_dir)) == [
        ("model", "track", True, 0, 0, 0, 0),
        ("model", "user", True, 2, 1, 1, 2),
    ]


def test_serving_table_is_replaced_atomically(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def read_serving_table():
        return VersionedTables(spark, str(tmp_path)).read("recommendations")

    first = publish_recommendations(spark, awkward_dir, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish", stop)
        publish_recommendations(spark, awkward_dir, str(tmp_path), k=2)
    assert_results_equal(read_serving_table(), first)
    publish_recommendations(spark, awkward_dir, str(tmp_path), k=3)
    assert_results_equal(read_serving_table(), first.filter("list_position <= 3"))


def test_upsert_keeps_latest_value_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_UPSERT_PARTS", 3)
    tables = VersionedTables(spark, str(tmp_path), keys={"table": ["key"]})
    expected = {}
    for version, keys in enumerate(["abc", "b", "bd", "a", "", "ae"]):
        expected |= dict.fromkeys(keys, version)
        updates = create_small_df(
            spark, [(key, version) for key in keys], "key string, version int"
        )
        tables.commit(ChangeSet(upsert={"table": updates}))
        assert to_sorted_rows(
            VersionedTables(spark, str(tmp_path)).read("table")
        ) == sorted(expected.items())


def test_import_quarantines_corrupt_mllib_models_with_reason(
    spark, awkward_dir, tmp_path
):
    import_mllib_models(spark, awkward_dir, str(tmp_path))
    reasons = dict(spark.read.parquet(str(tmp_path / "set_aside.parquet")).collect())
    assert reasons == {
        folder: reason for folder, (*_, reason) in LEGACY_MODELS.items() if reason
    }
    assert ModelStore(spark, str(tmp_path)).names() == [
        "als_0_40_2",
        "log_als_0.50_1_1",
    ]


def test_exported_model_loads_and_recommends_in_mllib(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        saved_models=[("small", "plain", 0, 1, 2)],
        user_index=[("a", 2**40), ("b", -5)],
        track_index=[("x", 0), ("y", 1)],
        user_factors=[(2**40, "small", [1, 2]), (7, "small", [0, 1])],
        track_factors=[(0, "small", [1, 0]), (1, "small", [0, 1])],
    )
    export_saved_models(spark, data_dir, str(tmp_path / "out"))
    model = ALSModel.load(str(tmp_path / "out/small.model"))
    assert model.rank == 2 and model.recommendForAllUsers(2).collect() == [
        (1, [(1, 2.0), (0, 1.0)])
    ]
    assert model.transform(
        create_small_df(spark, [(1, 1), (0, 1)], "u_id int, t_id int")
    ).collect() == [(1, 1, 2.0)]
    assert [
        row.id
        for row in spark.read.parquet(str(tmp_path / "out/set_aside.parquet")).collect()
    ] == [7]
