"""Tests that per-task memory, shuffles and stored data stay bounded as the input grows."""

import os
import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_results_equal, override_spark_conf
from tests.tables import write_tables
from tunefold.functions.batches import split_batches, coalesce_batches
from tunefold.functions.batches import matrix_to_list_array as list_column
from tunefold.limits import (
    HOT_KEY_ROWS,
    MAX_LOOKUP_BYTES,
    MAX_BROADCAST_VECTOR_BYTES,
    TASK_ROWS,
)
from tunefold.model import ModelSpec
from tunefold.operators import least_squares
from tunefold.operators.alternation import ALSSolver
from tunefold.operators.blocks import score_broadcast, broadcast_vectors
from tunefold.operators.co_listening import (
    recommend_by_neighbours,
    compute_track_neighbours,
)
from tunefold.operators.joins import lookup_join
from tunefold.operators.matrix import RatingMatrix
from tunefold.operators.ratings import (
    build_observed_pairs,
    sum_counts_by_user,
    sum_counts,
)
from tunefold.operators.top_k import recommend_top_k, compute_top_k_entries
from tunefold.plans import diagnostics, preparation, serving, tastes
from tunefold.sources.dataset import Dataset
from tunefold.sources.scratch import stored
from tunefold.sources.versioned import ChangeSet, VersionedTables

MODEL, N_USERS, N_TRACKS = "als_0_40_21", 300, 30

# Disable broadcast joins, include every row in samples, and target 100 rows per task.
SMALL_TASKS_CONF = {
    MAX_LOOKUP_BYTES.setting: "0",
    HOT_KEY_ROWS.setting: "200",
    TASK_ROWS.setting: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def eight_cores(monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)


@pytest.fixture
def shuffles_of(capsys):
    """Return a function listing the keys and partition count of each shuffle in a plan, last shuffle first."""

    def get_shuffles(df) -> list[tuple[str, int]]:
        df.explain()
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        return [
            (keys, int(n))
            for keys, n in re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan)
        ]

    return get_shuffles


@pytest.fixture(scope="module")
def plays_dir(tmp_path_factory) -> str:
    """Write a dataset with 3,000 distinct user-track pairs."""
    rng = np.random.default_rng(0)
    plays = [
        (f"U{u}", f"T{t}", 1 + (u + t) % 3)
        for u in range(N_USERS)
        for t in rng.permutation(N_TRACKS)[:10]
    ]
    return write_tables(
        tmp_path_factory.mktemp("plays"),
        plays_train=plays,
        plays_validation=plays[:50],
        plays_test=plays[50:100],
        user_index=[(f"U{u}", u) for u in range(N_USERS)],
        track_index=[(f"T{t}", t) for t in range(N_TRACKS)],
        saved_models=[(MODEL, "plain", 0.0, 40.0, 21)],
        user_factors=[(u, MODEL, rng.normal(size=21).tolist()) for u in range(N_USERS)],
        track_factors=[
            (t, MODEL, rng.normal(size=21).tolist()) for t in range(N_TRACKS)
        ],
    )


def make_history_batch(n_users: int, n_tracks: int, rank: int) -> pa.RecordBatch:
    """Build a batch of histories in which every user played every track once."""
    columns = {
        "partners": np.tile(np.arange(n_tracks), (n_users, 1)),
        "ratings": np.ones((n_users, n_tracks)),
        "features": np.ones((n_users, rank)),
    }
    return pa.record_batch(
        {name: list_column(matrix) for name, matrix in columns.items()}
        | {"in_gram": [True] * n_users}
    )


@pytest.mark.parametrize(("places", "n_sent"), [(100, 100), (90, 90 + 5 * 10)])
def test_partial_sums_that_fit_combine_buffer_are_emitted_once(
    monkeypatch, places, n_sent
):
    monkeypatch.setattr(least_squares, "_COMBINE_BYTES", places * 7 * 8)
    *partial_sums, _ = least_squares._compute_partial_sums(
        iter([make_history_batch(4, 100, 2)] * 5), [2.0]
    )
    assert sum(len(keys) for keys, _ in partial_sums) == n_sent
    assert (
        least_squares._sum_by_key(partial_sums)[1].tolist()
        == [[40, 40, 60, 40, 60, 60, 20]] * 100
    )


def find_user_factor_checkpoints(spark, job) -> list[Path]:
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*.parquet"))
    job()
    new_files = set(checkpoint_dir.rglob("part-*.parquet")) - existing_files
    return [
        path
        for path in new_files
        if {"u_id", "model_0"} <= set(pq.read_schema(path).names)
    ]


def measure_peak_bytes(n_batches: int, n_models: int) -> int:
    batches = iter([make_history_batch(150, 3000, 21 * n_models)] * n_batches)
    tracemalloc.start()
    try:
        assert (
            sum(
                len(keys)
                for keys, _ in least_squares._compute_partial_sums(
                    batches, [40.0] * n_models
                )
            )
            == 3001
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("n_models", [1, 3])
def test_partial_sums_peak_memory_does_not_grow_with_batch_count(n_models):
    assert measure_peak_bytes(10, n_models) < measure_peak_bytes(4, n_models) + (
        2 << 20
    )


@pytest.mark.parametrize("key", ["id", "greatest(id, 500)"])
def test_lookup_join_partition_count_scales_with_row_count(spark, shuffles_of, key):
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "-id AS value")
    for n_rows in (2000, 4000):
        df = spark.range(n_rows).selectExpr(f"{key} AS key")
        with override_spark_conf(spark, SMALL_TASKS_CONF):
            actual = lookup_join(df, lookup_df, "key", "left")
            assert [n_partitions for _, n_partitions in shuffles_of(actual)] == [
                n_rows // 100
            ] * 2
            assert_results_equal(actual, df.join(lookup_df, "key", "left"))


def test_explanations_aggregate_histories_in_small_partitions(
    spark, plays_dir, shuffles_of
):
    expected = tastes.explain_recommendations(spark, plays_dir).toArrow()
    with override_spark_conf(
        spark,
        SMALL_TASKS_CONF | {MAX_LOOKUP_BYTES.setting: str(MAX_LOOKUP_BYTES.default)},
    ):
        actual = tastes.explain_recommendations(spark, plays_dir)
        assert shuffles_of(actual)[0] == ("u_id", 60)
        assert_results_equal(actual, expected, 1e-6)


@pytest.mark.parametrize(
    ("user", "shuffle"),
    [("id % 100", ("u_id", 30)), ("least(id, 5)", ("u_id, t_id", 8))],
)
def test_sum_counts_by_user_partitions_by_user_unless_skewed(
    spark, shuffles_of, user, shuffle
):
    plays = spark.range(3000).selectExpr(
        f"{user} AS u_id", "id % 7 AS t_id", "id % 3 AS count"
    )
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        assert shuffles_of(actual := sum_counts_by_user(plays)) == [shuffle]
        assert_results_equal(actual, sum_counts(plays))


def test_pairs_join_user_vectors_in_small_partitions(spark, plays_dir, shuffles_of):
    expected = serving.score_observed_pairs(spark, plays_dir).toArrow()
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        assert (
            shuffles_of(actual := serving.score_observed_pairs(spark, plays_dir)).count(
                ("u_id", 33)
            )
            == 2
        )
        assert_results_equal(actual, expected)


def test_co_listening_shuffles_histories_instead_of_track_pairs(spark, shuffles_of):
    plays = stored(
        spark.range(400)
        .selectExpr("id % 50 AS u_id", "xxhash64(id) % 20 AS t_id")
        .distinct()
    )
    with override_spark_conf(spark, {MAX_BROADCAST_VECTOR_BYTES.setting: "0"}):
        pairwise_neighbours = stored(compute_track_neighbours(plays, 5))
    for df in (
        neighbours := compute_track_neighbours(plays, 5)
    ), recommend_by_neighbours(plays, pairwise_neighbours, 3):
        assert [keys for keys, _ in shuffles_of(df)] == ["u_id"]
    assert_results_equal(neighbours, pairwise_neighbours)


def test_per_tile_top_k_lists_are_merged_in_small_partitions(spark, shuffles_of):
    queries = spark.range(600).selectExpr(
        "id % 3 AS cell", "id DIV 3 AS u_id", "array(sin(id DIV 3), 1) AS features"
    )
    candidates = spark.range(90).selectExpr(
        "id % 3 AS cell", "id AS other", "array(cos(id), sin(id)) AS features"
    )
    options = {
        "query_id": "u_id",
        "candidate_id": "other",
        "group": "cell",
        "across_groups": True,
    }
    expected = compute_top_k_entries(queries, candidates, 4, **options).toArrow()
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        assert shuffles_of(
            actual := compute_top_k_entries(queries, candidates, 4, **options)
        ) == [("u_id", 24)]
        assert_results_equal(actual, expected)


def test_raw_plays_are_partitioned_by_user(spark, plays_dir, shuffles_of):
    plays = spark.read.parquet(f"{plays_dir}/plays_train.parquet")
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        assert shuffles_of(actual := build_observed_pairs(plays)) == [("user_id", 30)]
        assert_results_equal(actual, plays)


def test_reading_large_upsert_shuffles_once_by_user(spark, tmp_path, shuffles_of):
    tables = VersionedTables(spark, str(tmp_path), keys={"counts": ["u_id", "t_id"]})
    for step in (2, 3, 6):
        updates = spark.range(0, 3000, step).selectExpr(
            "nullif(id % 100, 0) AS u_id", "id AS t_id", f"{step} AS count"
        )
        tables.commit(ChangeSet(upsert={"counts": updates}))
    expected = tables.read("counts").toArrow()
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        assert shuffles_of(actual := tables.read("counts")) == [("u_id", 30)]
        assert_results_equal(actual, expected)


@pytest.mark.parametrize("n_models", [1, 3])
def test_large_batch_of_partial_sums_is_merged_in_small_chunks(n_models):
    sums = least_squares._to_bytes(np.ones((10_001, 254 * n_models)))
    batch = pa.record_batch({"t_id": [None, 0, *range(9_999)], "sums": sums})
    chunks = [chunk for _, chunk, _ in least_squares._merge_partial_sums(iter([batch]))]
    assert max(chunk.nbytes for chunk in chunks) < 9 << 20
    assert (
        np.concatenate([chunk[:, 0] for chunk in chunks]).tolist() == [2] + [1] * 9_998
    )


def test_partial_sums_release_each_batch_before_reading_the_next():
    allocated_bytes = []

    def generate_batches():
        for _ in range(3):
            allocated_bytes.append(
                tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
            )
            yield batch

    batch = make_history_batch(200, 3000, 20)
    tracemalloc.start()
    try:
        (_, sums), _ = least_squares._compute_partial_sums(generate_batches(), [40.0])
    finally:
        tracemalloc.stop()
    assert sums[:, -1].tolist() == [600] * 3000
    assert max(allocated_bytes) - allocated_bytes[0] < least_squares._COMBINE_BYTES + (
        1 << 20
    )


def test_coalesce_batches_releases_input_batches():
    baseline_bytes = pa.total_allocated_bytes()
    n_bytes = 1 << 20
    batches = (
        pa.record_batch({"number": pa.repeat(i, n_bytes // 8)}) for i in range(15)
    )
    for coalesced in coalesce_batches(batches, 8 * n_bytes):
        assert (
            pa.total_allocated_bytes() - baseline_bytes < coalesced.nbytes + 2 * n_bytes
        )


def test_users_with_long_label_lists_are_scored_in_small_batches(spark):
    vectors = spark.range(2000, numPartitions=1).selectExpr(
        "'m' AS model_name", "id", "array(1.0D) AS features"
    )
    users = vectors.selectExpr("*", "sequence(0L, 999L) AS labels")

    def count_copied_rows(batch, block):
        return {"n_copied": np.full(len(batch), len(batch["labels"].values) // 1000)}

    broadcast = broadcast_vectors(vectors.limit(3), "id")
    rows = score_broadcast(
        users, broadcast, count_copied_rows, ["id"], "n_copied bigint", "model_name"
    ).collect()
    assert [row.id for row in rows] == list(range(2000)) and max(
        row.n_copied for row in rows
    ) < 200


def test_split_batches_limits_size_and_preserves_rows():
    batch = make_history_batch(1001, 30, 20)
    chunks = list(split_batches([batch[:0], batch], 50_000))
    assert (
        max(chunk.nbytes for chunk in chunks) < 51_000
        and pa.concat_batches(chunks) == batch
    )


def list_shuffle_ids(spark) -> set[str]:
    local_dir = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")
    return {
        name.split("_")[1]
        for _, _, names in os.walk(local_dir)
        for name in names
        if name.startswith("shuffle_")
    }


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory) -> str:
    """Write a dataset with 3,000 distinct user-track pairs across only ten users."""
    rng = np.random.default_rng(0)
    plays = [
        (f"U{u}", f"T{t}", int(rng.integers(1, 10**6)))
        for u in range(10)
        for t in range(300)
    ]
    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        plays_train=plays,
        plays_validation=plays[::70],
        plays_test=plays[::90],
        user_index=[(f"U{u}", u) for u in range(10)],
        track_index=[(f"T{t}", t) for t in range(300)],
        saved_models=[(MODEL, "plain", 0.0, 40.0, 21)],
        user_factors=[(u, MODEL, rng.normal(size=21).tolist()) for u in range(10)],
        track_factors=[(t, MODEL, rng.normal(size=21).tolist()) for t in range(300)],
    )


def test_hot_pair_duplicates_are_pre_aggregated_before_shuffle(
    spark, tmp_path, shuffles_of
):
    data_dir = write_tables(
        tmp_path,
        plays_train=[("U", "T", 2)] * 3000,
        user_index=[("U", 0)],
        track_index=[("T", 0)],
    )
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        assert shuffles_of(actual := preparation.build_rating_matrix(spark, data_dir))[
            0
        ] == ("u_id, t_id", 8)
        assert actual.collect() == [(0, 0, 6000)]


def test_joining_few_user_vectors_does_not_reshuffle_pairs(
    spark, heavy_dir, shuffles_of
):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert [
            keys
            for keys, _ in shuffles_of(serving.score_observed_pairs(spark, heavy_dir))
        ] == ["u_id, t_id"]


def test_only_requested_user_vectors_are_shuffled(spark, plays_dir, capsys):
    factors = Dataset(spark, plays_dir).models([MODEL])
    users = spark.range(-2, 5).toDF("u_id")
    expected = recommend_top_k(factors, users, 3).toArrow()
    with override_spark_conf(
        spark, SMALL_TASKS_CONF | {MAX_LOOKUP_BYTES.setting: "1000"}
    ):
        (actual := recommend_top_k(factors, users, 3)).explain()
        assert re.search("BroadcastHashJoin.*LeftSemi", capsys.readouterr().out)
        assert_results_equal(actual, expected)


@pytest.mark.parametrize(
    ("n_saved", "join"), [(50, "ShuffledHashJoin"), (500, "SortMergeJoin")]
)
def test_warm_start_uses_hash_join_when_vectors_fit_in_task_memory(
    spark, capsys, n_saved, join
):
    ratings = spark.range(600).selectExpr(
        "id % 60 AS u_id", "id DIV 60 AS t_id", "1D AS rating"
    )
    saved_factors = spark.range(n_saved).selectExpr(
        "id AS u_id", "array(float(id)) AS features"
    )
    with override_spark_conf(spark, SMALL_TASKS_CONF), RatingMatrix(ratings) as matrix:
        (
            users := ALSSolver(matrix, ModelSpec(0, 40, 1)).start_from(saved_factors)
        ).explain()
        assert join in capsys.readouterr().out
        assert dict(users["u_id", "features"].collect()) == {
            u: [u if u < n_saved else 0] for u in range(60)
        }


@pytest.mark.parametrize(
    ("lookup_bytes", "join"), [("1500", "ShuffledHashJoin"), ("10", "SortMergeJoin")]
)
def test_encoding_uses_hash_join_when_dictionary_partition_fits_in_memory(
    spark, plays_dir, capsys, lookup_bytes, join
):
    expected = preparation.filter_low_counts(spark, plays_dir).toArrow()
    with override_spark_conf(
        spark, SMALL_TASKS_CONF | {MAX_LOOKUP_BYTES.setting: lookup_bytes}
    ):
        preparation.build_rating_matrix(spark, plays_dir).explain()
        assert f"{join} [user_id" in capsys.readouterr().out
        assert_results_equal(preparation.filter_low_counts(spark, plays_dir), expected)


def test_remaining_pairs_are_summed_in_small_partitions_when_one_is_hot(
    spark, tmp_path, shuffles_of
):
    data_dir = write_tables(
        tmp_path,
        plays_train=[("U0", "T", 2)] * 1000
        + [(f"U{u}", "T", 1) for u in range(1, 2001)],
        user_index=[(f"U{u}", u) for u in range(2001)],
        track_index=[("T", 0)],
    )
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        actual = preparation.build_rating_matrix(spark, data_dir)
        assert shuffles_of(actual)[:2] == [
            ("u_id, t_id", 20),
            ("u_id, t_id, _part", 30),
        ]
        assert sorted(actual.collect()) == [
            (0, 0, 2000),
            *((u, 0, 1) for u in range(1, 2001)),
        ]


def test_hot_user_plays_are_summed_in_small_partitions(spark, shuffles_of):
    for n_rows in (2000, 4000):
        plays = spark.range(n_rows).selectExpr(
            "least(id, 5) AS u_id", "nullif(id DIV 2, 9) AS t_id", "id % 3 AS count"
        )
        with override_spark_conf(spark, SMALL_TASKS_CONF):
            assert shuffles_of(actual := sum_counts_by_user(plays)) == [
                ("u_id, t_id", n_rows // 100)
            ]
            assert_results_equal(actual, sum_counts(plays))


@pytest.mark.parametrize(
    ("lookup_bytes", "join"), [("8000", "ShuffledHashJoin"), ("10", "SortMergeJoin")]
)
def test_loss_uses_hash_join_when_user_vectors_fit_in_task_memory(
    spark, plays_dir, capsys, lookup_bytes, join
):
    expected = diagnostics.saved_model_loss(spark, plays_dir).toArrow()
    with override_spark_conf(
        spark, SMALL_TASKS_CONF | {MAX_LOOKUP_BYTES.setting: lookup_bytes}
    ):
        (actual := diagnostics.saved_model_loss(spark, plays_dir)).explain()
        assert f"{join} [u_id" in capsys.readouterr().out
        assert_results_equal(actual, expected)
