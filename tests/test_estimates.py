"""Tests that approximate and sampling jobs stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.dense import load_factors, select, stack_vectors
from tests.support import (
    SHUFFLE_ONLY_CONF,
    assert_results_equal,
    to_sorted_rows,
    run_sql,
    override_spark_conf,
)
from tests.tables import write_tables
from tunefold.functions.block_scores import CandidateBlock
from tunefold.plans.inputs_sql import top_k_ctes
from tunefold.plans.preparation import (
    sample_plays,
    split_holdout,
    subset_training_users,
)
from tunefold.plans.serving import approx_similar_users, approx_top_500

MODEL = "als_0_40_21"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def top_k_precision(
    entries, queries: dict, candidates: dict, k: int, others_only: bool = False
) -> float:
    """Validate approximate top-k lists and return the fraction of entries that are in the exact top k."""
    results_by_query = defaultdict(list)
    for query, position, candidate_id, score in sorted(to_sorted_rows(entries)):
        results_by_query[query].append((score, candidate_id))
        assert position == len(results_by_query[query])
    assert results_by_query.keys() == queries.keys()
    ids = np.array(list(candidates))
    matrix = stack_vectors(candidates, candidates)
    n_correct = 0
    for query, results in results_by_query.items():
        scores, result_ids = zip(*results, strict=True)
        assert len(set(result_ids)) == k and results == sorted(results, reverse=True)
        assert not (others_only and query in result_ids)
        assert np.allclose(
            scores,
            stack_vectors(candidates, result_ids) @ queries[query],
            rtol=0,
            atol=1e-12,
        )
        all_scores = (matrix @ queries[query])[(ids != query) | (not others_only)]
        n_correct += np.sum(np.array(scores) >= np.sort(all_scores)[-k] - 1e-12)
    return n_correct / (k * len(queries))


def similar_users_precision(spark, data_dir: str) -> float:
    users = {
        user: v / np.linalg.norm(v)
        for user, v in load_factors(data_dir, "users").items()
        if v.any()
    }
    return top_k_precision(
        approx_similar_users(spark, data_dir),
        users,
        users,
        min(10, len(users) - 1),
        others_only=True,
    )


def top_500_precision(spark, data_dir: str) -> float:
    test_users = {
        user
        for (user,) in select(
            data_dir, "SELECT u_id FROM truth WHERE split_name = 'test'"
        )
    }
    users = {
        user: vector
        for user, vector in load_factors(data_dir, "users").items()
        if user in test_users
    }
    tracks = load_factors(data_dir, "tracks")
    return top_k_precision(
        approx_top_500(spark, data_dir), users, tracks, min(500, len(tracks))
    )


def make_factor_rows(matrix: np.ndarray) -> list[tuple]:
    return [(3 * i - 7, MODEL, list(vector)) for i, vector in enumerate(matrix)]


def test_approx_similar_users_precision(spark, data_dir):
    assert similar_users_precision(spark, data_dir) >= 0.8


@pytest.mark.parametrize("n_users", [2, 11, 12, 40, 3000])
def test_approx_similar_users_precision_with_unclustered_and_duplicate_vectors(
    spark, tmp_path, n_users
):
    vectors = np.random.default_rng(n_users).normal(size=(n_users, 21))
    vectors[: n_users // 3] = vectors[-1]
    assert (
        similar_users_precision(
            spark, write_tables(tmp_path, user_factors=make_factor_rows(vectors))
        )
        >= 0.8
    )


def test_approx_top_500_precision_with_few_users(spark, data_dir):
    assert top_500_precision(spark, data_dir) >= 0.9


@pytest.mark.parametrize(
    ("spread", "n_tracks", "limits"),
    [(0.2, 6000, {}), (50, 9000, {}), (0.2, 300, {}), (0.2, 900, SHUFFLE_ONLY_CONF)],
)
def test_approx_top_500_precision_with_many_users(
    spark, tmp_path, spread, n_tracks, limits
):
    rng = np.random.default_rng(1)
    users = rng.normal(size=(6, 21))[rng.integers(6, size=700)] + spread * rng.normal(
        size=(700, 21)
    )
    users[:5] = 0
    user_rows = make_factor_rows(users)
    data_dir = write_tables(
        tmp_path,
        plays_test=[(f"U{user}", "T", 1) for user, _, _ in user_rows],
        user_index=[(f"U{user}", user) for user, _, _ in user_rows],
        track_index=[("T", 2)],
        user_factors=user_rows,
        track_factors=make_factor_rows(rng.normal(size=(n_tracks, 21))),
    )
    with override_spark_conf(spark, limits):
        assert top_500_precision(spark, data_dir) >= 0.9


def test_low_norm_tracks_are_pruned_and_top_results_stay_exact(monkeypatch):
    rng = np.random.default_rng(2)
    tracks = rng.normal(size=(50_000, 8)) * rng.lognormal(size=(50_000, 1))
    users = rng.normal(size=(40, 8))
    block = CandidateBlock(np.arange(50_000), tracks)
    screened = []
    original_screen = CandidateBlock._screen
    exact = block.best(users, 100)[1].reshape(40, 100)
    monkeypatch.setattr(
        CandidateBlock,
        "_screen",
        lambda *args: screened.append(original_screen(*args)) or screened[-1],
    )
    assert np.array_equal(
        block.nearly_best(users, 100, 90)[1].reshape(40, 100)[:, :90], exact[:, :90]
    )
    assert sum(scores.size for scores in screened) < len(users) * len(tracks) / 10


def test_row_sample_is_deterministic_and_has_expected_size(spark, medium_dir):
    plays = Counter(select(medium_dir, "FROM plays_train"))
    sample = to_sorted_rows(sample_plays(spark, medium_dir))
    assert Counter(sample) <= plays
    assert abs(len(sample) - plays.total() / 1000) <= 5 * math.sqrt(
        plays.total() / 1000
    )
    assert (
        to_sorted_rows(sample_plays(spark, medium_dir))
        == sample
        != to_sorted_rows(sample_plays(spark, medium_dir, seed=1))
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    assert (
        20
        < sample_plays(
            spark, write_tables(tmp_path, plays_train=[(None, "T", 0)] * 50_000)
        ).count()
        < 80
    )


def test_holdout_splits_have_expected_fractions_and_stable_assignments(
    spark, data_dir, tmp_path
):
    rows = to_sorted_rows(split_holdout(spark, data_dir, str(tmp_path / "out")))
    assert [row[:3] for row in rows] == select(data_dir, "FROM observed")
    hottest_keys = [
        Counter(row[col_idx] for row in rows).most_common(1)[0][0] for col_idx in (0, 1)
    ]
    for group in (
        rows,
        *(
            [row for row in rows if row[col_idx] == key]
            for col_idx, key in enumerate(hottest_keys)
        ),
    ):
        sizes = Counter(row[3] for row in group)
        for split, fraction in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
            assert (
                abs(sizes[split] - fraction * len(group))
                <= 5 * math.sqrt(len(group) * fraction * (1 - fraction)) + 1
            )
    test_table = spark.read.parquet(str(tmp_path / "out/splits/split_name=test"))
    assert to_sorted_rows(test_table) == [row[:3] for row in rows if row[3] == "test"]

    subset_dir = write_tables(
        tmp_path / "fewer", plays_train=[row[:3] for row in rows[::-3]]
    )
    assert set(to_sorted_rows(split_holdout(spark, subset_dir))) <= set(rows)


def test_user_subset_keeps_full_histories_and_all_held_out_users(
    spark, data_dir, tmp_path
):
    subset = subset_training_users(spark, data_dir, str(tmp_path))
    users = to_sorted_rows(subset)
    assert [row[:3] for row in users] == select(
        data_dir,
        """SELECT user_id, count(*) FILTER (split_name = 'train') AS n, bool_or(split_name <> 'train')
           FROM plays WHERE user_id IS NOT NULL GROUP BY ALL HAVING n > 0""",
    )
    assert all(in_subset for _, _, required, in_subset in users if required)
    optional_flags = [in_subset for _, _, required, in_subset in users if not required]
    assert (
        abs(sum(optional_flags) - len(optional_flags) / 10)
        <= 1.5 * math.sqrt(len(optional_flags)) + 1
    )

    tables = [
        spark.read.parquet(f"{tmp_path}/training_plays/in_subset={flag}")
        for flag in ("true", "false")
    ]
    assert {row.user_id for row in tables[0].collect()} == {
        user for user, _, _, in_subset in users if in_subset
    }
    assert_results_equal(
        tables[0].union(tables[1]),
        run_sql(data_dir, "FROM plays_train WHERE user_id NOT NULL"),
    )
    with override_spark_conf(spark, SHUFFLE_ONLY_CONF):
        assert_results_equal(subset_training_users(spark, data_dir), subset)
