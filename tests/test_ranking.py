"""Tests for top-k recommendations, pair scoring and ranking metrics, using hand-checked cases and MLlib."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.recommendation import ALS
from pyspark.mllib.evaluation import RankingMetrics
from pyspark.sql import functions as F

from tests.dense import top_k_ids
from tests.support import to_sorted_rows
from tunefold.functions.block_scores import CandidateBlock
from tunefold.functions.ranking import ndcg_at_k, recall_at_k
from tunefold.model import Factors
from tunefold.operators.metrics import (
    add_ranking_metrics,
    compute_mse,
    mean_metric_aggregates,
)
from tunefold.operators.scoring import score_pairs
from tunefold.operators.top_k import recommend_top_k
from tunefold.plans.inputs import load_training_pairs
from tunefold.runtime import create_small_df
from tunefold.sources.dataset import Dataset

RANKING_SCHEMA = "u_id bigint, items array<bigint>, labels array<bigint>"
HAND_CHECKED_ROWS = [
    (0, [1, 2, 3, 4, 5], [1, 3, 9]),
    (1, [6, 7], [7]),
    (2, [1, 2, 3], [8]),
    (3, [4], [4, 5, 6]),
]

# Values that cause exact ties, near ties that float32 cannot distinguish, and float32 underflow.
EDGE_CASE_FLOATS = st.sampled_from(
    [0.0, -0.0, 1.0, -1.0, 1 + 2**-23, 1 + 2**-40, 0.1, 3e-7, 1e-30, -1e-30, 1e20]
)


def factors_from_mllib(name: str, model) -> Factors:
    users = model.userFactors.selectExpr("bigint(id) AS u_id", "features")
    return Factors.of(
        name, users, model.itemFactors.selectExpr("bigint(id) AS t_id", "features")
    )


@pytest.fixture
def tiny_model(spark) -> Factors:
    users = create_small_df(
        spark,
        enumerate([[1, 0], [0, 1], [1, 1], [0, 0]]),
        "u_id bigint, features array<float>",
    )
    tracks = create_small_df(
        spark,
        enumerate([[3, 1], [2, 4], [1, 2], [0, 5]]),
        "t_id bigint, features array<float>",
    )
    return Factors.of("tiny", users, tracks)


def test_top_k_orders_by_score_then_id_descending(tiny_model, either_plan):
    assert to_sorted_rows(recommend_top_k(tiny_model, k=2).drop("model_name")) == [
        (0, [0, 1], [3, 2]),
        (1, [3, 1], [5, 4]),
        (2, [1, 3], [6, 5]),
        (3, [3, 2], [0, 0]),
    ]


def test_top_k_excludes_played_tracks_and_unknown_users(spark, tiny_model, either_plan):
    users = create_small_df(spark, [(0,), (1,), (3,), (9,)], "u_id bigint")
    pairs = [(0, 0), (0, 0), (0, 77), (3, 3), *((1, track) for track in range(4))]
    played = create_small_df(spark, pairs, "u_id bigint, t_id bigint")
    expected = [(0, [1, 2, 3]), (1, []), (3, [2, 1, 0])]
    assert (
        to_sorted_rows(
            recommend_top_k(tiny_model, users, 500, played, keep_empty=True).select(
                "u_id", "items"
            )
        )
        == expected
    )
    assert (
        to_sorted_rows(
            recommend_top_k(tiny_model, users, 500, played).select("u_id", "items")
        )
        == expected[::2]
    )


def test_mse_excludes_cold_start_pairs(spark, tiny_model):
    counts = [(0, 0, 5), (1, 1, 4), (2, 3, 8), (9, 0, 1), (0, 9, 1)]
    pairs = create_small_df(spark, counts, "u_id bigint, t_id bigint, count bigint")
    errors = compute_mse(score_pairs(tiny_model, pairs), ["absent", "tiny"])
    assert to_sorted_rows(errors) == [
        ("absent", 0, None),
        ("tiny", 3, pytest.approx(13 / 3)),
    ]


@hypothesis_settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.data(), st.integers(1, 4), st.sampled_from([1, 2, 9, 600]), st.integers(1, 12)
)
def test_float32_screening_preserves_exact_ranking(data, rank, n_candidates, k):
    queries = data.draw(arrays(float, (3, rank), elements=EDGE_CASE_FLOATS))
    vectors = data.draw(arrays(float, (n_candidates, rank), elements=EDGE_CASE_FLOATS))
    ids = np.random.default_rng(0).permutation(n_candidates) - 3
    lengths, actual, _ = CandidateBlock(ids, vectors).best(queries, k)
    expected = [
        top_k_ids(query, dict(zip(ids, vectors, strict=True)), k) for query in queries
    ]
    assert [
        list(part) for part in np.split(actual, np.cumsum(lengths)[:-1])
    ] == expected


def test_scores_match_mllib(spark, small_dir):
    pairs = load_training_pairs(Dataset(spark, small_dir))
    model = ALS(
        userCol="u_id",
        itemCol="t_id",
        ratingCol="count",
        implicitPrefs=True,
        maxIter=2,
        seed=1,
    ).fit(pairs)
    factors = factors_from_mllib("fitted", model)
    expected = dict(
        model.recommendForAllUsers(20)
        .select("u_id", "recommendations.rating")
        .collect()
    )
    actual = {
        row.u_id: pytest.approx(row.scores, abs=1e-5)
        for row in recommend_top_k(factors, k=20).collect()
    }
    assert actual == expected
    scores = [
        scored["u_id", "t_id", "prediction"]
        for scored in (score_pairs(factors, pairs), model.transform(pairs))
    ]
    assert np.allclose(*map(to_sorted_rows, scores), rtol=0, atol=1e-5)


@pytest.mark.parametrize(
    ("rows", "k", "roles", "precision", "mean_ap"),
    [
        (HAND_CHECKED_ROWS, 2, {}, 0.375, 25 / 72),
        (HAND_CHECKED_ROWS, 500, {}, 0.002, 25 / 72),
        (HAND_CHECKED_ROWS, 2, {"ranked": "labels", "labels": "items"}, 0.5, 0.475),
        ([*HAND_CHECKED_ROWS, (4, [1], [])], 5, {}, 0.16, 5 / 18),
    ],
)
def test_metrics_match_hand_checked_values(spark, rows, k, roles, precision, mean_ap):
    means = (
        add_ranking_metrics(create_small_df(spark, rows, RANKING_SCHEMA), k, **roles)
        .agg(*mean_metric_aggregates())
        .first()
    )
    assert tuple(means) == pytest.approx((len(rows), precision, mean_ap))


def test_metrics_match_mllib(spark):
    rng = random.Random(5)
    rows = [
        (
            user,
            rng.sample(range(60), rng.randint(1, 30)),
            rng.sample(range(60), rng.randint(0, 40)),
        )
        for user in range(300)
    ]
    mllib = RankingMetrics(spark.sparkContext.parallelize([row[1:] for row in rows]))
    extra_aggs = [
        F.avg(metric("positions", 20, F.col("n_labels")))
        for metric in (recall_at_k, ndcg_at_k)
    ]
    means = (
        add_ranking_metrics(create_small_df(spark, rows, RANKING_SCHEMA), 20)
        .agg(*mean_metric_aggregates(), *extra_aggs)
        .first()
    )
    expected = (
        mllib.precisionAt(20),
        mllib.meanAveragePrecision,
        mllib.recallAt(20),
        mllib.ndcgAt(20),
    )
    assert means[1:] == pytest.approx(expected)
