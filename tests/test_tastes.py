"""Tests for recommendation explanations and listener segments, checked against dense NumPy references."""

import numpy as np
import pytest

from tests.dense import Matrix, top_k_ids, load_factors, select, stack_vectors
from tests.tables import write_tables
from tunefold.plans.tastes import (
    co_listening_recommender,
    explain_recommendations,
    segment_listeners,
)


def test_explanation_reports_top_contributing_track(spark, awkward_dir, either_plan):
    tracks = load_factors(awkward_dir, "tracks")
    matrix = Matrix.of(
        [pair for pair in select(awkward_dir, "FROM pairs") if pair[1] in tracks],
        tracks=tracks,
    )
    vectors = stack_vectors(tracks, tracks)
    expected = []
    for user, weights in zip(matrix.users, matrix.weights, strict=True):
        inverse = np.linalg.pinv((vectors.T * (1 + 40 * weights)) @ vectors)
        user_terms = {
            track: (1 + 40 * weight) * inverse @ tracks[track]
            for track, weight in zip(tracks, weights)
            if weight
        }
        unplayed = {
            track: vector for track, vector in tracks.items() if track not in user_terms
        }
        for position, track in enumerate(
            top_k_ids(sum(user_terms.values()), unplayed, 10), 1
        ):
            contributions = [
                (term @ tracks[track], played_track)
                for played_track, term in user_terms.items()
            ]
            score, (top_contribution, top_track) = sum(
                value for value, _ in contributions
            ), max(contributions)
            expected.append(
                (
                    user,
                    position,
                    track,
                    pytest.approx(score),
                    top_track,
                    pytest.approx(top_contribution),
                )
            )
    assert (
        sorted(map(tuple, explain_recommendations(spark, awkward_dir).collect()))
        == expected
    )


def relative_segment_loss(spark, data_dir: str, out_dir: str, n_segments: int) -> float:
    """Validate the segments and return their within-cluster sum of squares relative to a single cluster's."""
    users = {
        user: v / np.linalg.norm(v)
        for user, v in load_factors(data_dir, "users").items()
        if v.any()
    }
    rows = sorted(segment_listeners(spark, data_dir, out_dir).collect())
    tracks = load_factors(data_dir, "tracks")
    assert [row.u_id for row in rows] == sorted(users)
    members = [
        [row.u_id for row in rows if row.segment == index + 1]
        for index in range(n_segments)
    ]
    assert sum(map(len, members)) == len(rows) and members == sorted(
        members, key=lambda ids: (-len(ids), ids[0])
    )
    points = stack_vectors(users, sorted(users))
    centroids = np.array([stack_vectors(users, ids).mean(axis=0) for ids in members])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(rows)), [row.segment - 1 for row in rows]
    ]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (
        distances.min(axis=1) ** 2
    ).sum() >= 0.99 * assigned_distances @ assigned_distances
    top_tracks = [
        top_k_ids(centroid, tracks, 10) if tracks else [] for centroid in centroids
    ]
    assert all(row.top_tracks == top_tracks[row.segment - 1] for row in rows)
    saved = sorted(spark.read.parquet(f"{out_dir}/segments.parquet").collect())
    assert [row.size for row in saved] == list(map(len, members))
    return (
        assigned_distances
        @ assigned_distances
        / ((points - points.mean(axis=0)) ** 2).sum().clip(1e-9)
    )


def test_twenty_segments_explain_about_half_the_variance(spark, medium_dir, tmp_path):
    assert relative_segment_loss(spark, medium_dir, str(tmp_path), 20) < 0.55


@pytest.mark.parametrize("n_tastes", [1, 3, 20])
def test_one_segment_per_distinct_normalised_vector(spark, tmp_path, n_tastes):
    vectors = [
        [0, 0],
        [4, 0],
        *[[1, 0]] * 300,
        *([1, i / 1000] for i in range(n_tastes)),
    ]
    data_dir = write_tables(
        tmp_path,
        user_factors=[
            (u_id, "als_0_40_21", vector) for u_id, vector in enumerate(vectors)
        ],
    )
    assert (
        relative_segment_loss(spark, data_dir, str(tmp_path / "out"), n_tastes) < 1e-9
    )


def test_co_listening_writes_neighbours_and_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        plays_train=[("a", "x", 1), ("a", "y", 1), ("b", "x", 1), ("c", "x", 1)],
        user_index=[("a", 0), ("b", 1), ("c", 2)],
        track_index=[("x", 0), ("y", 1)],
    )
    co_listening_recommender(spark, data_dir, str(tmp_path / "out"))
    neighbours = spark.read.parquet(
        str(tmp_path / "out/track_neighbours.parquet")
    ).collect()
    assert sorted(neighbours) == [(0, 1, 333_333), (1, 0, 333_333)]
    assert spark.read.text(str(tmp_path / "out/report.txt")).count() == 6


@pytest.mark.parametrize("job", [explain_recommendations, segment_listeners])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
