"""Tests for training from random initialisation: model quality, reproducibility and persistence."""

import math

import numpy as np
import pytest

from tests.dense import select
from tests.tables import write_tables
from tunefold.limits import MAX_BROADCAST_VECTOR_BYTES
from tunefold.model import parameter_grid
from tunefold.plans.staged import train_from_prepared_tables

RATINGS_SCHEMA = "u_id bigint, t_id bigint, rating double"
SMALL_GRID = {"regs": (0, 50), "alphas": (20,), "ranks": (2, 3)}


def test_grid_is_ordered_with_rank_varying_fastest():
    names = [spec.name for spec in parameter_grid((0, 50), (1, 20), (5, 13))]
    assert names[:3] == ["als_0_1_5", "als_0_1_13", "als_0_20_5"]
    assert names[-1] == "als_50_20_13"


def write_three_user_tables(folder, first_id: int = 0) -> str:
    return write_tables(
        folder,
        plays_train=[("a", "x", 5), ("a", "y", 1), ("b", "x", 2), ("c", "z", 1)],
        user_index=[("a", first_id), ("b", 1), ("c", 2)],
        track_index=[("x", 0), ("y", 1), ("z", 2)],
    )
