"""Data classes passed between jobs: id dictionaries, model hyperparameters and factor tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.runtime import union_all

DEFAULT_SEED = 42
MODEL_FAMILIES = ("plain", "filter", "log")

# By default, the filter family drops user-track pairs with only one play.
FILTER_MIN_COUNT = 2


@dataclass(frozen=True)
class Dictionaries:
    """Id mappings for users (``user_id``, ``u_id``) and tracks (``track_id``, ``t_id``)."""

    users: DataFrame
    tracks: DataFrame

    def stacked(self) -> DataFrame:
        """Union both tables into ``side`` (user or track), ``member`` (the original key) and ``id``."""
        users = self.users.select(F.lit("user"), "user_id", "u_id")
        return users.union(self.tracks.select(F.lit("track"), "track_id", "t_id")).toDF(
            "side", "member", "id"
        )


@dataclass(frozen=True)
class ModelSpec:
    """Hyperparameters of one implicit-feedback model.

    A pair with weight ``w`` has confidence ``1 + alpha * w``. ``family`` determines how counts become
    weights: summed (``plain``), thresholded (``filter``) or log-scaled (``log``). In every
    family, pairs whose summed count is below ``min_count`` are dropped. The name defaults to
    ``[FAMILY_]als_REG_ALPHA_RANK``.
    """

    reg: float
    alpha: float
    rank: int
    family: str = "plain"
    iterations: int = 5
    seed: int = DEFAULT_SEED
    name: str | None = None
    min_count: int | None = None

    def __post_init__(self) -> None:
        if self.family not in MODEL_FAMILIES:
            raise ValueError(
                f"family must be one of {MODEL_FAMILIES}, not {self.family!r}"
            )
        if self.reg < 0 or self.alpha < 0:
            raise ValueError("reg and alpha must not be negative")
        if self.iterations < 1:
            raise ValueError("a fit needs at least one iteration")
        object.__setattr__(self, "reg", float(self.reg))
        object.__setattr__(self, "alpha", float(self.alpha))
        if self.min_count is None:
            object.__setattr__(
                self, "min_count", FILTER_MIN_COUNT if self.family == "filter" else 1
            )
        if self.name is None:
            prefix = "" if self.family == "plain" else f"{self.family}_"
            object.__setattr__(
                self, "name", f"{prefix}als_{self.reg:g}_{self.alpha:g}_{self.rank}"
            )

    @classmethod
    def from_name(cls, name: str) -> ModelSpec:
        """Parse the hyperparameters from a model name in the default format."""
        match = re.fullmatch(
            r"(?:(filter|log)_)?als_([\d.e+-]+)_([\d.e+-]+)_(\d+)", name
        )
        if match is None:
            raise ValueError(
                f"{name!r} is not of the form [filter_|log_]als_REG_ALPHA_RANK"
            )
        family, reg, alpha, rank = match.groups(default="plain")
        return cls(float(reg), float(alpha), int(rank), family, name=name)


def parameter_grid(
    regs: Sequence[float],
    alphas: Sequence[float],
    ranks: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> list[ModelSpec]:
    """Return a spec for every hyperparameter combination, ordered by reg, then alpha, then rank."""
    return [
        ModelSpec(reg, alpha, rank, seed=seed)
        for reg, alpha, rank in product(regs, alphas, ranks)
    ]


@dataclass(frozen=True)
class Factors:
    """Latent factors of one or more models.

    ``users`` has ``model_name``, ``u_id`` and ``features``; ``tracks`` has ``t_id`` instead. Storing
    several models in the same two tables lets one Spark job score all of them.
    """

    names: tuple[str, ...]
    users: DataFrame
    tracks: DataFrame

    @classmethod
    def of(cls, name: str, users: DataFrame, tracks: DataFrame) -> Factors:
        """Create an instance from a single model's user and track factors."""
        model_name = F.lit(name).alias("model_name")
        return cls(
            (name,),
            users.select(model_name, "u_id", "features"),
            tracks.select(model_name, "t_id", "features"),
        )

    @classmethod
    def together(cls, factor_sets: Iterable[Factors]) -> Factors:
        """Union several sets of factors. Model names must be unique across them."""
        factor_sets = list(factor_sets)
        return cls(
            tuple(name for factors in factor_sets for name in factors.names),
            union_all(factors.users for factors in factor_sets),
            union_all(factors.tracks for factors in factor_sets),
        )

    def only(self, names: Sequence[str]) -> Factors:
        """Filter to the named models. The predicate is pushed down to the Parquet scans."""
        is_selected = F.col("model_name").isin(list(names))
        return Factors(
            tuple(names),
            self.users.filter(is_selected),
            self.tracks.filter(is_selected),
        )

    def stacked(self) -> DataFrame:
        """Union both tables into ``model_name``, ``side`` (user or track), ``id`` and ``features``."""
        return union_all(
            factors.select(
                "model_name",
                F.lit(side).alias("side"),
                F.col(id_column).alias("id"),
                "features",
            )
            for side, id_column, factors in (
                ("user", "u_id", self.users),
                ("track", "t_id", self.tracks),
            )
        )
