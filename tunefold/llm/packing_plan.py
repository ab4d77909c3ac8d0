"""Bin-packing plans for sequences, computed from the histogram of piece lengths alone.

This is the linear grouping scheme of Fernandez de la Vega and Lueker (1981):

1. Split large pieces, longest first, into equal-count groups and round lengths up to the group maximum.
2. Solve a linear program over these few sizes to find how often to use each configuration.
3. Replace the rounded lengths with the actual ones, which frees some capacity.
4. Use best fit to place the small pieces and those left over from rounding the LP solution down.

Sequences with the same layout are represented as one run. There are at most ``n_groups + 3 * capacity``
runs, so neither planning time nor plan size grows with the corpus.
"""

from bisect import bisect_left, insort
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7

# Every simplex basis is a feasible plan, so stopping at this limit can only cost a few extra sequences.
_MAX_PRICING_ROUNDS = 300


class Run(NamedTuple):
    """A group of ``count`` sequences with the same (length, repeats) layout and ``room`` unused tokens each."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...]


def plan_runs(histogram: np.ndarray, n_groups: int, small_fraction: float) -> list[Run]:
    """Return runs that pack every piece. ``histogram`` counts the pieces of each length from 0 to the capacity.

    Pieces up to ``small_fraction`` of the capacity count as small. Full-length pieces skip grouping and the LP.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity - 1, int(capacity * small_fraction), -1)
    runs = (
        _place_large_pieces(lengths, histogram[lengths], capacity, n_groups)
        if histogram[lengths].any()
        else []
    )
    unplaced = histogram.copy()
    for run in runs:
        for length, repeats in run.contents:
            unplaced[length] -= run.count * repeats
    return best_fit_decreasing(runs, unplaced)


def best_fit_decreasing(runs: list[Run], histogram: np.ndarray) -> list[Run]:
    """Add each piece, longest first, to the fullest sequence it fits in, opening a new sequence if needed."""
    capacity, runs = len(histogram) - 1, sorted(runs)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(runs, (length,))
            run = runs.pop(index) if index < len(runs) else Run(capacity, remaining, ())
            repeats = min(run.room // length, remaining)
            count = min(run.count, remaining // repeats)
            insort(
                runs,
                Run(
                    run.room - length * repeats,
                    count,
                    (*run.contents, (length, repeats)),
                ),
            )
            if run.contents and count < run.count:
                insort(runs, run._replace(count=run.count - count))
            remaining -= count * repeats
    return runs


def solve_cutting_stock_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations and fractional usage counts that meet the demands with the fewest sequences.

    Each configuration is a row of counts by size. Uses the revised simplex method with column
    generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly, since equal demands would make most pivots degenerate.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() <= 1 + _TOLERANCE:
            break
        for _ in sizes:
            gains = candidates @ dual_prices - 1
            if gains.max() <= _TOLERANCE:
                break
            entering = candidates[gains.argmax()]
            direction = inverse @ entering
            nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            positive_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = positive_rows[
                (solution[positive_rows] / direction[positive_rows]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution = (solution - step * direction).clip(0)
            dual_prices -= gains.max() * pivot_row
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
    return basis, solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity - step + 1, step):
        capacities = np.arange(start, min(start + step, capacity - step + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value.take(remaining, mode="clip") + dual_prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1).clip(0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active]]
        configurations[active, items] += 1
        capacities[active] -= sizes[items]
    return configurations


def _place_large_pieces(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, n_groups: int
) -> list[Run]:
    """Pack the large pieces (steps 1 to 3 in the module docstring), identifying each by its descending length rank."""
    cumulative_counts = np.cumsum(counts)

    def lookup_lengths(ranks: np.ndarray) -> np.ndarray:
        return lengths[np.searchsorted(cumulative_counts, ranks, "right")]

    starts = np.arange(0, cumulative_counts[-1], -(-cumulative_counts[-1] // n_groups))
    starts = starts[np.diff(lookup_lengths(starts), prepend=0) != 0]
    stops, next_rank, runs = (
        np.append(starts[1:], cumulative_counts[-1]),
        starts.copy(),
        [],
    )
    for configuration, usage in zip(
        *solve_cutting_stock_lp(lookup_lengths(starts), stops - starts, capacity)
    ):
        groups = np.flatnonzero(configuration)
        count = min(
            int(usage + 0.01),
            ((stops - next_rank)[groups] // configuration[groups]).min(),
        )
        if not count:
            continue
        slot_ranks = np.concatenate(
            [
                next_rank[group] + count * np.arange(configuration[group])
                for group in groups
            ]
        )
        next_rank += count * configuration
        boundaries = (cumulative_counts - slot_ranks[:, None]).ravel()
        for start, stop in pairwise(
            [0, *np.unique(boundaries[(boundaries > 0) & (boundaries < count)]), count]
        ):
            piece_lengths = lookup_lengths(slot_ranks + start).tolist()
            contents = tuple(
                (length, len(list(copies))) for length, copies in groupby(piece_lengths)
            )
            runs.append(Run(capacity - sum(piece_lengths), int(stop - start), contents))
    return runs
