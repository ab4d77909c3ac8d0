import numpy as np
import pytest

from tunefold.llm.linear_exp import (
    LOG2_E,
    linear_exp,
    linear_log,
    floor_to_power_of_two,
    exponent_scale,
)

BOUND = 70.0


def approx_exp(exponents):
    return linear_exp(exponents * exponent_scale(exponents.dtype), BOUND)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_approximation_is_monotonic_invertible_and_tight_upper_bound(dtype):
    exponents = np.linspace(-BOUND, BOUND, 10_001, dtype=dtype)
    values = approx_exp(exponents)
    ratios = values / np.exp(exponents)
    assert values.dtype == dtype and (np.diff(values) > 0).all()
    assert 1 - 1e-5 < ratios.min() and ratios.max() < 1.062
    assert linear_log(values) == pytest.approx(exponents, abs=1e-4)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_out_of_range_exponents_are_clipped(dtype):
    extremes = approx_exp(np.array([-np.inf, -1e6, 1e6, np.inf], dtype))
    assert extremes == pytest.approx(
        approx_exp(np.array([-BOUND, -BOUND, BOUND, BOUND], dtype)), rel=1e-4, abs=0
    )


def test_shift_is_added_to_exponent():
    exponents = np.linspace(-5, 5, 11)
    shift = np.linspace(3, -2, 11)
    assert linear_exp(
        exponents * exponent_scale(exponents.dtype), 30.0, shift
    ) == pytest.approx(approx_exp(exponents + shift))


def test_derivative_matches_finite_differences():
    exponents = np.random.default_rng(0).normal(0, 5, 100)
    numerical_derivatives = (
        approx_exp(exponents + 1e-7) - approx_exp(exponents - 1e-7)
    ) / 2e-7
    assert LOG2_E * floor_to_power_of_two(approx_exp(exponents)) == pytest.approx(
        numerical_derivatives, rel=1e-5
    )
