"""A piecewise linear approximation of ``exp`` that interpolates between powers of two.

It is computed by reinterpreting the bits of an integer as a float (Schraudolph, 1999), so it costs
one cast and one addition. It is positive, increasing and at most 6.2% above ``exp``. A softmax built
on it still sums to 1, and a model trained with it needs no correction.
"""

import math

import numpy as np

LOG2_E = math.log2(math.e)

# Float size in bytes -> (integer type of the same size, mantissa bits, exponent bias).
_FLOAT_FORMATS = {4: (np.int32, 23, 127), 8: (np.int64, 52, 1023)}


def exponent_scale(dtype: np.dtype) -> float:
    """Return the scale factor for :func:`linear_exp` inputs of this dtype. Callers fold it into a small matrix."""
    _, mantissa_bits, _ = _FLOAT_FORMATS[dtype.itemsize]
    return LOG2_E * 2**mantissa_bits


def linear_exp(
    scaled: np.ndarray, bound: float, shift: np.ndarray | None = None
) -> np.ndarray:
    """Approximate ``exp(scaled / scale + shift)``, clipping each term to ``[-bound, bound]``. Overwrites ``scaled``."""
    (int_type, mantissa_bits, bias), scale = _FLOAT_FORMATS[
        scaled.itemsize
    ], exponent_scale(scaled.dtype)
    bits = scaled.clip(-bound * scale, bound * scale, out=scaled).astype(int_type)
    bias_bits = bias << mantissa_bits
    bits += (
        bias_bits
        if shift is None
        else bias_bits + (shift.clip(-bound, bound) * scale).astype(int_type)
    )
    return bits.view(scaled.dtype)


def floor_to_power_of_two(values: np.ndarray) -> np.ndarray:
    """Round :func:`linear_exp` outputs down to powers of two, in place. Multiply by ``LOG2_E`` for its derivative."""
    int_type, mantissa_bits, _ = _FLOAT_FORMATS[values.itemsize]
    bits = values.view(int_type)
    bits &= -1 << mantissa_bits
    return values


def linear_log(values: np.ndarray) -> np.ndarray:
    """Invert the piecewise linear exponential. ``values`` must be positive."""
    mantissas, exponents = np.frexp(values)
    return (exponents + 2 * mantissas - 2) / LOG2_E
