"""Column expressions for factor vectors, all computed in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# More terms would make a generated method too long for the JVM to compile.
_MAX_UNROLLED_RANK = 24


def dot(left: str, right: str, max_rank: int) -> Column:
    """Return the dot product of two vectors of at most ``max_rank`` elements, summed in index order.

    The sum is unrolled for small ranks, because higher-order functions prevent whole-stage codegen.
    """
    if max_rank > _MAX_UNROLLED_RANK:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda total, value: total + value)
    terms = (
        f"coalesce(double(get(`{left}`, {i})) * get(`{right}`, {i}), 0D)"
        for i in range(max_rank)
    )
    return F.expr(" + ".join(["0D", *terms]))


def _add_square(total: Column, value: Column) -> Column:
    return total + value.cast("double") * value


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of a vector."""
    return F.aggregate(vector, F.lit(0.0), _add_square)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit length. The vector must be nonzero."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        _add_square,
        lambda total: F.transform(vector, lambda value: value / F.sqrt(total)),
    )


def is_zero(vector: Column | str) -> Column:
    """Check whether every element is exactly zero, with no tolerance."""
    return F.forall(vector, lambda value: value == 0)
