"""Vector expressions over ``array<double>`` columns.

The second operand of each function is either another array column or a
constant vector given as a Python sequence (such as a cluster centre). A
constant vector is compiled into the expression as literals, so no join is
needed to compare every row with it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_vector(values) -> Column:
    """A constant ``array<double>``."""
    return F.array(*[F.lit(float(v)).cast("double") for v in values])


def _other(b) -> Column:
    if isinstance(b, (list, tuple)):
        return literal_vector(b)
    return _col(b)


def is_finite(x: Column) -> Column:
    """True for a non-null, finite double (not NaN, not infinite)."""
    return x.isNotNull() & (x > F.lit(float("-inf"))) & (x < F.lit(float("inf")))


def is_valid_vector(v, width: int) -> Column:
    """True when ``v`` is non-null, ``width`` long, and every element finite."""
    c = _col(v)
    return (c.isNotNull() & (F.size(c) == width)
            & F.coalesce(F.forall(c, is_finite), F.lit(False)))


def invalid_reason(v, width: int) -> Column:
    """``null``, ``width`` or ``element`` for an unusable vector; null for a valid one."""
    c = _col(v)
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.size(c) != width, F.lit("width"))
            .when(~F.coalesce(F.forall(c, is_finite), F.lit(False)), F.lit("element")))


def add(a, b) -> Column:
    """Element-wise ``a + b``."""
    return F.zip_with(_col(a), _other(b), lambda x, y: x + y)


def subtract(a, b) -> Column:
    """Element-wise ``a - b``."""
    return F.zip_with(_col(a), _other(b), lambda x, y: x - y)


def absolute(a) -> Column:
    """Element-wise ``|a|``."""
    return F.transform(_col(a), F.abs)


def divide(a, d: float) -> Column:
    """Element-wise ``a / d`` for a non-zero scalar ``d``."""
    if d == 0:
        raise ZeroDivisionError("vector divided by zero")
    return F.transform(_col(a), lambda x: x / F.lit(float(d)))


def midpoint(a, b) -> Column:
    """Element-wise ``(a + b) / 2``."""
    return F.zip_with(_col(a), _other(b), lambda x, y: (x + y) / F.lit(2.0))


def root(a) -> Column:
    """Element-wise square root; NaN for a negative element."""
    return F.transform(_col(a), F.sqrt)


def element_sum(a) -> Column:
    """Sum of the elements of ``a``."""
    return F.aggregate(_col(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def squared_distance(a, b) -> Column:
    """Squared Euclidean distance, pairing coordinates by position."""
    return element_sum(F.zip_with(_col(a), _other(b), lambda x, y: (x - y) * (x - y)))


def euclidean_distance(a, b) -> Column:
    """Euclidean distance."""
    return F.sqrt(squared_distance(a, b))


def l1_distance(a, b) -> Column:
    """Sum of absolute coordinate differences."""
    return element_sum(F.zip_with(_col(a), _other(b), lambda x, y: F.abs(x - y)))


def py_squared_distance(a, b) -> float:
    return math.fsum((x - y) * (x - y) for x, y in zip(a, b))


def py_l1_distance(a, b) -> float:
    return math.fsum(abs(x - y) for x, y in zip(a, b))
