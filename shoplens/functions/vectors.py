"""Column expressions over dense vectors stored as ``array<float>``.

Checks and normalisation run as Spark higher-order functions, so they stay on
the JVM. The heavy similarity work lives in ``operators.search``, which runs
blocked matrix products per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

_INF = float("inf")


def has_bad_value(vec) -> Column:
    """True when an element is null, NaN or infinite."""
    return F.exists(col_of(vec), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(_INF)))


def all_zero(vec) -> Column:
    return F.forall(col_of(vec), lambda x: x == F.lit(0.0))


def vector_problem(vec, dims: int = 32, model=None, expected_model: str = "enc-2") -> Column:
    """First reason a vector cannot be searched, or null when it can.

    Reasons in order: 'null', 'legacy_model' (only when ``model`` is given),
    'bad_length', 'bad_value', 'zero'. A vector that is not unit length is
    fine: search normalises it.
    """
    v = col_of(vec)
    expr = F.when(v.isNull(), F.lit("null"))
    if model is not None:
        m = col_of(model)
        expr = expr.when(m.isNull() | (m != F.lit(expected_model)), F.lit("legacy_model"))
    return (expr.when(F.size(v) != F.lit(dims), F.lit("bad_length"))
            .when(has_bad_value(v), F.lit("bad_value"))
            .when(all_zero(v), F.lit("zero")))


def sum_squares(vec) -> Column:
    return F.aggregate(col_of(vec), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(vec) -> Column:
    return F.sqrt(sum_squares(vec))


def l2_normalize(vec) -> Column:
    """Unit-length ``array<double>``; zeros stay zeros; null, NaN or inf give null."""
    v = col_of(vec)
    n = l2_norm(v)
    unit = F.transform(v, lambda x: x.cast("double") / n)
    zeros = F.transform(v, lambda x: F.lit(0.0).cast("double"))
    return (F.when(v.isNull() | has_bad_value(v), F.lit(None).cast("array<double>"))
            .when(n == F.lit(0.0), zeros)
            .otherwise(unit))


def dot(a, b) -> Column:
    """Dot product in double precision of two equal-length arrays."""
    return F.aggregate(F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def cosine(a, b) -> Column:
    """Cosine similarity; 0 when either vector is zero."""
    den = l2_norm(a) * l2_norm(b)
    return F.when(den == F.lit(0.0), F.lit(0.0)).otherwise(dot(a, b) / den)


def mean_pool(token_vectors, mask) -> Column:
    """Masked mean of per-token vectors; the divisor is at least 1e-9.

    ``token_vectors`` is ``array<array<float>>`` (tokens x dims) and ``mask``
    ``array<int>`` (1 for a real token, 0 for padding).
    """
    tv = col_of(token_vectors)
    m = col_of(mask)
    dims = F.size(F.element_at(tv, 1))
    count = F.greatest(F.aggregate(m, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double")),
                       F.lit(1e-9))
    masked = F.zip_with(tv, m, lambda v, w: F.transform(v, lambda x: x.cast("double") * w.cast("double")))
    zero = F.array_repeat(F.lit(0.0).cast("double"), dims)
    summed = F.aggregate(masked, zero, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    return F.when(F.size(tv) == 0, F.array().cast("array<double>")).otherwise(
        F.transform(summed, lambda x: x / count))


def to_float_array(vec) -> Column:
    return col_of(vec).cast("array<float>")
