"""Numeric column expressions that stay inside Spark's generated code.

The reports round averages and rank by the rounded value, so rounding must be
decided on the exact binary value of a double, and averages must not depend on
how rows are spread over partitions. Both are built from Spark built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_NAN = float("nan")
# Veltkamp splitting constant 2**27 + 1: splits a double into two halves whose
# products are exact, which gives the rounding error of a product (Dekker).
_SPLIT = 134217729.0
# Doubles at or above 2**52 have no fractional part.
_INTEGRAL_LIMIT = 4503599627370496.0


def _split(value: float) -> tuple[float, float]:
    c = _SPLIT * value
    hi = c - (c - value)
    return hi, value - hi


def round_half_away(x: Column, digits: int) -> Column:
    """Round ``x`` to ``digits`` decimals, judging halves on its exact binary value.

    ``1.005`` is stored just below the half and gives ``1.0``; ``206.25`` is an
    exact half and rounds away from zero to ``206.3``. The scaled product is
    computed with its exact rounding error, so the decision never depends on
    the error of the multiplication. NULL and NaN pass through.
    """
    scale = float(10 ** digits)
    b_hi, b_lo = _split(scale)
    ax = F.abs(x.cast("double"))
    y = ax * F.lit(scale)
    c = ax * F.lit(_SPLIT)
    a_hi = c - (c - ax)
    a_lo = ax - a_hi
    err = ((a_hi * F.lit(b_hi) - y) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    whole = F.floor(y).cast("double")
    frac = y - whole
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
    magnitude = (whole + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)
    signed = F.when(x < 0, -magnitude).otherwise(magnitude)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x.cast("double")), x.cast("double"))
        .when(y >= F.lit(_INTEGRAL_LIMIT), x.cast("double"))
        .otherwise(signed)
    )


def exact_mean(col: Column | str, scale: int = 6, precision: int = 18) -> Column:
    """Aggregate: mean of a numeric column that does not depend on row order.

    Values are summed as ``decimal(precision, scale)``, which is exact for
    measures typed with up to ``scale`` decimals, so every partitioning gives
    the same double. What the decimals leave out is summed besides, so finer and
    larger values count in full. NULLs are ignored; any NaN makes the mean NaN.
    Returns NULL for a group without values.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_double = c.cast("double")
    dec = as_double.try_cast(DecimalType(precision, scale))
    n = F.count(c)
    has_nan = F.max(F.isnan(as_double))
    rest = F.sum(as_double - F.coalesce(dec.cast("double"), F.lit(0.0)))
    mean = (F.coalesce(F.sum(dec).cast("double"), F.lit(0.0)) + rest) / n
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(has_nan, F.lit(_NAN))
        .otherwise(mean)
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation over the rows where both values are non-NULL.

    NULL with fewer than two pairs or when either side is constant, NaN when a
    used value is NaN, otherwise a value clamped to [-1, 1]. Unlike ``corr`` it
    never divides by zero, so it is safe under ANSI mode.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc.cast("double"))
    ys = F.when(both, yc.cast("double"))
    n = F.count_if(both)
    has_nan = F.max(F.when(both, F.isnan(xs) | F.isnan(ys)))
    constant = (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    r = F.try_divide(F.covar_pop(xs, ys), F.sqrt(F.var_pop(xs) * F.var_pop(ys)))
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(has_nan, F.lit(_NAN))
        .when(constant, F.lit(None).cast("double"))
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    )


def least_squares(x: Column | str, y: Column | str) -> tuple[Column, Column, Column, Column]:
    """Aggregates of the ordinary least-squares line ``y = intercept + slope * x``.

    Returns ``(slope, intercept, r2, n)`` over rows where both are non-NULL.
    Slope, intercept and r2 are NULL with fewer than two rows or constant x;
    r2 is NULL when y is constant as well.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc.cast("double"))
    ys = F.when(both, yc.cast("double"))
    n = F.count_if(both)
    defined = (n >= 2) & (F.min(xs) != F.max(xs))
    slope = F.try_divide(F.covar_pop(xs, ys), F.var_pop(xs))
    intercept = F.avg(ys) - slope * F.avg(xs)
    var_y = F.var_pop(ys)
    r2 = F.when(F.min(ys) == F.max(ys), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.covar_pop(xs, ys) * F.covar_pop(xs, ys), F.var_pop(xs) * var_y)
    )
    null = F.lit(None).cast("double")
    return (
        F.when(defined, slope).otherwise(null),
        F.when(defined, intercept).otherwise(null),
        F.when(defined, r2).otherwise(null),
        n.cast("long"),
    )


def is_finite(c: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
