"""Numeric column functions: finiteness checks, transforms, binning, scaling and rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierfit.functions import sql

# Supported numeric transforms, mapped to the Spark functions that implement them.
TRANSFORMS = {"raw": "double", "sqrt": "sqrt", "cbrt": "cbrt", "log": "ln"}


def literal(value: float | None) -> Column:
    """Return a double literal. None and NaN become null."""
    return F.expr(sql.number(value))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity. Null stays null."""
    return F.abs(apply_transform(value, "raw")) < math.inf


def finite(value: Column) -> Column:
    """Return the value as a double, or null if it is not finite. Adding zero normalizes -0.0 to 0.0."""
    return F.when(is_finite(value), value + 0.0)


def apply_transform(value: Column, transform: str) -> Column:
    """Apply one of ``TRANSFORMS`` and return a double. Values outside its domain give null or NaN."""
    return F.call_function(TRANSFORMS[transform], value)


def equal_width_bin(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the zero-based bin index over ``[low, high]``, or null for non-finite values. The last bin is closed."""
    bin_index = (
        F.least((value - low) / (high - low) * bins, F.lit(bins - 1)).cast("int")
        if high > low
        else F.lit(0)
    )
    return F.when(is_finite(value), bin_index)


def rescale(value: Column, offset: float, scale: float) -> Column:
    """Return ``(value - offset) / scale``, or null if the value is not finite or the scale is 0 or NaN."""
    return (finite(value) - offset) / scale if scale > 0 else literal(None)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null and NaN pass through, unlike with ``least`` and ``greatest`` alone."""
    clamped = F.least(F.greatest(value, literal(low)), literal(high))
    return F.when(value <= math.inf, clamped).otherwise(value)


def to_tenths(value: Column) -> Column:
    """Round to one decimal place using half-even rounding."""
    return F.rint(value * 10) / 10


def is_non_constant(value: Column) -> Column:
    """Aggregate to true unless all values are equal. Unlike a variance check, this is immune to rounding error."""
    return F.min(value) < F.max(value)


def root_mean_square(value: Column) -> Column:
    """Aggregate a column to its root mean square, which is the RMSE for a column of errors."""
    return F.sqrt(F.avg(value * value))


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r for two columns without nulls. Return null for a constant column, where ``corr`` fails."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), clamp(r, -1, 1))
