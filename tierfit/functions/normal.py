"""The standard normal quantile in built-in arithmetic, accurate to about 1e-16."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.functions import sql

# Numerator and denominator coefficients, by rising power, of the three rational approximations
# in Wichura, "The Percentage Points of the Normal Distribution", Applied Statistics 37 (1988).
_CENTRAL_COEFFICIENTS = (
    (3.3871328727963666080e0, 1.0),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (2.5090809287301226727e3, 5.2264952788528545610e3),
)
_NEAR_TAIL_COEFFICIENTS = (
    (1.42343711074968357734e0, 1.0),
    (4.63033784615654529590e0, 2.05319162663775882187e0),
    (5.76949722146069140550e0, 1.67638483018380384940e0),
    (3.64784832476320460504e0, 6.89767334985100004550e-1),
    (1.27045825245236838258e0, 1.48103976427480074590e-1),
    (2.41780725177450611770e-1, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.47593808499534494600e-4),
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_COEFFICIENTS = (
    (6.65790464350110377720e0, 1.0),
    (5.46378491116411436990e0, 5.99832206555887937690e-1),
    (1.78482653991729133580e0, 1.36929880922735805310e-1),
    (2.96560571828504891230e-1, 1.48753612908506148525e-2),
    (2.65321895265761230930e-2, 7.86869131145613259100e-4),
    (1.24266094738807843860e-3, 1.84631831751005468180e-5),
    (2.71155556874348757815e-5, 1.42151175831644588870e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def with_normal_quantile(
    df: DataFrame, below: Column, above: Column, output: str
) -> DataFrame:
    """Add the z that divides the standard normal distribution in the ratio ``below : above``.

    Taking both sides instead of one probability keeps the upper tail as precise as the lower.
    The projections are separate so that each polynomial's argument is computed once per row.
    """
    total = (below + above).cast("double")
    offset, depth = F.col("_offset"), F.col("_depth")
    is_central = F.abs(offset) <= 0.425
    is_near = depth <= 5
    argument = (
        F.when(is_central, 0.180625 - offset * offset)
        .when(is_near, depth - 1.6)
        .otherwise(depth - 5)
    )
    quantile = (
        F.when(is_central, offset * _rational_function(_CENTRAL_COEFFICIENTS, "_x"))
        .when(
            is_near,
            F.signum(offset) * _rational_function(_NEAR_TAIL_COEFFICIENTS, "_x"),
        )
        .otherwise(F.signum(offset) * _rational_function(_FAR_TAIL_COEFFICIENTS, "_x"))
    )
    return (
        df.withColumn("_offset", (below - above) / (2 * total))
        .withColumn("_depth", F.sqrt(-F.log(F.least(below, above) / total)))
        .withColumn("_x", argument)
        .withColumn(output, quantile)
        .drop("_offset", "_depth", "_x")
    )


def _rational_function(coefficients: Sequence[tuple[float, float]], x: str) -> Column:
    numerator, denominator = zip(*coefficients)
    return F.expr(f"{_polynomial(numerator, x)} / {_polynomial(denominator, x)}")


def _polynomial(coefficients: Sequence[float], x: str) -> str:
    first, *rest = coefficients
    return (
        f"({sql.number(first)} + {x} * {_polynomial(rest, x)})"
        if rest
        else sql.number(first)
    )
