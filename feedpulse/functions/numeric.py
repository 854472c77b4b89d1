"""Ratios and rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """The quotient of two counts, rounded half to even at ``digits`` decimals.

    Remainders are compared as whole numbers, so that 23/40 is a true half and
    gives 0.58. Null when the denominator is 0 or null.
    """
    scaled = numerator.cast("long") * F.lit(10**digits)
    rest = F.try_mod(scaled, denominator.cast("long"))
    whole = F.try_divide(scaled - rest, denominator)
    up = (2 * rest > denominator) | ((2 * rest == denominator) & (whole % 2 == 1))
    return (whole + up.cast("int")) / F.lit(10.0**digits)


def normal_p_value(z: Column) -> Column:
    """The chance that a standard normal value is at least as far from 0 as ``z``.

    Near 0 by the series of the error function, whose terms are all positive;
    further out by the continued fraction of its complement, so that small
    values keep their precision.
    """
    x = F.abs(z) / math.sqrt(2)
    density = F.exp(-x * x)
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit(60)),
        F.struct(x.alias("term"), x.alias("total")),
        lambda at, k: F.struct(
            (at.term * 2 * x * x / (2 * k + 1)).alias("term"), (at.total + at.term * 2 * x * x / (2 * k + 1)).alias("total")
        ),
    )
    near = 1 - 2 / math.sqrt(math.pi) * density * terms["total"]
    fraction = F.aggregate(F.sequence(F.lit(80), F.lit(1)), x, lambda below, k: x + k / 2 / below)
    return F.when(x < 2, near).otherwise(density / math.sqrt(math.pi) / fraction)
