"""Message formatting with Spark expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(value: Column) -> Column:
    """1234567 as '1,234,567'; 'n/a' for null."""
    return F.coalesce(F.format_number(value, 0), F.lit("n/a"))


def fixed(value: Column, digits: int = 2) -> Column:
    return F.coalesce(F.format_number(value, digits), F.lit("n/a"))


def percent(value: Column, digits: int = 0) -> Column:
    """A ratio as a percent: 0.1234 as '12%' (digits 0) or '12.34%' (digits 2)."""
    return F.coalesce(F.concat(F.format_number(value * F.lit(100.0), digits), F.lit("%")), F.lit("n/a"))


def signed_percent(value: Column, digits: int = 0) -> Column:
    """A change as '+12%' or '-3%'; 'n/a' for null."""
    sign = F.when(value > 0, F.lit("+")).otherwise(F.lit(""))
    return F.coalesce(F.concat(sign, F.format_number(value * F.lit(100.0), digits), F.lit("%")), F.lit("n/a"))
