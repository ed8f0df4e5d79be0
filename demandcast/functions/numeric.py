"""Column expressions for the forecast's integer arithmetic.

The model works in whole search counts: every division truncates toward
zero, and a zero or missing denominator yields zero instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero to a bigint; null, NaN or overflow give 0."""
    return F.coalesce(value.try_cast("bigint"), F.lit(0).cast("bigint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double-precision quotient; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_div(total: str, count: str) -> Column:
    """``total div count`` on two named integer columns, truncated toward zero."""
    return F.expr(f"`{total}` div `{count}`")


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half away from zero, judged on the value's shortest decimal form."""
    return F.round(value, places)
