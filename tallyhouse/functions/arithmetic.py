"""Integer arithmetic. Amounts are stored in whole currency units, so division truncates."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` truncated toward zero, or null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def whole_average(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Return the mean of the non-null values in a group or window, truncated toward zero."""
    total, count = F.sum(value), F.count(value)
    if over is not None:
        total, count = total.over(over), count.over(over)
    return integer_divide(total, count)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def format_percentage(part: Column, total: Column) -> Column:
    """Format a non-negative ratio as a percentage such as ``50%`` or ``33.33%``.

    An undefined ratio yields just ``%``. Rounds half up to two decimal places using exact
    arithmetic, because a double would round 1.005 down.
    """
    part = part.cast("decimal(20, 0)")
    total = total.cast("decimal(20, 0)")
    basis_points = integer_divide(part * 20000 + total, total * 2)
    formatted = F.call_function("format_number", basis_points / 100, F.lit("0.##"))
    return F.concat_ws("", formatted, F.lit("%"))
