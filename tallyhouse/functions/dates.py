"""Date arithmetic. Differences count calendar boundaries crossed, not elapsed time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def calendar_year_diff(start: Column | str, end: Column | str) -> Column:
    """Count the year boundaries between two dates: 31 December to 1 January is one year."""
    return F.year(end) - F.year(start)


def calendar_month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is one month."""
    return calendar_year_diff(start, end) * 12 + F.month(end) - F.month(start)


def parse_yyyymmdd(column: str, strict: bool = False) -> Column:
    """Parse a ``yyyymmdd`` integer column, returning null unless it is a valid eight-digit date.

    Date parts are extracted arithmetically, which is many times faster than string parsing.
    ``make_date`` raises on invalid dates, so they are validated first unless ``strict`` is set.

    Keep this expression short. Predicate pushdown duplicates it, and a stage whose generated code
    exceeds the JIT compiler's size limit runs several times slower.
    """
    value = f"`{column}`"
    # Multiplication generates less code than division. Truncation is safe because no valid date
    # scales to within floating-point error of an integer.
    year = f"int({value} * 1e-4)"
    month = f"int({value} * 1e-2) % 100"
    day = f"{value} % 100"
    # With zero-based days, day 00 wraps to 99 and is out of range for every month.
    is_regular_day = f"({value} - 1) % 100 < get(array{(0, *DAYS_IN_MONTH)}, {month})"
    # 29 February is valid if the year is divisible by 4, or by 400 for century years.
    is_leap_day = f"{value} % if({value} % 1000000 = 229, 4000000, 40000) = 229"
    is_parseable = f"{value} >= 10000000 AND {value} <= 99999999"
    if not strict:
        is_parseable += f" AND ({is_regular_day} OR {is_leap_day})"
    return F.expr(f"if({is_parseable}, make_date({year}, {month}, {day}), NULL)")
