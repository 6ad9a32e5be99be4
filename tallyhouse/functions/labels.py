"""Expressions that map codes and numbers to readable labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(
    cases: Sequence[tuple[Column, str]], default: Column | str | None
) -> Column:
    """Return the label of the first true condition, or ``default`` if all are false or null."""
    (condition, label), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def decode(
    code: Column | str, labels: Mapping[str, str], default: Column | str
) -> Column:
    """Map a trimmed code to its label, ignoring case. Keys in ``labels`` must be upper case."""
    normalised = F.upper(F.trim(code))
    return case_when(
        [(normalised == key, label) for key, label in labels.items()], default
    )


def band_by_upper_bound(
    value: Column, labels: Mapping[int, str], default: str
) -> Column:
    """Bucket ``value`` by inclusive upper bound, using ``default`` if null or out of range."""
    return case_when(
        [(value <= bound, labels[bound]) for bound in sorted(labels)], default
    )


def band_by_lower_bound(
    value: Column, labels: Mapping[int, str], default: str
) -> Column:
    """Bucket ``value`` by inclusive lower bound, using ``default`` if null or out of range."""
    bounds = sorted(labels, reverse=True)
    return case_when([(value >= bound, labels[bound]) for bound in bounds], default)


def sign_label(value: Column, positive: str, negative: str, default: str) -> Column:
    """Label ``value`` by its sign, using ``default`` for zero and null."""
    return case_when([(value > 0, positive), (value < 0, negative)], default)
