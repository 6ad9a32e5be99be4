"""String expressions. "Space" always means U+0020; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_key(value: Column | str) -> Column:
    """Normalise a business key for comparison by upper-casing it and trimming trailing spaces."""
    return F.upper(F.rtrim(value))


def is_padded(column: str) -> Column:
    """Check whether the value starts or ends with a space."""
    return F.col(column) != F.trim(column)


def has_leading_space(column: str) -> Column:
    """Check a non-blank value for leading spaces, the only padding that breaks key matching."""
    return F.rtrim(column) != F.trim(column)


def strip_prefix(column: str, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix``, ignoring case."""
    has_prefix = F.upper(F.substring(column, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(column, F.lit(len(prefix) + 1))).otherwise(
        F.col(column)
    )


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first name, a space and last name, treating nulls as empty strings."""
    return F.concat_ws("", first_name, F.lit(" "), last_name)
