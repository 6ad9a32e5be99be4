"""Column expressions shared by the corpus operators. Built-in functions only."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of letters, digits and non-ASCII characters. Separators are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges in turn.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lower-case only A to Z, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(column: str = "text") -> Column:
    """Split a text column into an array of lower-cased words."""
    return F.regexp_extract_all(
        lower_ascii(text_or_empty(column)), F.lit(WORD_PATTERN), 0
    )


def to_hex(number: Column) -> Column:
    """Format a 64-bit integer as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array, avoiding the JVM call per element that ``lit`` would make."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending ``sorted_values`` that are less than ``value``, using binary search."""
    constants = long_array(sorted_values)
    steps = [1 << power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(acc: Column, step: Column) -> Column:
        is_below = F.get(constants, (acc + step - 1).cast("int")) < value
        return F.when(is_below, acc + step).otherwise(acc)

    return F.aggregate(long_array(steps), F.lit(0).cast("bigint"), advance).cast("int")


def split_into_runs(
    items: Column,
    in_same_run: Callable[[Column, Column], Column],
    summarise_run: Callable[[Column, Column], Column],
) -> Column:
    """Split an array wherever adjacent elements do not satisfy ``in_same_run``.

    ``summarise_run`` receives the first and last element of each run.
    """

    def build_runs(array: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~in_same_run(
                F.get(array, index - 1), F.get(array, index)
            ).eqNullSafe(True)

        run_starts = F.filter(array, lambda _, index: is_boundary(index))
        run_ends = F.filter(array, lambda _, index: is_boundary(index + 1))
        return F.zip_with(run_starts, run_ends, summarise_run)

    return bind(items, build_runs)
