"""Building blocks of data-quality checks."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import has_leading_space, is_padded


def find_invalid_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key``, with their ``row_count``."""
    counts_df = rows.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts_df.filter(F.isnull(key) | (F.col("row_count") > 1))


def find_untrimmed_rows(
    rows: DataFrame, columns: Sequence[str], trailing: bool = False
) -> DataFrame:
    """Return rows with leading spaces in any of ``columns``; ``trailing`` checks both ends."""
    predicate = is_padded if trailing else has_leading_space
    return rows.filter(reduce(operator.or_, map(predicate, columns)))


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and ``value``, including nulls."""
    return _count_values(_unpivot_columns(rows, columns))


def padded_value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` for values padded at either end, with a ``has_leading`` flag."""
    padded_df = _unpivot_columns(rows, columns).filter(is_padded("value"))
    return _count_values(padded_df).withColumn(
        "has_leading", has_leading_space("value")
    )


def _unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.unpivot([], list(columns), "column_name", "value")


def _count_values(unpivoted_df: DataFrame) -> DataFrame:
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )
