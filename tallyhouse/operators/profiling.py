"""Single-pass data profiling."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based position, type, row count and null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def count_null_fields(df: DataFrame) -> Column:
    """Return an aggregate that counts the nulls across all columns of ``df``."""
    return F.expr(" + ".join(f"count_if(`{name}` IS NULL)" for name in df.columns))


def sum_text_length(df: DataFrame) -> Column:
    """Return an aggregate that sums the lengths, in code points, of all string columns of ``df``."""
    lengths = [
        sum_or_zero(F.length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return reduce(operator.add, lengths, F.lit(0).cast("bigint"))
