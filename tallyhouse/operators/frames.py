"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    unioned_df = union_all(dfs)
    if len(dfs) == 1:
        return unioned_df
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repeat_rows(rows: DataFrame, count_col: str, index_col: str = "copy") -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Counts must be positive. Large counts are split into chunks that are exploded in parallel.
    """
    chunk_start = F.explode(F.sequence(F.lit(1), count_col, F.lit(COPIES_PER_CHUNK)))
    chunk_end = F.least(count_col, F.col(index_col) + (COPIES_PER_CHUNK - 1))
    return (
        rows.withColumn(index_col, chunk_start)
        .repartition(*rows.columns, index_col)
        .withColumn(index_col, F.explode(F.sequence(index_col, chunk_end)))
        .drop(count_col)
    )
