"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and staged, which fixes the partition boundaries. Starting
offsets are then computed from the partition statistics, at most one row per shuffle partition.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.runtime.scratch import StagedTable, stage

PARTITION_ID_COL = "_block"
ROW_ID_COL = "_row_id"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> StagedTable:
    """Prepend ``output_col``, numbering the rows from 1 to n by ``order_by``, without gaps.

    Tied rows get consecutive numbers, so ``order_by`` should break ties between distinct rows.
    """
    staged = _stage_sorted_partitions(df, order_by)
    row_number = _position(_collect_partition_stats(staged))
    return replace(
        staged, rows=staged.rows.select(row_number.alias(output_col), *df.columns)
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add each row's ``position``, and an integer column's ``running_total`` and ``grand_total``."""
    staged = _stage_sorted_partitions(df, order_by)
    stats = _collect_partition_stats(staged, total=sum_or_zero(amount_col))
    *preceding_totals, grand_total = accumulate(stats["total"], initial=0)
    window = (
        Window.partitionBy(PARTITION_ID_COL)
        .orderBy(ROW_ID_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _get_partition_value(preceding_totals) + F.sum(
        F.zeroifnull(amount_col)
    ).over(window)
    return staged.rows.select(
        *df.columns,
        _position(stats).alias("position"),
        running_total.alias("running_total"),
        F.lit(grand_total).cast("bigint").alias("grand_total"),
    )


def _stage_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> StagedTable:
    """Sort and stage ``df``, breaking ties by input partition so equal rows can span partitions."""
    return stage(
        df.withColumn(PARTITION_ID_COL, F.spark_partition_id())
        .orderBy(*order_by, PARTITION_ID_COL)
        .withColumns(
            {
                PARTITION_ID_COL: F.spark_partition_id(),
                ROW_ID_COL: F.monotonically_increasing_id(),
            }
        )
    )


def _collect_partition_stats(
    staged: StagedTable, **extra_aggs: Column
) -> dict[str, list[int]]:
    """Collect each aggregate as a list indexed by partition id, with 0 for empty partitions."""
    aggregates = {"first_id": F.min(ROW_ID_COL), "rows": F.count("*"), **extra_aggs}
    stats_df = staged.rows.groupBy(PARTITION_ID_COL).agg(
        *(c.alias(name) for name, c in aggregates.items())
    )
    by_partition = {row[PARTITION_ID_COL]: row for row in stats_df.collect()}
    partition_ids = range(max(by_partition, default=0) + 1)
    return {
        name: [by_partition[i][name] if i in by_partition else 0 for i in partition_ids]
        for name in aggregates
    }


def _position(stats: dict[str, list[int]]) -> Column:
    preceding_counts = accumulate(stats["rows"], initial=0)
    offsets = [
        count + 1 - first_id
        for count, first_id in zip(preceding_counts, stats["first_id"])
    ]
    return F.col(ROW_ID_COL) + _get_partition_value(offsets)


def _get_partition_value(values: list[int]) -> Column:
    return F.get(F.lit(values), F.col(PARTITION_ID_COL))
