"""Aggregations and exact distinct counts that shuffle fewer rows than Spark's default plans."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.skew import repartition_by_keys, compute_salt

GROUPING_ID_COL = "rolled_up"
SALT_COL = "_slice"
SALTS_PER_TASK = 4

# An aggregate function (sum, min or max) and its input column. Each can merge its partial results.
Measure = tuple[Callable[[Column | str], Column], str]


def aggregate_measures(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Group ``df`` and compute the named measures."""
    agg_exprs = (
        agg_fn(source).alias(name) for name, (agg_fn, source) in measures.items()
    )
    return df.groupBy(*by).agg(*agg_exprs)


def aggregate_with_distinct_counts(
    df: DataFrame,
    by: Sequence[str],
    distinct: Mapping[str, str],
    measures: Mapping[str, Measure],
    may_be_large: Column | bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Group ``df``, count the distinct non-null values of some columns and compute measures.

    Spark would expand each row once per distinct count and once more for the measures. Here each
    row is shuffled once, into ``tasks`` partitions, and unsalted groups are counted in one step.
    Groups flagged by ``may_be_large`` are salted, then their distinct values are merged and counted.

    ``may_be_large`` must be constant within a group. It does not otherwise affect the result.
    """
    if len(distinct) == 1:
        return _aggregate_with_single_distinct(df, by, distinct, measures)
    salt = compute_salt(SALTS_PER_TASK * (tasks or 1), *distinct.values())
    salted_df = df.withColumn(SALT_COL, F.when(F.lit(may_be_large), salt))
    set_aggs = {name: (F.collect_set, column) for name, column in distinct.items()}
    per_salt_df = aggregate_measures(
        repartition_by_keys(salted_df, [*by, SALT_COL], tasks),
        [*by, SALT_COL],
        set_aggs | measures,
    )

    is_unsalted = F.isnull(SALT_COL)
    value_cols = {name: f"_value_{name}" for name in distinct}
    exploded_df = per_salt_df.select(
        *by,
        *(
            F.when(is_unsalted, F.size(name)).otherwise(0).alias(name)
            for name in distinct
        ),
        *measures,
        F.when(~is_unsalted, _to_sparse_structs(value_cols)).alias("_entries"),
    ).select(
        *by,
        *distinct,
        *measures,
        F.posexplode_outer("_entries").alias("_index", "_entry"),
    )
    merge_aggs = {name: (F.sum, name) for name in distinct}
    merge_aggs |= {name: (agg_fn, name) for name, (agg_fn, _) in measures.items()}
    # Keep each salt's partial aggregates on its first exploded row only, to avoid double counting.
    partials = (
        F.when(F.zeroifnull("_index") == 0, F.col(name)).alias(name)
        for name in merge_aggs
    )
    flattened_df = exploded_df.select(*by, "_entry.*", *partials)
    per_value_df = aggregate_measures(
        flattened_df, [*by, *value_cols.values()], merge_aggs
    )
    return per_value_df.groupBy(*by).agg(
        *(
            (sum_or_zero(name) + F.count(column)).alias(name)
            for name, column in value_cols.items()
        ),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
    )


def cube_distinct_counts(
    df: DataFrame, dimensions: Sequence[str], distinct_col: str, output_col: str
) -> DataFrame:
    """Count the distinct non-null values of ``distinct_col`` for every subset of ``dimensions``.

    ``rolled_up`` is the grouping set's ``grouping_id``. Cells with no values are omitted.

    A cube with a distinct count shuffles each row once per grouping set. Here each value is reduced
    to the set of finest-grain cells it occurs in, which is bounded by the cube size regardless of
    row count. There are few distinct cell sets, and only these are expanded to the grouping sets.
    """
    cell_sets_df = (
        df.dropna(subset=distinct_col)
        .groupBy(distinct_col)
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .count()
    )
    rollups = F.array(
        *(_roll_up_cells(dimensions, gid) for gid in range(2 ** len(dimensions)))
    )
    # Cells are sorted, so duplicates are adjacent; array_distinct would compare structs pairwise.
    distinct_cells = F.filter(
        "cells", lambda cell, i: ~cell.eqNullSafe(F.get("cells", i - 1))
    )
    return (
        cell_sets_df.select(
            "count", F.posexplode(rollups).alias(GROUPING_ID_COL, "cells")
        )
        .select("count", GROUPING_ID_COL, F.inline(distinct_cells))
        .groupBy(GROUPING_ID_COL, *dimensions)
        .agg(F.sum("count").alias(output_col))
    )


def _aggregate_with_single_distinct(
    df: DataFrame,
    by: Sequence[str],
    distinct: Mapping[str, str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Pre-aggregate by the one distinct column, reducing rows and skew without row expansion."""
    [(count_col, distinct_col)] = distinct.items()
    per_value_df = df.groupingSets([[*by, distinct_col]], *by, distinct_col).agg(
        *(agg_fn(source).alias(name) for name, (agg_fn, source) in measures.items()),
        F.isnotnull(distinct_col).alias("_counts"),
    )
    return per_value_df.groupBy(*by).agg(
        F.count_if("_counts").alias(count_col),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
    )


def _to_sparse_structs(fields: Mapping[str, str]) -> Column:
    """Concatenate arrays, wrapping each element in a struct with only its array's field set."""

    def to_struct_array(array_col: str) -> Column:
        def to_struct(element: Column) -> Column:
            values = {array_col: element}
            return F.struct(
                *(
                    F.lit(values.get(name)).alias(field)
                    for name, field in fields.items()
                )
            )

        return F.transform(array_col, to_struct)

    return F.concat(*map(to_struct_array, fields))


def _roll_up_cells(dimensions: Sequence[str], grouping_id: int) -> Column:
    excluded = {
        dim for bit, dim in enumerate(reversed(dimensions)) if grouping_id >> bit & 1
    }

    def roll_up(cell: Column) -> Column:
        fields = (
            F.when(F.lit(dim not in excluded), cell[dim]).alias(dim)
            for dim in dimensions
        )
        return F.struct(*fields)

    return F.sort_array(F.transform("cells", roll_up))
