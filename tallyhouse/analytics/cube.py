"""The dashboard cube: sales by year, country and category with every subtotal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.model.star import Star
from tallyhouse.operators.aggregation import GROUPING_ID_COL, cube_distinct_counts
from tallyhouse.operators.frames import union_all
from tallyhouse.runtime.scratch import stage

DASHBOARD_DIMENSIONS = ("order_year", "country", "category")


def sales_cube(
    star: Star, dimensions: Sequence[str] = DASHBOARD_DIMENSIONS
) -> DataFrame:
    """Compute sales, units and exact order and customer counts for every subset of ``dimensions``.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from nulls in the data. It has
    a bit set for each rolled-up dimension, with the last dimension as the least significant bit.
    """
    columns = (*dimensions, "order_number", "customer_ref", "sales_amount", "quantity")
    # Materialise these rows so the upstream joins run only once for all three aggregations.
    lines = stage(star.sales(*columns)).rows
    sums = [
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("quantity").alias("quantity"),
    ]
    base_agg = lines.groupBy(*dimensions).agg(*sums)
    partial_cubes = [
        base_agg.cube(*dimensions).agg(
            F.grouping_id().cast("int").alias(GROUPING_ID_COL), *sums
        ),
        cube_distinct_counts(lines, dimensions, "order_number", "orders"),
        cube_distinct_counts(lines, dimensions, "customer_ref", "customers"),
    ]
    return (
        union_all(partial_cubes)
        .groupBy(GROUPING_ID_COL, *dimensions)
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            sum_or_zero("orders").alias("total_orders"),
            sum_or_zero("customers").alias("total_customers"),
        )
    )
