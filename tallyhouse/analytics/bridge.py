"""Year-over-year revenue bridge: price, volume, and new and lost product effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.model.star import Star


def revenue_bridge(star: Star) -> DataFrame:
    """Decompose the year-over-year change in sales for each year and category.

    A product sold in only one of the two years is new or lost. For the others, current units are
    valued at the prior year's mean price, truncated to whole currency units. That value minus
    prior-year sales is the volume effect, and the remainder is the price effect. The components
    reconcile exactly. Lines with a null date or amount, or a null or zero quantity, are excluded.
    """
    yearly_sales = (
        star.dated()
        .sales("product_ref", "category", "order_year", "sales_amount", "quantity")
        .filter("sales_amount IS NOT NULL AND quantity != 0")
        .groupBy("product_ref", "category", "order_year")
        .agg(
            F.expr("sum(sales_amount) AS sales"),
            F.expr("sum(abs(bigint(quantity))) AS units"),
        )
    )
    # Emit each product-year twice: as the current year and as the next year's baseline.
    year_over_year = (
        yearly_sales.selectExpr(
            "product_ref",
            "category",
            "stack(2, order_year, sales, units, NULL, NULL,"
            " order_year + 1, NULL, NULL, sales, units)"
            " AS (order_year, sales, units, sales_before, units_before)",
        )
        .groupBy("product_ref", "category", "order_year")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("sales", "units", "sales_before", "units_before")
            )
        )
    )
    sales = F.col("sales")
    prior_sales = F.col("sales_before")
    sales_at_prior_price = F.expr(
        "CAST(units AS DECIMAL(19)) * sales_before DIV units_before"
    )
    components = {
        "previous_sales": prior_sales,
        "new_sales": F.when(prior_sales.isNull(), sales),
        "lost_sales": F.when(sales.isNull(), prior_sales),
        "volume_effect": sales_at_prior_price - prior_sales,
        "price_effect": sales - sales_at_prior_price,
        "current_sales": sales,
    }
    year = F.col("order_year")
    global_window = Window.partitionBy()
    is_covered = (year > F.min(year).over(global_window)) & (
        year < F.max(year).over(global_window)
    )
    return (
        year_over_year.groupBy("order_year", "category")
        .agg(
            *(
                sum_or_zero(component).alias(name)
                for name, component in components.items()
            )
        )
        .withColumn("is_covered", is_covered)
        .filter("is_covered")
        .drop("is_covered")
    )
