"""Sales time series. Lines without an order date are excluded.

Window functions run over per-period aggregates, so the number of periods bounds partition size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero, whole_average
from tallyhouse.functions.labels import sign_label
from tallyhouse.model.star import REVENUE, Star


def sales_by_day(star: Star) -> DataFrame:
    """Return total sales for each day with at least one order line."""
    return star.dated().totals("order_date", total_sales=REVENUE).orderBy("order_date")


def sales_by_period(star: Star, period: Column, alias: str) -> DataFrame:
    """Aggregate sales, distinct customers and units by ``period``, an order date expression."""
    return (
        star.dated()
        .sales("order_date", "customer_ref", "sales_amount", "quantity")
        .groupBy(period.alias(alias))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.count_distinct("customer_ref").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy(alias)
    )


def sales_by_month(star: Star) -> DataFrame:
    """Aggregate sales by month, with each month's start date, year and month number."""
    monthly_sales = sales_by_period(star, F.trunc("order_date", "month"), "order_date")
    return monthly_sales.select(
        "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        *monthly_sales.columns[1:],
    )


def sales_by_month_of_year(star: Star) -> DataFrame:
    """Aggregate sales by month number (1 to 12) across all years to show seasonality."""
    return sales_by_period(star, F.month("order_date"), "order_month")


def sales_by_year(star: Star) -> DataFrame:
    """Aggregate sales by year."""
    return sales_by_period(star, F.year("order_date"), "order_year")


def running_sales(star: Star, **reset_periods: str | None) -> DataFrame:
    """Return monthly sales with running totals. Each keyword maps a column to its reset period.

    For example, ``all_time=None, year_to_date="year"``; ``"quarter"`` and ``"month"`` work too.
    """
    monthly_sales = star.dated().totals("order_month", total_sales=REVENUE)
    running_totals = {
        name: F.sum("total_sales").over(_cumulative_window(period))
        for name, period in reset_periods.items()
    }
    series = monthly_sales.withColumnRenamed("order_month", "order_date").withColumns(
        running_totals
    )
    return series.orderBy("order_date")


def running_sales_yearly(star: Star) -> DataFrame:
    """Return yearly sales with a running total and the cumulative average of yearly mean prices."""
    yearly_sales = (
        star.dated()
        .sales("order_date", "sales_amount", "price")
        .groupBy(F.trunc("order_date", "year").alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            whole_average("price").alias("mean_price"),
        )
    )
    return yearly_sales.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(_cumulative_window()).alias("running_total_sales"),
        whole_average("mean_price", over=_cumulative_window()).alias("moving_average"),
    ).orderBy("order_date")


def product_yearly_performance(star: Star) -> DataFrame:
    """Compare each product name's yearly sales to its average and its previous year with sales."""
    product_window = Window.partitionBy("product_name")
    current_sales = F.col("current_sales")
    diff_avg = current_sales - F.col("avg_sales")
    diff_py = current_sales - F.col("py_sales")
    return (
        star.dated()
        .totals("order_year", "product_name", current_sales=REVENUE)
        .withColumn(
            "py_sales", F.lag(current_sales).over(product_window.orderBy("order_year"))
        )
        .withColumn("avg_sales", whole_average(current_sales, over=product_window))
        .select(
            "order_year",
            "product_name",
            current_sales,
            "avg_sales",
            diff_avg.alias("diff_avg"),
            sign_label(diff_avg, "Above Avg", "Below Avg", "Avg").alias("avg_change"),
            "py_sales",
            diff_py.alias("diff_py"),
            sign_label(diff_py, "Increase", "Decrease", "No Change").alias("py_change"),
        )
        .orderBy("product_name", "order_year")
    )


def shipping_times_by_month(star: Star) -> DataFrame:
    """Compute days-to-ship percentiles and the count of lines shipped late, by order month.

    Lines without a ship date, or shipped before their order date, are excluded. Percentiles are
    computed from a histogram of days to ship, which keeps them exact while using little memory.
    """
    histogram = (
        star.sales("order_month", "order_date", "shipping_date", "due_date")
        .groupBy("order_month", F.datediff("shipping_date", "order_date").alias("days"))
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(shipping_date > due_date) AS late"),
        )
        .filter("days >= 0")
    )
    return (
        histogram.groupBy("order_month")
        .agg(
            F.sum("lines").alias("shipped_lines"),
            F.percentile("days", 0.5, F.col("lines")).alias("median_days"),
            F.percentile("days", 0.95, F.col("lines")).alias("p95_days"),
            F.sum("late").alias("shipped_after_due"),
        )
        .orderBy("order_month")
    )


def rolling_daily_sales(star: Star, days: int = 30) -> DataFrame:
    """Return sales per calendar day, with rolling sales and distinct customers over ``days`` days.

    Each purchase starts an active interval that ends at the customer's next purchase or when it
    leaves the window. A running sum of interval start and end deltas gives exact distinct counts
    without exploding each line across the window.
    """
    day = F.col("order_date")
    next_purchase = F.lead(day).over(Window.partitionBy("customer_ref").orderBy(day))
    active_intervals = (
        star.dated()
        .totals("customer_ref", "order_date", total_sales=REVENUE)
        .withColumn("ends", F.least(next_purchase, F.date_add(day, days)))
        .groupBy(day, "ends")
        .agg(
            F.count("customer_ref").alias("joined"),
            sum_or_zero("total_sales").alias("sales"),
        )
    )
    deltas = active_intervals.selectExpr(
        "stack(2, order_date, joined, sales, ends, -joined, NULL) AS (order_date, joined, sales)"
    ).groupBy(day)
    daily_series = _fill_missing_dates(
        deltas.agg(F.sum("joined").alias("joined"), F.sum("sales").alias("total_sales"))
    )
    rolling_window = Window.orderBy(day).rowsBetween(1 - days, 0)
    rolling_sales = F.sum("total_sales").over(rolling_window)
    return daily_series.select(
        day,
        "total_sales",
        rolling_sales.alias(f"sales_{days}d"),
        (rolling_sales / F.count("*").over(rolling_window)).alias("moving_average"),
        F.sum("joined").over(_cumulative_window()).alias(f"customers_{days}d"),
    )


def _fill_missing_dates(deltas: DataFrame) -> DataFrame:
    """Zero-fill missing dates, ending at the last date with non-null ``total_sales``."""
    day = F.col("order_date")
    last_day = F.max(F.when(F.isnotnull("total_sales"), day)).over(Window.partitionBy())
    gap_end = F.date_sub(F.lead(day).over(Window.orderBy(day)), 1)
    return (
        deltas.withColumn("until", F.least(gap_end, last_day))
        .filter("order_date <= until")
        .select(
            F.posexplode(F.sequence(day, "until")).alias("gap", "day"),
            "total_sales",
            "joined",
        )
        .selectExpr(
            "day AS order_date",
            "if(gap = 0, coalesce(total_sales, 0), 0) AS total_sales",
            "if(gap = 0, joined, 0) AS joined",
        )
    )


def _cumulative_window(reset_period: str | None = None) -> WindowSpec:
    partition_cols = [F.trunc("order_date", reset_period)] if reset_period else []
    window = Window.partitionBy(*partition_cols).orderBy("order_date")
    return window.rowsBetween(Window.unboundedPreceding, 0)
