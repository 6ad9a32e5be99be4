"""Named queries for sales time series, running totals and year-on-year comparisons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import backlog, bridge, trends
from tallyhouse.plans.inputs import REPORTING_DATE, open_silver, open_star
from tallyhouse.schemas import SALES


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per day."""
    return trends.sales_by_day(open_star(spark, folder))


def sales_by_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, customers and units per calendar month across all years to show seasonality."""
    return trends.sales_by_month_of_year(open_star(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, customers and units per month."""
    return trends.sales_by_month(open_star(spark, folder))


def sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly sales series, keyed by year and month numbers only."""
    return trends.sales_by_month(open_star(spark, folder)).drop("order_date")


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, customers and units per year."""
    return trends.sales_by_year(open_star(spark, folder))


def running_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with a running total over the full history."""
    return trends.running_sales(open_star(spark, folder), running_total_sales=None)


def running_sales_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with running totals partitioned by month and by year."""
    star = open_star(spark, folder)
    return trends.running_sales(
        star, running_total_sales="month", year_to_date_sales="year"
    )


def running_sales_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly sales with a running total and a running average of yearly prices."""
    return trends.running_sales_yearly(open_star(spark, folder))


def rolling_daily_sales(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Return daily sales with the moving average and active customers over a trailing window."""
    return trends.rolling_daily_sales(open_star(spark, folder), days)


def product_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's yearly sales with its own average and its previous year."""
    return trends.product_yearly_performance(open_star(spark, folder))


def shipping_times_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return typical and tail shipping times and the number of lines shipped late, per month."""
    return trends.shipping_times_by_month(open_star(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each category's yearly revenue change by price, volume, new and lost products."""
    return bridge.revenue_bridge(open_star(spark, folder))


def daily_order_backlog(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the backlog of unshipped lines, orders and sales at the end of each day."""
    return backlog.daily_order_backlog(open_silver(spark, folder, as_of)[SALES], as_of)
