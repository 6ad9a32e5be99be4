"""Forecast a year of monthly sales per subcategory as level x growth x seasonality.

Seasonality and growth are first estimated from pooled sales, where noise is lowest. Each
subcategory's own estimates are then shrunk toward the pooled ones. Both use medians and the level
is a capped mean, so the forecast is robust to an outlier month. The full history is used; after
the first aggregation, each series has one row per calendar month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.model.star import REVENUE, Star

# Damping exponent that controls how much of last year's growth carries forward.
GROWTH_DAMPING = 0.7
# Deviations within this many standard errors of the pooled estimate are shrunk to zero.
SHRINKAGE_STRENGTH = 2.0
# When estimating the level, cap sales at this multiple of the deseasonalised non-zero median.
OUTLIER_FACTOR = 2.0


def subcategory_sales_forecast(star: Star, year: int) -> DataFrame:
    """Return monthly forecast and actual sales for ``year``, fitting only on earlier years."""
    monthly_df = star.dated().totals("subcategory", "order_month", sales=REVENUE)
    return forecast_months(monthly_df, "subcategory", year)


def forecast_months(monthly_df: DataFrame, series_key: str, year: int) -> DataFrame:
    """Forecast ``sales`` by ``order_month`` in ``year`` for each series with earlier history."""
    filled_df = _fill_missing_months(monthly_df, series_key, year).withColumns(
        {
            "years_back": year - F.year("order_month"),
            "month": F.month("order_month"),
            "known": F.when(F.year("order_month") < year, F.col("actual_sales")),
        }
    )
    fitted_df = _with_level(
        _with_series_season_and_growth(
            _with_pooled_season_and_growth(filled_df), series_key
        ),
        series_key,
    )
    forecast = F.col("level") * F.pow("growth", F.lit(GROWTH_DAMPING)) * F.col("season")
    return fitted_df.filter("years_back = 0").select(
        series_key,
        "order_month",
        F.round(F.zeroifnull(forecast), 2).alias("forecast_sales"),
        "actual_sales",
    )


def _fill_missing_months(
    monthly_df: DataFrame, series_key: str, year: int
) -> DataFrame:
    """Zero-fill each series from the earliest month of any series to the end of ``year``."""
    end_month = F.lit(date(year, 12, 1))
    return (
        monthly_df.groupBy(series_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("order_month", "sales"))).alias(
                "by_month"
            ),
            F.min("order_month").alias("first"),
        )
        .filter(F.year("first") < year)
        .withColumn("first", F.min("first").over(Window.partitionBy()))
        .withColumn(
            "order_month",
            F.explode(F.sequence("first", end_month, F.expr("INTERVAL 1 MONTH"))),
        )
        .selectExpr(
            series_key,
            "order_month",
            "coalesce(by_month[order_month], 0) AS actual_sales",
        )
    )


def _with_pooled_season_and_growth(monthly_df: DataFrame) -> DataFrame:
    """Add seasonality and growth pooled across all series, ignoring months with no sales."""
    month_window = Window.partitionBy("month")
    seasonal_index = F.median(F.col("overall") / F.col("overall_level")).over(
        month_window
    )
    return (
        monthly_df.withColumn(
            "overall",
            F.nullifzero(
                F.sum("known").over(Window.partitionBy("years_back", "month"))
            ),
        )
        .withColumn(
            "overall_level", F.median("overall").over(Window.partitionBy("years_back"))
        )
        .withColumn("pooled_season", F.coalesce(seasonal_index, F.lit(1.0)))
        .withColumn("overall_change", _year_over_year_ratio("overall", month_window))
    )


def _with_series_season_and_growth(monthly_df: DataFrame, series_key: str) -> DataFrame:
    """Add per-series ``season`` and ``growth``, shrunk toward the pooled estimates."""
    series_window = Window.partitionBy(series_key)
    year_window = Window.partitionBy(series_key, "years_back")
    month_window = Window.partitionBy(series_key, "month")

    observed_sales = F.when(F.isnotnull("overall"), F.col("known"))
    deseasonalised = observed_sales / F.col("pooled_season")
    pooled_growth = F.coalesce(
        F.median("overall_change").over(series_window), F.lit(1.0)
    )
    seasonal_correction = _shrink_estimate(
        F.median("residual").over(month_window),
        toward=F.lit(1.0),
        variance=F.try_divide(
            F.median("noise").over(series_window),
            F.count("residual").over(month_window),
        ),
    )
    growth = _shrink_estimate(
        F.median("change").over(series_window),
        toward=F.col("pooled_growth"),
        variance=F.try_divide(
            F.var_samp("change").over(series_window),
            F.count("change").over(series_window),
        ),
    )
    return (
        monthly_df.withColumn("pooled_growth", pooled_growth)
        .withColumn(
            "residual",
            F.try_divide(deseasonalised, F.median(deseasonalised).over(year_window)),
        )
        .withColumn("noise", F.var_samp("residual").over(month_window))
        .withColumn("change", _year_over_year_ratio("known", month_window))
        .withColumn("season", F.col("pooled_season") * seasonal_correction)
        .withColumn("growth", growth)
    )


def _with_level(monthly_df: DataFrame, series_key: str) -> DataFrame:
    """Add last year's ``level``. Zero-sales months lower it but do not affect the outlier cap."""
    series_window = Window.partitionBy(series_key)
    is_base_month = (F.col("years_back") == 1) & F.isnotnull("overall")
    median_sales = F.median(
        F.when(is_base_month, F.try_divide(F.nullifzero("known"), "season"))
    ).over(series_window)
    capped_sales = F.least(
        "known", OUTLIER_FACTOR * F.col("typical") * F.nullifzero("season")
    )
    sales_sum, season_sum = (
        F.sum(F.when(is_base_month, column)).over(series_window)
        for column in (capped_sales, F.col("season"))
    )
    return monthly_df.withColumn("typical", median_sales).withColumn(
        "level", F.try_divide(sales_sum, season_sum)
    )


def _year_over_year_ratio(column: str, month_window: WindowSpec) -> Column:
    """Return each month's ratio of last year to the year before; null if either is 0 or missing."""

    def get_lagged_value(years_back: int) -> Column:
        return F.max(F.when(F.col("years_back") == years_back, F.col(column))).over(
            month_window
        )

    return F.try_divide(F.nullifzero(get_lagged_value(1)), get_lagged_value(2))


def _shrink_estimate(estimate: Column, toward: Column, variance: Column) -> Column:
    """Apply James-Stein shrinkage, moving higher-variance estimates closer to ``toward``."""
    deviation = estimate - toward
    weight = F.greatest(
        1 - F.try_divide(variance * SHRINKAGE_STRENGTH**2, deviation**2), F.lit(0.0)
    )
    return toward + F.zeroifnull(deviation * weight)
