"""Customer analytics: segmentation, cohort retention and revenue concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_month_diff
from tallyhouse.model.segments import DOCUMENTED_RULE, REPORTED_RULE, SegmentRule
from tallyhouse.model.star import FIRST_ORDER, LAST_ORDER, REVENUE, Star
from tallyhouse.operators.numbering import add_running_total

NO_SEGMENT = "none"


def customer_segments(star: Star) -> DataFrame:
    """Return each buyer's spend, lifespan and segment under the reported and documented rules."""
    lifespan = F.col("lifespan")
    spending = F.col("total_spending")
    return _aggregate_customer_history(star, "customer_key").withColumns(
        {
            "customer_segment": REPORTED_RULE.segment(lifespan, spending),
            "documented_segment": DOCUMENTED_RULE.segment(lifespan, spending),
        }
    )


def customer_segment_counts(star: Star, rule: SegmentRule = REPORTED_RULE) -> DataFrame:
    """Count known customers per segment, largest segment first."""
    segment = rule.segment(F.col("lifespan"), F.col("total_spending"))
    return (
        _aggregate_customer_history(star, "customer_ref")
        .groupBy(segment.alias("customer_segment"))
        .agg(F.count("customer_ref").alias("total_customers"))
        .orderBy(F.desc("total_customers"), "customer_segment")
    )


def segment_migration(
    star: Star, first_year: int, last_year: int, rule: SegmentRule = REPORTED_RULE
) -> DataFrame:
    """Count customers per segment transition between consecutive year ends.

    All of a customer's year-end segments are computed as an array in a single aggregation.
    """

    def get_year_end_segment(year: int) -> Column:
        order_date = F.expr(f"if(order_year <= {year}, order_date, NULL)")
        spending = F.expr(f"sum(if(order_year <= {year}, sales_amount, NULL))")
        first_order = F.min(order_date)
        last_order = F.max(order_date)
        segment = rule.segment(calendar_month_diff(first_order, last_order), spending)
        return F.when(F.isnull(first_order), NO_SEGMENT).otherwise(segment)

    segments = F.array(
        *(get_year_end_segment(year) for year in range(first_year - 1, last_year + 1))
    )
    return (
        star.dated()
        .sales("customer_ref", "order_year", "order_date", "sales_amount")
        .dropna(subset="customer_ref")
        .groupBy("customer_ref")
        .agg(segments.alias("path"))
        .groupBy("path")
        .count()
        .select("*", F.posexplode("path").alias("step", "customer_segment"))
        .filter((F.col("step") > 0) & (F.col("customer_segment") != NO_SEGMENT))
        .groupBy(
            (F.col("step") + (first_year - 1)).alias("report_year"),
            F.element_at("path", F.col("step")).alias("previous_segment"),
            "customer_segment",
        )
        .agg(F.sum("count").alias("total_customers"))
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by month of first purchase."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_ref"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        star.dated()
        .totals("customer_ref", "order_month", sales=REVENUE)
        .dropna(subset="customer_ref")
        .withColumn("cohort_month", cohort_month)
        .withColumn("months_since", calendar_month_diff("cohort_month", "order_month"))
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "total_sales",
        )
    )


def customer_revenue_concentration(star: Star) -> DataFrame:
    """Rank all buyers by descending revenue and compute the cumulative revenue share."""
    totals = (
        star.totals("customer_key", total_revenue=REVENUE)
        .dropna(subset="customer_key")
        .fillna({"total_revenue": 0})
    )
    ranked = add_running_total(
        totals, [F.desc("total_revenue"), "customer_key"], "total_revenue"
    )
    return ranked.selectExpr(
        "customer_key",
        "total_revenue",
        "position AS rank_customers",
        "running_total AS running_revenue",
        "try_divide(running_total, grand_total) AS running_share",
    )


def _aggregate_customer_history(star: Star, customer_col: str) -> DataFrame:
    """Compute spend and lifespan per customer, including undated lines.

    Sales with no matching customer are grouped into one row.
    """
    totals = star.totals(
        customer_col, total_spending=REVENUE, first=FIRST_ORDER, last=LAST_ORDER
    )
    lifespan = calendar_month_diff("first", "last").alias("lifespan")
    return totals.select(customer_col, "total_spending", lifespan)
