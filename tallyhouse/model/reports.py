"""Customer and product reports published alongside the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.arithmetic import integer_divide
from tallyhouse.functions.dates import calendar_month_diff, calendar_year_diff
from tallyhouse.functions.labels import band_by_lower_bound, band_by_upper_bound
from tallyhouse.functions.text import full_name
from tallyhouse.model.segments import REPORTED_RULE, SegmentRule
from tallyhouse.model.star import (
    CUSTOMER_JOIN_KEY,
    FIRST_ORDER,
    FIRST_DUPLICATE_COLUMN,
    LAST_ORDER,
    PRODUCT_JOIN_KEY,
    REVENUE,
    UNITS,
    Star,
    DimensionKeyLookup,
)
from tallyhouse.operators.aggregation import aggregate_with_distinct_counts
from tallyhouse.operators.skew import IS_HOT_COL, flag_hot_keys, estimate_task_count


@dataclass(frozen=True)
class Bands:
    """Age group labels keyed by maximum age, and performance tier labels by minimum sales."""

    age_groups: Mapping[int, str]
    oldest_age_group: str
    performance_tiers: Mapping[int, str]
    lowest_performance_tier: str


# Report thresholds and labels. Dashboards depend on these exact spellings.
REPORTED_BANDS = Bands(
    age_groups={19: "UNDER 20", 29: "20 - 29", 39: "30 - 39", 49: "40 - 49"},
    oldest_age_group="50 and above",
    performance_tiers={500_000: "High-performer", 200_000: "Mid-RAGE"},
    lowest_performance_tier="low-performer",
)

ACTIVITY_COLUMNS = ("order_number", "order_date", "sales_amount", "quantity")
ACTIVITY_MEASURES = {
    "total_sales": REVENUE,
    "first_order_date": FIRST_ORDER,
    "last_order_date": LAST_ORDER,
}
PRODUCT_ATTRIBUTES = (
    "product_id",
    "product_name",
    "cost",
    "product_line",
    "subcategory",
    "start_date",
    "maintenance",
)


def customer_activity(
    star: Star, as_of: date, rule: SegmentRule = REPORTED_RULE, **extra_distinct: str
) -> DataFrame:
    """Compute orders, spend, lifespan, recency and segment per customer key.

    Sales with a null order date are excluded, and sales with no matching customer are grouped into
    one row. ``extra_distinct`` maps the names of additional distinct counts to their input columns.
    """
    columns = (
        CUSTOMER_JOIN_KEY,
        "customer_key",
        *ACTIVITY_COLUMNS,
        *extra_distinct.values(),
    )
    activity = aggregate_with_distinct_counts(
        flag_hot_keys(star.dated().sales(*columns), CUSTOMER_JOIN_KEY, star.lines),
        by=["customer_key"],
        distinct={"total_orders": "order_number", **extra_distinct},
        measures={**ACTIVITY_MEASURES, "total_quantity": UNITS},
        may_be_large=F.col(IS_HOT_COL) | F.isnull("customer_key"),
        tasks=estimate_task_count(star.lines),
    )
    segment = rule.segment(F.col("lifespan"), F.col("total_sales"))
    return activity.withColumns(_lifespan_and_recency(as_of)).withColumn(
        "customer_segment", segment
    )


def report_customers(
    star: Star,
    as_of: date,
    rule: SegmentRule = REPORTED_RULE,
    bands: Bands = REPORTED_BANDS,
) -> DataFrame:
    """Report orders, spend, age group, segment and recency for each customer with a dated sale.

    The fact table is aggregated by customer key only, and names are joined in afterwards.
    """
    activity = customer_activity(star, as_of, rule, total_products="product_ref")
    customers = star.customers.select(
        "customer_key", "customer_number", "first_name", "last_name", "birthdate"
    )
    has_no_sales = F.col("total_sales") == 0
    return (
        activity.join(customers, "customer_key", "left")
        .withColumns(_age_columns(as_of, bands))
        .withColumns(
            {
                "customer_name": full_name("first_name", "last_name"),
                "avg_order_value": F.when(has_no_sales, 0).otherwise(
                    _sales_per_order()
                ),
                "avg_monthly_spend": _sales_per_month(),
            }
        )
        .select(*schemas.GOLD["report_customers"].names)
    )


def report_products(
    star: Star, as_of: date, bands: Bands = REPORTED_BANDS
) -> DataFrame:
    """Report customers, orders, revenue, tier and recency for each sold product and price.

    Sales with a null order date are included. Sales with no matching product are grouped into one
    row per price. Products with identical ``PRODUCT_ATTRIBUTES`` are treated as one product.
    """
    keyed_star = replace(
        star, products=DimensionKeyLookup(star.products, PRODUCT_ATTRIBUTES)
    )
    columns = (
        PRODUCT_JOIN_KEY,
        "product_key",
        FIRST_DUPLICATE_COLUMN,
        "price",
        "customer_ref",
        *ACTIVITY_COLUMNS,
    )
    order_lines = flag_hot_keys(
        keyed_star.sales(*columns), PRODUCT_JOIN_KEY, star.lines
    )
    products = star.products.select("product_key", *PRODUCT_ATTRIBUTES)
    activity = aggregate_with_distinct_counts(
        order_lines.withColumn(
            "product_key", F.coalesce(FIRST_DUPLICATE_COLUMN, "product_key")
        ),
        by=["product_key", "price"],
        distinct={"total_orders": "order_number", "total_customers": "customer_ref"},
        measures={**ACTIVITY_MEASURES, "total_quantity_sold": UNITS},
        # Unmatched and duplicate products can merge any number of join keys into one large group.
        may_be_large=F.col(IS_HOT_COL)
        | F.isnull("product_key")
        | F.isnotnull(FIRST_DUPLICATE_COLUMN),
        tasks=estimate_task_count(star.lines),
    )
    tier = band_by_lower_bound(
        F.col("total_sales"), bands.performance_tiers, bands.lowest_performance_tier
    )
    has_no_orders = F.col("total_orders") == 0
    return (
        activity.join(products, "product_key", "left")
        .withColumns(_lifespan_and_recency(as_of) | _product_age(as_of))
        .withColumns(
            {
                "product_performance": tier,
                "avg_order_revenue": F.when(has_no_orders, 0).otherwise(
                    _sales_per_order()
                ),
                "average_monthly_revenue": _sales_per_month(),
            }
        )
        .select(*schemas.GOLD["report_products"].names)
    )


def redate_customers(
    report: DataFrame, star: Star, as_of: date, bands: Bands = REPORTED_BANDS
) -> DataFrame:
    """Update a stored customer report to a new ``as_of`` date without reading the fact table."""
    joined_df = report.join(
        star.customers.select("customer_key", "birthdate"), "customer_key", "left"
    )
    return joined_df.withColumns(_age_columns(as_of, bands) | _recency(as_of)).select(
        *report.columns
    )


def redate_products(report: DataFrame, as_of: date) -> DataFrame:
    """Update a stored product report to a new ``as_of`` date."""
    return report.withColumns(_product_age(as_of) | _recency(as_of))


def _age_columns(as_of: date, bands: Bands) -> dict[str, Column]:
    age = calendar_year_diff("birthdate", F.lit(as_of))
    return {
        "age": age,
        "age_group": band_by_upper_bound(age, bands.age_groups, bands.oldest_age_group),
    }


def _product_age(as_of: date) -> dict[str, Column]:
    return {"product_age": calendar_month_diff("start_date", F.lit(as_of))}


def _recency(as_of: date) -> dict[str, Column]:
    return {"recency": calendar_month_diff("last_order_date", F.lit(as_of))}


def _lifespan_and_recency(as_of: date) -> dict[str, Column]:
    return {
        "lifespan": calendar_month_diff("first_order_date", "last_order_date")
    } | _recency(as_of)


def _sales_per_order() -> Column:
    return integer_divide("total_sales", "total_orders")


def _sales_per_month() -> Column:
    """Return average monthly sales, treating a lifespan of zero months as one month."""
    months = F.col("lifespan")
    return integer_divide("total_sales", F.when(months == 0, 1).otherwise(months))
