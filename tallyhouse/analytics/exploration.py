"""Exploratory analysis of the star schema: dimension members, date ranges and key metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import whole_average
from tallyhouse.functions.dates import calendar_month_diff, calendar_year_diff
from tallyhouse.model.star import Star
from tallyhouse.operators.frames import merge_aggregates, union_all
from tallyhouse.operators.profiling import profile_columns

# Measure name -> (source relation, aggregate function, input column).
MEASURES = {
    "total_sales": ("sales", F.sum, "sales_amount"),
    "total_quantity": ("sales", F.sum, "quantity"),
    "average_selling_price": ("sales", whole_average, "sales_amount"),
    "average_unit_price": ("sales", whole_average, "price"),
    "order_lines": ("sales", F.count, "order_number"),
    "total_orders": ("sales", F.count_distinct, "order_number"),
    "ordering_customers": ("sales", F.count_distinct, "customer_ref"),
    "total_products": ("products", F.count, "product_ref"),
    "product_names": ("products", F.count_distinct, "product_name"),
    "total_customers": ("customers", F.count, "customer_ref"),
}

# Measures in the key metrics report, mapped to their display labels.
KEY_METRICS = {
    "total_sales": "Total Sales",
    "total_quantity": "Total Quantity",
    "average_selling_price": "Average Sales",
    "total_orders": "Total Orders",
    "total_products": "Total Products",
    "total_customers": "Total Customers",
    "ordering_customers": "Total customers who ordered",
}


def column_profile(star: Star) -> DataFrame:
    """Return the position, type and null count of each column in the three star schema tables."""
    tables = {
        "fact_sales": star.sales(),
        "dim_customers": star.customers.select(),
        "dim_products": star.products.select(),
    }
    return union_all(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def distinct_countries(star: Star) -> DataFrame:
    """Return the distinct customer countries, including null."""
    return star.customers.select("country").distinct()


def distinct_categories(star: Star) -> DataFrame:
    """Return the distinct categories of current products."""
    return star.products.select("category").distinct()


def distinct_subcategories(star: Star) -> DataFrame:
    """Return the distinct (category, subcategory) pairs of current products."""
    return star.products.select("category", "subcategory").distinct()


def dimension_members(star: Star) -> DataFrame:
    """List countries, categories and subcategories as (dimension, parent, member) rows."""

    def build_member(dimension: str, parent: Column) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"),
            parent.alias("parent"),
            F.col(dimension).alias("member"),
        )

    no_parent = F.lit(None).cast("string")
    countries = star.customers.select("country").select(
        F.inline(F.array(build_member("country", no_parent)))
    )
    categories = star.products.select("category", "subcategory").select(
        F.inline(
            F.array(
                build_member("category", no_parent),
                build_member("subcategory", F.col("category")),
            )
        )
    )
    return union_all([countries, categories]).distinct()


def product_hierarchy(star: Star) -> DataFrame:
    """Return the distinct (category, subcategory, product name) rows in sorted order."""
    levels = ("category", "subcategory", "product_name")
    return star.products.select(*levels).distinct().orderBy(*levels)


def order_date_range(star: Star) -> DataFrame:
    """Return the first and last order dates and the span between them.

    Dimension joins are skipped because they neither drop lines nor change their dates.
    """
    first_order = F.min("order_date")
    last_order = F.max("order_date")
    return star.lines.agg(
        first_order.alias("first_order_date"),
        last_order.alias("last_order_date"),
        calendar_year_diff(first_order, last_order).alias("order_range_in_years"),
        calendar_month_diff(first_order, last_order).alias("order_range_in_months"),
    )


def customer_age_range(star: Star, as_of: date) -> DataFrame:
    """Return the oldest and youngest customers' birthdates and ages reached in ``as_of``'s year."""
    oldest = F.min("birthdate")
    youngest = F.max("birthdate")
    return star.customers.select("birthdate").agg(
        oldest.alias("oldest_birthdate"),
        calendar_year_diff(oldest, F.lit(as_of)).alias("oldest_age"),
        youngest.alias("youngest_birthdate"),
        calendar_year_diff(youngest, F.lit(as_of)).alias("youngest_age"),
    )


def measures(star: Star, names: Sequence[str]) -> DataFrame:
    """Compute the named ``MEASURES`` as a single row, reading each source relation only once."""
    readers = {
        "sales": star.sales,
        "products": star.products.select,
        "customers": star.customers.select,
    }
    agg_specs = {
        relation: {
            name: MEASURES[name][1:] for name in names if MEASURES[name][0] == relation
        }
        for relation in readers
    }
    columns = {
        relation: sorted({c for _, c in specs.values()})
        for relation, specs in agg_specs.items()
    }
    star.products.expect(*columns["products"])
    star.customers.expect(*columns["customers"])
    aggregates = [
        read(*columns[relation]).agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in agg_specs[relation].items()
            )
        )
        for relation, read in readers.items()
        if agg_specs[relation]
    ]
    return merge_aggregates(aggregates).select(*names)


def key_metrics(star: Star) -> DataFrame:
    """The seven headline measures of the business, one per row."""
    metrics = measures(star, list(KEY_METRICS)).withColumnsRenamed(KEY_METRICS)
    return metrics.unpivot([], None, "measure_name", "measure_value")
