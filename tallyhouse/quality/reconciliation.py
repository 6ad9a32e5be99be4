"""Reconcile data across tables and layers to detect missing or duplicated records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.text import normalise_key
from tallyhouse.model.silver import clean_sales
from tallyhouse.model.star import Star
from tallyhouse.operators.frames import merge_aggregates, union_all
from tallyhouse.sources.layer import Layer

# Maps each output count column to its source table and customer number column.
CUSTOMER_NUMBER_COLUMNS = {
    "crm_rows": (schemas.CUSTOMERS, "cst_key"),
    "demographic_rows": (schemas.DEMOGRAPHICS, "cid"),
    "location_rows": (schemas.LOCATIONS, "cid"),
}


def count_integrity_violations(star: Star, source_sales: DataFrame) -> DataFrame:
    """Count duplicate business keys, orphaned sales, join fan-out and unused dimension members.

    ``source_sales`` holds the bronze or silver order lines that the star schema was built from.
    """
    star.customers.expect("customer_id")
    star.products.expect("product_number", "category")
    fact_counts = star.sales("customer_ref", "product_ref").selectExpr(
        "count(*) AS fact_rows",
        "count_if(customer_ref IS NULL) AS sale_without_customer",
        "count_if(product_ref IS NULL) AS sale_without_product",
        "count(DISTINCT customer_ref) AS buyers",
        "count(DISTINCT product_ref) AS sold",
    )
    customer_counts = (
        star.customers.select("customer_id")
        .groupBy("customer_id")
        .count()
        .selectExpr(
            "sum(count) AS customers", "count_if(count > 1) AS repeated_customer_id"
        )
    )
    product_counts = (
        star.products.select("product_number", "category")
        .groupBy(normalise_key("product_number").alias("number"))
        .agg(F.count("*").alias("count"), F.count("category").alias("categorised"))
        .selectExpr(
            "sum(count) AS products",
            "sum(count - categorised) AS product_without_category",
            "count_if(count > 1 AND number IS NOT NULL) AS repeated_product_number",
        )
    )
    totals = merge_aggregates(
        [
            fact_counts,
            customer_counts,
            product_counts,
            source_sales.selectExpr("count(*) AS lines"),
        ]
    )
    return (
        totals.fillna(0)
        .selectExpr(
            "repeated_customer_id",
            "repeated_product_number",
            "product_without_category",
            "sale_without_customer",
            "sale_without_product",
            "fact_rows - lines AS multiplied_sales",
            "customers - buyers AS customer_without_sale",
            "products - sold AS product_without_sale",
        )
        .unpivot([], None, "check_name", "findings")
    )


def reconcile_layers(bronze_sales: DataFrame, star: Star) -> DataFrame:
    """Compare monthly line counts and sales across layers to show repair and join effects."""
    raw_df = bronze_sales.selectExpr(
        "*", "sls_sales AS raw_sales", "sls_price AS raw_price"
    )
    bronze_silver_df = clean_sales(raw_df).selectExpr(
        "trunc(sls_order_dt, 'month') AS order_month",
        "1 AS bronze_lines",
        "raw_sales AS bronze_sales",
        "int(NOT (sls_sales <=> raw_sales AND sls_price <=> raw_price)) AS repaired_lines",
        "sls_sales AS silver_sales",
    )
    gold_df = star.sales(
        "order_month", "customer_ref", "product_ref", "sales_amount"
    ).selectExpr(
        "order_month",
        "1 AS gold_lines",
        "sales_amount AS gold_sales",
        "if(customer_ref IS NULL OR product_ref IS NULL, sales_amount, 0) AS unmatched_sales",
    )
    combined_df = union_all([bronze_silver_df, gold_df])
    sum_exprs = (sum_or_zero(name).alias(name) for name in combined_df.columns[1:])
    return combined_df.groupBy("order_month").agg(*sum_exprs).orderBy("order_month")


def find_customer_mismatches(silver: Layer) -> DataFrame:
    """Find customer numbers that do not occur exactly once in each of the three customer tables."""
    customer_numbers = union_all(
        silver[table].select(
            normalise_key(column).alias("customer_number"), F.lit(1).alias(name)
        )
        for name, (table, column) in CUSTOMER_NUMBER_COLUMNS.items()
    )
    return (
        customer_numbers.dropna(subset="customer_number")
        .groupBy("customer_number")
        .agg(*(F.count(name).alias(name) for name in CUSTOMER_NUMBER_COLUMNS))
        .filter(" OR ".join(f"{name} != 1" for name in CUSTOMER_NUMBER_COLUMNS))
    )
