"""Test shuffle volume and partition sizes for the large jobs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.model.reports import report_customers, report_products
from tallyhouse.model.star import PRODUCT_JOIN_KEY, Star
from tallyhouse.operators.aggregation import aggregate_with_distinct_counts
from tallyhouse.runtime import settings
from tests.helpers import (
    AS_OF,
    bag_of,
    make_df,
    make_record,
    rows_of,
    make_sale,
    count_shuffled_rows,
    make_star,
)

NUM_ORDER_LINES = 20_000


def derived_star(spark):
    """Build a star schema with 4,000 order lines, 2,000 customers and a single product."""
    return make_star(
        spark,
        crm_cust_info=[
            make_record(schemas.CUSTOMERS, cst_id=customer_id)
            for customer_id in range(2000)
        ],
        crm_prd_info=[make_record(schemas.PRODUCTS, prd_key="AA-BB-P")],
        crm_sales_details=[make_sale(i % 2000, "P") for i in range(4000)],
    )


def test_fact_key_lookup_parallelism_scales_with_row_count(wide_spark):
    wide_spark.conf.set("spark.sql.shuffle.partitions", "2")
    wide_spark.conf.set("spark.tallyhouse.taskRows", "400")
    fact_df = derived_star(wide_spark).sales().select("*", F.spark_partition_id())
    partition_sizes = Counter(row[-1] for row in rows_of(fact_df))
    assert partition_sizes.total() == 4000
    assert len(partition_sizes) > 2
    assert max(partition_sizes.values()) < 1600


def published_star(spark):
    """Build a skewed star schema with 200 customers and 200 products.

    For each dimension, about 10% of the order lines share one hot key and a few have a null key.
    """
    spark.conf.set(settings.BROADCAST_BYTES_KEY, "100000")

    def make_dimension(name, *id_columns):
        ids_df = spark.range(200).select(
            *(F.col("id").alias(column) for column in id_columns)
        )
        return make_df(spark, [], schemas.GOLD[name]).unionByName(
            ids_df, allowMissingColumns=True
        )

    fact_df = spark.range(0, NUM_ORDER_LINES, 1, 8).selectExpr(
        "string(nullif(id div 2, 7)) AS order_number",
        "if(id % 10 = 1, 0, nullif(pmod(hash(id, 1), 200), 5)) AS product_key",
        "if(id % 20 < 2, 0, nullif(pmod(hash(id, 2), 200), 5)) AS customer_key",
        "DATE '2024-01-01' AS order_date",
        "id % 9 AS sales_amount",
    )
    return Star.from_tables(
        make_dimension("dim_customers", "customer_key"),
        make_dimension("dim_products", "product_key", "product_id"),
        make_df(spark, [], schemas.GOLD["fact_sales"]).unionByName(
            fact_df, allowMissingColumns=True
        ),
    )


def test_customer_report_shuffles_each_order_line_once(wide_spark):
    star = published_star(wide_spark)
    columns = ("customer_key", "total_orders", "total_products", "total_sales")
    report_df = report_customers(star, AS_OF).select(*columns)
    expected = star.lines.groupBy("customer_key").agg(
        F.count_distinct("order_number"),
        F.count_distinct("product_key"),
        F.sum("sales_amount"),
    )
    assert Counter(report_df.collect()) == bag_of(expected)
    assert count_shuffled_rows(report_df) < 1.3 * NUM_ORDER_LINES


@pytest.mark.parametrize("may_be_large", ["true", "false", "a <=> 1"])
def test_distinct_counts_do_not_depend_on_which_groups_are_salted(spark, may_be_large):
    df = spark.range(600).selectExpr(
        "nullif(id % 4, 3) AS a",
        "if(id % 4 = 2, NULL, string(nullif(id % 7, 0))) AS b",
        "if(id % 4 > 1, NULL, id % 45) AS v",
        "nullif(id % 4, 0) AS n",
    )
    distinct_columns = {"bs": "b", "vs": "v"}
    measures = {"sum": (F.sum, "n"), "min": (F.min, "v")}
    totals_df = aggregate_with_distinct_counts(
        df, ["a"], distinct_columns, measures, F.expr(may_be_large), tasks=3
    )
    expected = df.groupBy("a").agg(*map(F.count_distinct, "bv"), F.sum("n"), F.min("v"))
    assert bag_of(totals_df) == bag_of(expected)


def test_product_report_shuffles_each_order_line_once(wide_spark):
    star = published_star(wide_spark)
    columns = ("product_id", "total_orders", "total_customers", "total_sales")
    report_df = report_products(star, AS_OF).select(*columns)
    expected = star.lines.groupBy("product_key").agg(
        F.count_distinct("order_number"),
        F.count_distinct("customer_key"),
        F.sum("sales_amount"),
    )
    assert Counter(report_df.collect()) == bag_of(expected)
    assert count_shuffled_rows(report_df) < 1.3 * NUM_ORDER_LINES


def test_product_number_is_replaced_by_surrogate_key_before_shuffle(wide_spark, capsys):
    wide_spark.conf.set(settings.BROADCAST_BYTES_KEY, "1000")
    derived_star(wide_spark).sales().explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    [sales_exchange] = [
        exchange for exchange in exchanges if "order_number" in exchange
    ]
    assert PRODUCT_JOIN_KEY not in sales_exchange
