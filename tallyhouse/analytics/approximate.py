"""Approximate aggregations using bounded-size sketches, for when exact results are too costly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyhouse import schemas
from tallyhouse.functions.text import normalise_key

MONTHLY_SKETCH_SCHEMA = schemas.build_schema(
    order_month=schemas.DATE, customers=BinaryType(), orders=BinaryType()
)
# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# The count error for frequent keys is at most 3.5 / 8192 of all lines, about 0.04%.
MAX_ITEMS_TRACKED = 6000


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of customers and orders from cleaned sales for storage."""

    def build_sketch(column: str) -> Column:
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, HLL_LG_CONFIG_K)

    return (
        sales.dropna(subset="sls_order_dt")
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            build_sketch("sls_cust_id").alias("customers"),
            build_sketch("sls_ord_num").alias("orders"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers and orders per month, per year and overall.

    A month may have several sketches, so sketches of late-arriving data can simply be appended.
    """
    periods_expr = """
        stack(3, 'month', order_month, 'year', trunc(order_month, 'year'), 'all', NULL)
        AS (grain, period_start)
    """
    return (
        sketches.selectExpr(periods_expr, "customers", "orders")
        .groupBy("grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles from cleaned sales, by year of each order's first date."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sales.dropna(subset=["sls_ord_num", "sls_order_dt", "sls_sales"])
        .groupBy("sls_ord_num")
        .agg(
            F.year(F.min("sls_order_dt")).alias("order_year"),
            F.sum("sls_sales").alias("value"),
        )
        .groupBy("order_year")
        .agg(
            F.count("*").alias("total_orders"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("values"),
        )
        .select("*", F.posexplode("values").alias("position", "order_value"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), F.col("position")))
        .select("order_year", "percentile", "total_orders", "order_value")
    )


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers and products on at least ``min_share`` of all lines, in a single pass.

    The threshold is 25% below ``min_share`` to avoid false negatives from underestimated counts.
    """
    threshold = min_share * 0.75

    def estimate_top_keys(key: Column) -> Column:
        top_k = F.call_function(
            "approx_top_k", key, F.lit(int(1 / threshold) + 1), F.lit(MAX_ITEMS_TRACKED)
        )
        return top_k.cast("array<struct<key_value: string, approx_lines: bigint>>")

    return (
        sales.agg(
            F.count("*").alias("lines"),
            estimate_top_keys(F.col("sls_cust_id")).alias("customer"),
            estimate_top_keys(normalise_key("sls_prd_key")).alias("product"),
        )
        .unpivot("lines", ["customer", "product"], "key_kind", "keys")
        .select("lines", "key_kind", F.inline("keys"))
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_lines") >= F.col("lines") * threshold)
        )
        .drop("lines")
    )
