"""Streaming jobs that maintain one row per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import calendar_month_diff
from tallyhouse.model.segments import REPORTED_RULE, SegmentRule
from tallyhouse.model.silver import clean_sales, tidy_customer_fields
from tallyhouse.operators.versions import aggregate_latest
from tallyhouse.streaming.base import Arrivals, UpsertJob


class LatestCustomers(UpsertJob):
    """Maintains the silver customer table from raw CRM records that may arrive out of order.

    State holds the latest raw record for each ID, so tie-breaking matches a full load.
    """

    schema = schemas.CLEANED[schemas.CUSTOMERS]
    keys = ("cst_id",)

    def transform(self, source: Arrivals) -> DataFrame:
        return tidy_customer_fields(
            aggregate_latest(source.stream(), "cst_id", "cst_create_date")
        )


class CustomerSegments(UpsertJob):
    """Computes each customer's total spend, lifespan and segment from raw order lines.

    Lines are partially aggregated in each task before updating state (four values per customer).
    """

    schema = schemas.build_schema(
        customer_id=schemas.BIGINT,
        order_lines=schemas.BIGINT,
        total_spending=schemas.BIGINT,
        first_order_date=schemas.DATE,
        last_order_date=schemas.DATE,
        lifespan=schemas.INT,
        customer_segment=schemas.TEXT,
    )
    keys = ("customer_id",)

    def __init__(
        self, spark: SparkSession, target: str, rule: SegmentRule = REPORTED_RULE
    ) -> None:
        super().__init__(spark, target)
        self.rule = rule

    def transform(self, source: Arrivals) -> DataFrame:
        segment = self.rule.segment(F.col("lifespan"), F.col("total_spending"))
        return (
            clean_sales(source.stream())
            .filter("sls_cust_id IS NOT NULL")
            .groupBy(F.col("sls_cust_id").alias("customer_id"))
            .agg(
                F.count("*").alias("order_lines"),
                F.sum("sls_sales").alias("total_spending"),
                F.min("sls_order_dt").alias("first_order_date"),
                F.max("sls_order_dt").alias("last_order_date"),
            )
            .withColumn(
                "lifespan", calendar_month_diff("first_order_date", "last_order_date")
            )
            .withColumn("customer_segment", segment)
        )
