"""The silver sales table, partitioned by order month to limit rewrites for late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.labels import case_when
from tallyhouse.model.silver import clean_sales
from tallyhouse.operators.frames import union_all
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.tables import PartitionedTable

MONTH_COLUMN = "order_month"
STORED_LINE_SCHEMA = schemas.build_schema(
    schemas.CLEANED[schemas.SALES], **{MONTH_COLUMN: schemas.DATE}
)


class MonthlySales:
    """Cleaned order lines partitioned by order month. Undated rows go in the null partition.

    Order lines have no unique key and duplicates can be legitimate, so late-arriving rows cannot
    be upserted. Their partitions are rebuilt from the source instead, which is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = PartitionedTable(
            Location(spark, folder), STORED_LINE_SCHEMA, MONTH_COLUMN
        )

    def load(self, sales_df: DataFrame) -> None:
        """Clean the bronze order lines and overwrite the whole table."""
        self.table.replace(_clean_with_order_month(sales_df))

    def reload_months(self, sales_df: DataFrame, late_df: DataFrame) -> DataFrame:
        """Rebuild the months in ``late_df`` from the full ``sales_df`` and summarise all months."""
        # Safe to collect: the size depends on the number of months, not the number of late rows.
        months = [
            month
            for (month,) in _clean_with_order_month(late_df)
            .select(MONTH_COLUMN)
            .distinct()
            .collect()
        ]
        before_df = self.read()
        self.table.patch(clean_sales_for_months(sales_df, months))
        return _compare_partitions(before_df, self.table.last_written())

    def read(self) -> DataFrame:
        return self.table.read()


def clean_sales_for_months(
    sales_df: DataFrame, months: Sequence[date | None]
) -> DataFrame:
    """Clean the bronze order lines for the given order months.

    Non-null months become range filters on the raw date, which are pushed down to the scan.
    Invalid dates can fall in any range, so only the null month requires a full scan.
    """
    non_null_months = sorted(month for month in months if month)
    if None in months:
        return _clean_with_order_month(sales_df).filter(
            F.isnull(MONTH_COLUMN) | F.col(MONTH_COLUMN).isin(non_null_months)
        )
    month_starts = (int(f"{month:%Y%m%d}") for month in non_null_months)
    range_filters = [
        F.col("sls_order_dt").between(start, start + 30) for start in month_starts
    ]
    return _clean_with_order_month(sales_df.filter(_any_of(range_filters))).filter(
        F.col(MONTH_COLUMN).isin(non_null_months)
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _clean_with_order_month(sales_df: DataFrame) -> DataFrame:
    return clean_sales(sales_df).withColumn(
        MONTH_COLUMN, F.trunc("sls_order_dt", "month")
    )


def _compare_partitions(before_df: DataFrame, written_df: DataFrame) -> DataFrame:
    """Summarise changes per month. Untouched partitions reuse one count for before and after."""
    combined_df = union_all(
        [
            before_df.selectExpr(MONTH_COLUMN, "1 AS was", "sls_sales AS old_sales"),
            written_df.selectExpr(MONTH_COLUMN, "1 AS now", "sls_sales"),
        ]
    )
    is_unchanged = F.count("now") == 0
    action = case_when(
        [(is_unchanged, "kept"), (F.count("was") == 0, "added")], "replaced"
    )
    return combined_df.groupBy(MONTH_COLUMN).agg(
        action.alias("action"),
        F.count("was").alias("lines_before"),
        F.when(is_unchanged, F.count("was"))
        .otherwise(F.count("now"))
        .alias("lines_after"),
        F.when(is_unchanged, F.sum("old_sales"))
        .otherwise(F.sum("sls_sales"))
        .alias("total_sales"),
    )
