"""Streaming jobs that load order lines into silver, the sales fact table and a daily summary."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.model.silver import clean_sales
from tallyhouse.model.star import (
    CUSTOMER_JOIN_KEY,
    PRODUCT_JOIN_KEY,
    Dimension,
    Star,
    add_customer_join_key,
    add_product_join_key,
    build_order_lines,
)
from tallyhouse.operators.joins import (
    Lookup,
    balanced_join,
    null_safe_join,
    prune_lookup,
)
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.scratch import stage
from tallyhouse.sources.tables import (
    KeyedTable,
    VersionedTable,
    Versions,
    read_rows,
    write_rows,
)
from tallyhouse.sources.validation import LOADED, OUTCOME_COL, REJECTED, validate_lines
from tallyhouse.streaming.base import AppendJob, Arrivals, MicroBatchJob

CLEANED_SALES = schemas.CLEANED[schemas.SALES]


class SalesIngest(AppendJob):
    """Ingests raw CSV lines into silver sales and quarantines the invalid ones.

    Both outputs are partitions of one sink, so lines are parsed once and committed atomically.
    """

    schema = schemas.build_schema(
        CLEANED_SALES, schemas.QUARANTINE, **{OUTCOME_COL: schemas.TEXT}
    )
    partitions = (OUTCOME_COL,)

    def transform(self, source: Arrivals) -> DataFrame:
        lines_df = source.stream().filter(F.col("feed") == schemas.SALES)
        return clean_sales(
            validate_lines(lines_df, schemas.BRONZE[schemas.SALES], keep=["file_name"])
        )

    def silver_sales(self) -> DataFrame:
        return (
            self.read()
            .filter(F.col(OUTCOME_COL) == LOADED)
            .select(*CLEANED_SALES.names)
        )

    def quarantine(self) -> DataFrame:
        return (
            self.read()
            .filter(F.col(OUTCOME_COL) == REJECTED)
            .select(*schemas.QUARANTINE.names)
        )

    def file_summary(self) -> DataFrame:
        """Return loaded, rejected and undated row counts and total sales for each file."""
        is_loaded = F.col(OUTCOME_COL) == LOADED
        return (
            self.read()
            .groupBy("file_name")
            .agg(
                F.count_if(is_loaded).alias("loaded_rows"),
                F.count_if(~is_loaded).alias("rejected_rows"),
                F.count_if(is_loaded & F.isnull("sls_order_dt")).alias("undated_rows"),
                F.sum(F.when(is_loaded, F.col("sls_sales"))).alias("total_sales"),
            )
        )


class SalesFact(MicroBatchJob):
    """Builds the sales fact table from raw order lines.

    The first run snapshots the dimensions of ``star`` next to the fact table and later runs reuse
    that snapshot, so surrogate keys stay valid even if the warehouse is republished between runs.
    """

    schema = schemas.GOLD["fact_sales"]

    def __init__(self, spark: SparkSession, target: str, star: Star) -> None:
        super().__init__(spark, target)
        self.table = VersionedTable(self.target / "table", self.schema)
        self._star = star
        self._lookups: dict[str, Lookup] = {}
        self._dimensions = Versions(self.target / "dimensions")

    def transform(self, source: Arrivals) -> DataFrame:
        if not self._dimensions.live():
            self._store_dimensions()
        customers_df = add_customer_join_key(self.dimension("dim_customers"))
        products_df = add_product_join_key(self.dimension("dim_products"))
        self._lookups = {
            CUSTOMER_JOIN_KEY: stage(
                customers_df.select(CUSTOMER_JOIN_KEY, "customer_key")
            ),
            PRODUCT_JOIN_KEY: stage(
                products_df.select(PRODUCT_JOIN_KEY, "product_key")
            ),
        }
        return build_order_lines(clean_sales(source.stream()))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return _enrich_batch(batch_df, self._lookups)

    def dimension(self, name: str) -> DataFrame:
        """Read the ``dim_customers`` or ``dim_products`` snapshot this fact table references."""
        return read_rows(self._dimensions.current() / name, schemas.GOLD[name])

    def _store_dimensions(self) -> None:
        draft = self._dimensions.begin()

        def write_dimension(name: str, dimension: Dimension) -> None:
            write_rows(dimension.select(), schemas.GOLD[name], draft / name)

        run_concurrently(
            self.spark,
            partial(write_dimension, "dim_customers", self._star.customers),
            partial(write_dimension, "dim_products", self._star.products),
        )
        Versions.commit(draft)


class DailyCategorySales(MicroBatchJob):
    """Aggregates order line count, sales and quantity by day and category, including late data."""

    schema = schemas.build_schema(
        order_date=schemas.DATE,
        category=schemas.TEXT,
        order_lines=schemas.BIGINT,
        total_sales=schemas.BIGINT,
        total_quantity=schemas.BIGINT,
    )
    keys = ("order_date", "category")

    def __init__(self, spark: SparkSession, target: str, star: Star) -> None:
        super().__init__(spark, target)
        self.table = KeyedTable(self.target / "table", self.schema, self.keys)
        self._star = star
        self._lookups: dict[str, Lookup] = {}

    def transform(self, source: Arrivals) -> DataFrame:
        products_df = add_product_join_key(
            self._star.products.select("product_number", "category")
        )
        self._lookups = {
            PRODUCT_JOIN_KEY: stage(products_df.select(PRODUCT_JOIN_KEY, "category"))
        }
        dated_df = build_order_lines(clean_sales(source.stream())).filter(
            "order_date IS NOT NULL"
        )
        return dated_df.selectExpr(
            PRODUCT_JOIN_KEY,
            "order_date",
            "1 AS order_lines",
            "sales_amount AS total_sales",
            "quantity AS total_quantity",
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Add the batch totals to the existing totals for each day and category in the batch."""
        delta_df = stage(self._totals(_enrich_batch(batch_df, self._lookups))).rows
        existing_df = null_safe_join(
            self.read(), delta_df.select(*self.keys), self.keys, "inner"
        )
        return self._totals(delta_df.unionByName(existing_df))

    def _totals(self, df: DataFrame) -> DataFrame:
        measures = (name for name in self.schema.names if name not in self.keys)
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )


def _enrich_batch(batch_df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Prune each lookup table to the batch's keys, then left join it on its join key."""
    df = batch_df
    for key, lookup in lookups.items():
        df = balanced_join(
            df, prune_lookup(lookup, batch_df, key), on=key, key_source=batch_df
        )
    return df
