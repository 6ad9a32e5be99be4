"""Incremental loads of the sales fact table, using stable surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.labels import case_when
from tallyhouse.incremental.keys import CustomerKeys, ProductKeys, SurrogateKeyTable
from tallyhouse.model.silver import clean_sales
from tallyhouse.model.star import (
    CUSTOMER_JOIN_KEY,
    FACT_COLUMNS,
    PRODUCT_JOIN_KEY,
    build_order_lines,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import Lookup, balanced_join, prune_lookup
from tallyhouse.runtime import settings
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.tables import VERSION, VersionedTable, parse_version_number

PENDING_COLUMN = "is_waiting"
STORED_LINE_SCHEMA = schemas.build_schema(
    schemas.GOLD["fact_sales"],
    **{CUSTOMER_JOIN_KEY: schemas.BIGINT, PRODUCT_JOIN_KEY: schemas.TEXT},
    dwh_inserted_by=schemas.INT,
    dwh_updated_by=schemas.INT,
    **{PENDING_COLUMN: schemas.BOOLEAN},
)


class _FactTable(VersionedTable):
    """Fact storage where each version appends resolved rows and replaces all pending rows."""

    def read(self) -> DataFrame:
        live_versions = self.versions.live()
        is_latest = F.col(VERSION).isin(
            [parse_version_number(version.path) for version in live_versions[-1:]]
        )
        return (
            self._scan(live_versions)
            .filter(~F.col(PENDING_COLUMN) | is_latest)
            .drop(VERSION)
        )

    def _write(self, df: DataFrame, version: Location) -> None:
        """Write the pending and resolved partitions with one open file each to avoid a sort."""
        with settings.open_files(df.sparkSession, 2):
            df.write.partitionBy(PENDING_COLUMN).parquet(version.path)


class IncrementalFact:
    """A sales fact table and its two surrogate key tables, stored in one folder.

    Lookups never duplicate rows and assigned keys never change. To handle late-arriving
    dimensions, rows with an unknown customer or product are stored as pending with a null key and
    retried on each later load. Resolved rows are written once and never reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.customer_keys = CustomerKeys(spark, f"{folder}/customer_keys")
        self.product_keys = ProductKeys(spark, f"{folder}/product_keys")
        self.table = _FactTable(Location(spark, folder) / "table", STORED_LINE_SCHEMA)

    def load(self, batch: Layer, batch_id: int) -> None:
        """Load a batch of raw customers, products and order lines.

        Batch IDs must be strictly increasing, because previously loaded IDs are skipped.
        """
        if self.table.has_load(batch_id):
            return
        incoming_df = build_order_lines(clean_sales(batch[schemas.SALES]))
        pending_df = self.table.read().filter(PENDING_COLUMN)
        lines_df = union_all(
            [pending_df, incoming_df.withColumn("dwh_inserted_by", F.lit(batch_id))]
        )
        surrogate_keys = F.struct("customer_key", "product_key")

        def prepare_lookup(
            key_table: SurrogateKeyTable, feed: str, join_key: str
        ) -> Lookup:
            key_table.assign(batch[feed], batch_id)
            business_key, surrogate_key, _ = key_table.schema.names
            keys_df = key_table.read().select(
                F.col(business_key).alias(join_key), surrogate_key
            )
            return prune_lookup(keys_df, lines_df, join_key)

        customer_lookup, product_lookup = run_concurrently(
            self.spark,
            partial(
                prepare_lookup, self.customer_keys, schemas.CUSTOMERS, CUSTOMER_JOIN_KEY
            ),
            partial(
                prepare_lookup, self.product_keys, schemas.PRODUCTS, PRODUCT_JOIN_KEY
            ),
        )
        fact_df = lines_df.withColumn("stored_keys", surrogate_keys).drop(
            "customer_key", "product_key"
        )
        for join_key, lookup in (
            (CUSTOMER_JOIN_KEY, customer_lookup),
            (PRODUCT_JOIN_KEY, product_lookup),
        ):
            fact_df = balanced_join(
                fact_df, lookup, on=join_key, key_source=lines_df, sized_by=lines_df
            )
        has_new_key = F.col(PENDING_COLUMN) & (surrogate_keys != F.col("stored_keys"))
        status_columns = {
            "dwh_updated_by": F.when(has_new_key, batch_id).otherwise(
                F.col("dwh_updated_by")
            ),
            PENDING_COLUMN: (F.isnotnull(CUSTOMER_JOIN_KEY) & F.isnull("customer_key"))
            | (F.isnotnull(PRODUCT_JOIN_KEY) & F.isnull("product_key")),
        }
        self.table.patch(fact_df.withColumns(status_columns), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(*FACT_COLUMNS)

    def changes(self, batch_id: int) -> DataFrame:
        """Label each order line as inserted, updated or kept by the latest batch, ``batch_id``."""
        action = case_when(
            [
                (F.col("dwh_inserted_by") == batch_id, "inserted"),
                (F.col("dwh_updated_by") == batch_id, "updated"),
            ],
            "kept",
        )
        return self.table.read().select(*FACT_COLUMNS, action.alias("action"))
