"""Incremental merges of new and late-arriving versions into the silver product history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.labels import case_when
from tallyhouse.model.cleansing import rebuild_product_validity
from tallyhouse.model.silver import tidy_product_fields
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.tables import KeyedTable

BRONZE_PRODUCT_SCHEMA = schemas.BRONZE[schemas.PRODUCTS]
PRODUCT_SCHEMA = schemas.CLEANED[schemas.PRODUCTS]
# The raw source record is also stored, because versions are ordered by their raw values.
STORED_PRODUCT_SCHEMA = schemas.build_schema(
    PRODUCT_SCHEMA,
    dwh_product=schemas.TEXT,
    dwh_source=BRONZE_PRODUCT_SCHEMA,
    dwh_inserted_by=schemas.INT,
    dwh_updated_by=schemas.INT,
)


class ProductHistory:
    """Silver SCD Type 2 product table. Merging batches in any order matches a full load."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            Location(spark, folder), STORED_PRODUCT_SCHEMA, ["dwh_product"]
        )

    def merge(self, batch_df: DataFrame, delivery: int) -> None:
        """Merge a batch of raw versions and recompute end dates for the affected products.

        Duplicate versions can be legitimate, so replays are detected by batch ID (``delivery``)
        rather than row content: a product's versions from an earlier merge of the same batch are
        replaced.
        """
        incoming_df = batch_df.select(*BRONZE_PRODUCT_SCHEMA.names).withColumns(
            {"dwh_product": F.col("prd_key"), "dwh_inserted_by": F.lit(delivery)}
        )
        affected_keys_df = incoming_df.select("dwh_product").distinct()
        existing_df = (
            null_safe_join(
                self.table.read(), affected_keys_df, ["dwh_product"], "inner"
            )
            .filter(F.col("dwh_inserted_by") != delivery)
            .selectExpr(
                "dwh_source.*",
                "dwh_product",
                "dwh_inserted_by",
                "dwh_updated_by",
                "prd_end_dt AS stored_end",
            )
        )
        is_end_unchanged = F.col("prd_end_dt").eqNullSafe(F.col("stored_end"))
        is_incoming = F.col("dwh_inserted_by") == delivery
        updated_by = F.when(
            is_incoming | is_end_unchanged, F.col("dwh_updated_by")
        ).otherwise(delivery)
        # Preserve the stored order of duplicate versions so that they do not swap end dates.
        was_last_of_day = ~F.col("stored_end").eqNullSafe(
            F.date_sub(F.to_date("prd_start_dt"), 1)
        )
        self.table.patch(
            union_all([existing_df, incoming_df])
            .withColumn("dwh_source", F.struct(*BRONZE_PRODUCT_SCHEMA.names))
            .transform(rebuild_product_validity, [is_incoming, was_last_of_day])
            .withColumn("dwh_updated_by", updated_by)
            .transform(tidy_product_fields)
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*PRODUCT_SCHEMA.names)

    def changes(self, delivery: int) -> DataFrame:
        """Label each version as inserted, updated or kept by the latest batch, ``delivery``."""
        action = case_when(
            [
                (F.col("dwh_inserted_by") == delivery, "inserted"),
                (F.col("dwh_updated_by") == delivery, "updated"),
            ],
            "kept",
        )
        return self.table.read().select(*PRODUCT_SCHEMA.names, action.alias("action"))
