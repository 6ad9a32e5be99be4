"""Stable surrogate keys that keep existing fact rows valid across loads."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.text import normalise_key
from tallyhouse.model.cleansing import split_product_key
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.tables import VersionedTable


class SurrogateKeyTable(ABC):
    """Append-only table that maps each business key to its surrogate key and ``first_load``."""

    schema: StructType

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(Location(spark, folder), self.schema)

    def assign(self, batch_df: DataFrame, batch_id: int) -> None:
        """Assign the next available surrogate keys to new business keys, in ascending order."""
        business_key, surrogate_key, _ = self.schema.names
        existing_df = self.read()
        incoming_df = (
            self._business_keys(batch_df).toDF(business_key).dropna().distinct()
        )
        new_keys_df = incoming_df.join(existing_df, business_key, "left_anti")
        max_key = existing_df.agg(F.zeroifnull(F.max(surrogate_key))).scalar()
        numbered_df = add_row_numbers(new_keys_df, [business_key], "position").rows
        self.table.patch(
            numbered_df.withColumns(
                {
                    surrogate_key: F.col("position") + max_key,
                    "first_load": F.lit(batch_id),
                }
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _business_keys(self, batch_df: DataFrame) -> DataFrame:
        """Return the business key of each raw record as a single-column DataFrame."""


class CustomerKeys(SurrogateKeyTable):
    """Surrogate keys for CRM customer IDs."""

    schema = schemas.build_schema(
        customer_id=schemas.BIGINT, customer_key=schemas.BIGINT, first_load=schemas.INT
    )

    def _business_keys(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select("cst_id")


class ProductKeys(SurrogateKeyTable):
    """Surrogate keys for product numbers, normalised to match the order line join key."""

    schema = schemas.build_schema(
        product_number=schemas.TEXT, product_key=schemas.BIGINT, first_load=schemas.INT
    )

    def _business_keys(self, batch_df: DataFrame) -> DataFrame:
        return split_product_key(batch_df).select(normalise_key("prd_key"))
