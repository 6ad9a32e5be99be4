"""Access to the six tables of the bronze or silver layer and their typed Parquet extracts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas


class Layer:
    """Tables from any source, keyed by feed name and opened lazily on first access.

    ``origin`` is the stored layer that this one is derived from; it defaults to the layer itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        origin: Layer | None = None,
    ) -> None:
        self.spark = spark
        self.origin = origin or self
        self._open_table = cache(open_table)

    def __getitem__(self, feed: str) -> DataFrame:
        return self._open_table(feed)

    def with_table(self, feed: str, df: DataFrame) -> Layer:
        """Return a copy of this layer with one table replaced, e.g. by one a stream maintains."""
        return Layer(self.spark, lambda name: df if name == feed else self[name])


def get_extract_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet extract, which may be a file or a folder."""
    return f"{folder}/{table}.parquet"


def read_extracts(spark: SparkSession, folder: str) -> Layer:
    """Read a bronze layer from already typed ``<feed>.parquet`` extracts."""

    def read_feed(feed: str) -> DataFrame:
        return spark.read.schema(schemas.BRONZE[feed]).parquet(
            get_extract_path(folder, feed)
        )

    return Layer(spark, read_feed)
