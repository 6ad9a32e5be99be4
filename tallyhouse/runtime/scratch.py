"""Stage intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyhouse.runtime.filesystem import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WORD_BYTES = 8
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, StructType, ArrayType, MapType)
_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(Location(spark, shared_folder(spark)))
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Required for streams."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class StagedTable:
    """A table materialised in scratch storage, with the metrics collected during the write."""

    rows: DataFrame
    row_count: int
    content_bytes: Mapping[str, int]
    metrics: Mapping[str, Any]
    folder: TemporaryFolder

    def release(self) -> None:
        """Delete the staged files now. No query that reads this table may run afterwards."""
        self.folder.remove()

    def select(self, *columns: str) -> StagedTable:
        return replace(self, rows=self.rows.select(*columns))

    @property
    def size_in_bytes(self) -> int:
        """The estimated uncompressed size: one word per field and row, plus variable-width data."""
        columns = self.rows.columns
        fixed_bytes = self.row_count * WORD_BYTES * (len(columns) + 1)
        return fixed_bytes + sum(self.content_bytes.get(name, 0) for name in columns)


def stage(rows: DataFrame, **metrics: Column) -> StagedTable:
    """Materialise ``rows`` to truncate their lineage, aggregating ``metrics`` during the write."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    path = f"{folder.path}/rows"
    size_exprs = {
        field.name: F.sum(
            _variable_width_bytes(_quoted_column(field.name), field.dataType)
        )
        for field in rows.schema
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
    }
    observation = Observation()
    rows.observe(
        observation,
        F.count("*").alias("rows"),
        *(size.alias(f"bytes_{name}") for name, size in size_exprs.items()),
        *(metric.alias(f"metric_{name}") for name, metric in metrics.items()),
    ).write.parquet(path)
    observed_metrics = observation.get
    return StagedTable(
        rows=spark.read.schema(rows.schema).parquet(path),
        row_count=observed_metrics["rows"],
        content_bytes={
            name: observed_metrics[f"bytes_{name}"] or 0 for name in size_exprs
        },
        metrics={name: observed_metrics[f"metric_{name}"] for name in metrics},
        folder=folder,
    )


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def _variable_width_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a variable-width value, excluding its fixed-width slot."""
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(value)
    if isinstance(data_type, StructType):
        field_sizes = (
            F.zeroifnull(_variable_width_bytes(value[field.name], field.dataType))
            for field in data_type
            if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
        )
        return sum(field_sizes, F.lit(WORD_BYTES * (len(data_type) + 1)))
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, VARIABLE_WIDTH_TYPES
    ):
        return F.array_size(value) * WORD_BYTES
    return F.octet_length(F.to_json(value)) * WORD_BYTES
