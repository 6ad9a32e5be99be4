"""Utilities for shipping this package to Python workers and limiting their batch sizes."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

from tallyhouse.runtime.filesystem import Location, TemporaryFolder
from tallyhouse.runtime.scratch import shared_folder

PACKAGE_DIR = Path(__file__).parents[1]
ARCHIVE_NAME = "tallyhouse-workers.zip"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
ITEM_OVERHEAD_BYTES = 512

Item = TypeVar("Item")
_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and limit the Arrow batch size if not already set.

    By default Spark sends 10,000 documents per batch and holds several copies of them off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if not PACKAGE_DIR.is_dir() or any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        # Executors added later also fetch this archive, so it must outlive any scratch scope.
        target = TemporaryFolder(Location(spark, shared_folder(spark))) / ARCHIVE_NAME
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.path)


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch items in order, yielding each batch once it reaches or exceeds ``BATCH_BYTES``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item) + ITEM_OVERHEAD_BYTES
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
