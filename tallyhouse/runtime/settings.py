"""Tuning options, stored as ordinary Spark settings so that ``--conf`` overrides them per job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tallyhouse.broadcastBytes"
HOT_KEY_ROWS_KEY = "spark.tallyhouse.hotKeyRows"
TASK_ROWS_KEY = "spark.tallyhouse.taskRows"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def is_auto_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether Spark may broadcast a table based on its own size estimate."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a join key is treated as skewed and spread across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, "100000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of order lines that one task can sort or group in memory."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let each task write ``count`` partitions concurrently, avoiding a sort by partition key."""
    previous_limit = spark.conf.get(MAX_FILE_WRITERS_KEY, None)
    # Spark falls back to sorting as soon as the limit is reached, hence count + 1.
    spark.conf.set(MAX_FILE_WRITERS_KEY, max(int(previous_limit or 0), count + 1))
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(MAX_FILE_WRITERS_KEY)
        else:
            spark.conf.set(MAX_FILE_WRITERS_KEY, previous_limit)
