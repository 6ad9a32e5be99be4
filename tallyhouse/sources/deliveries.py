"""Read deliveries of the six CSV feeds as numbered lines of text.

A delivery is either a folder of CSV files or a landing table that a collector has loaded with one
row per line. Both are exposed as a function from feed name to lines (``schemas.FEED_LINES``).

A large file is read by many tasks, none of which knows how many lines precede its split. Loads
therefore use line numbers relative to each split (``SPLIT_START_COL``), and
``renumber_lines_within_files`` converts only the few that need to be reported.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.joins import balanced_join
from tallyhouse.runtime.filesystem import Location, count_input_files
from tallyhouse.runtime.scratch import stage
from tallyhouse.sources.layer import get_extract_path

Delivery = Callable[[str], DataFrame]

LINE_TABLE = "feed_lines"
# Starting byte offset of the file split that contains the line.
SPLIT_START_COL = "split_start"
# Glob patterns for each feed's source files. File names match case-insensitively.
FEED_FILE_PATTERNS = {
    schemas.CUSTOMERS: "source_crm/cust_info*.csv",
    schemas.PRODUCTS: "source_crm/prd_info*.csv",
    schemas.SALES: "source_crm/sales_details*.csv",
    schemas.DEMOGRAPHICS: "source_erp/cust_az12*.csv",
    schemas.LOCATIONS: "source_erp/loc_a101*.csv",
    schemas.CATEGORIES: "source_erp/px_cat_g1v2*.csv",
}


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """The delivery in a source folder: its ``feed_lines.parquet`` if any, else its CSV files."""
    line_table_path = get_extract_path(folder, LINE_TABLE)
    if Location(spark, line_table_path).exists():
        return read_line_table(spark, line_table_path)
    return read_csv_splits(spark, folder)


def read_line_table(spark: SparkSession, path: str) -> Delivery:
    """Read a delivery from a Parquet landing table of raw lines."""

    def read_feed(feed: str) -> DataFrame:
        return (
            spark.read.schema(schemas.FEED_LINES)
            .parquet(path)
            .filter(F.col("feed") == feed)
        )

    return read_feed


def read_csv_splits(
    spark: SparkSession,
    folder: str,
    file_patterns: Mapping[str, str] = FEED_FILE_PATTERNS,
) -> Delivery:
    """Read a delivery directly from CSV files, with ``line_no`` relative to each file split.

    ``file_patterns`` maps each feed to ``subfolder/pattern``, or ``subfolder/**/pattern`` for a
    recursive lookup. Reading a feed with no matching files raises ``FileNotFoundError``.
    """
    root = Location(_create_split_per_task_session(spark), folder)

    def read_feed(feed: str) -> DataFrame:
        # The ID holds the partition ID in its upper bits and the row index in the lower 33.
        row_index = F.monotonically_increasing_id() % 2**33
        return _read_text(root, file_patterns[feed]).select(
            _relative_path("_metadata.file_path", root).alias("file_name"),
            (row_index + 1).alias("line_no"),
            F.lit(feed).alias("feed"),
            F.col("value").alias("raw_line"),
            F.col("_metadata.file_block_start").alias(SPLIT_START_COL),
        )

    return read_feed


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    file_patterns: Mapping[str, str] = FEED_FILE_PATTERNS,
) -> Delivery:
    """Like ``read_csv_splits``, but number lines per file at the cost of staging a copy."""
    read_splits = read_csv_splits(spark, folder, file_patterns)

    def read_feed(feed: str) -> DataFrame:
        staged_df = stage(read_splits(feed)).rows
        return renumber_lines_within_files(staged_df, staged_df).select(
            *schemas.FEED_LINES.names
        )

    return read_feed


def renumber_lines_within_files(
    selected_lines: DataFrame, all_lines: DataFrame
) -> DataFrame:
    """Offset ``line_no`` by the lines in the file's earlier splits. Inputs must share one scan."""
    running_total = F.sum("count").over(
        Window.partitionBy("file_name").orderBy(SPLIT_START_COL)
    )
    split_id = F.xxhash64("file_name", SPLIT_START_COL).alias("split_id")
    counts = all_lines.groupBy("file_name", SPLIT_START_COL).count()
    offsets = stage(
        counts.select(
            split_id, "file_name", (running_total - F.col("count")).alias("shift")
        )
    )
    keyed_df = selected_lines.select("*", split_id)
    joined_df = balanced_join(keyed_df, offsets, on="split_id", also_on=["file_name"])
    return joined_df.withColumn("line_no", F.col("line_no") + F.col("shift"))


def _create_split_per_task_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and a file open cost forcing one split per task."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    return session


def _read_text(root: Location, path_glob: str) -> DataFrame:
    subfolder, _, pattern = path_glob.rpartition("/")
    folder = root / subfolder.removesuffix("**")
    if folder.exists():
        text_df = root.spark.read.text(
            folder.path,
            lineSep="\n",
            pathGlobFilter=_to_case_insensitive_glob(pattern),
            recursiveFileLookup=subfolder.endswith("**"),
        )
        if count_input_files(text_df):
            return text_df
    raise FileNotFoundError(f"{root.path} holds no {path_glob}.")


def _relative_path(uri_col: str, root: Location) -> Column:
    """Return the decoded path of a file URI relative to ``root``, preserving plus signs."""
    decoded = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
    path = F.when(F.col(uri_col).contains("%"), decoded).otherwise(F.col(uri_col))
    root_prefix = "/" + root.path.partition(":")[2].lstrip("/") + "/"
    return F.substr(path, F.instr(path, root_prefix) + len(root_prefix))


def _to_case_insensitive_glob(pattern: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in pattern)
