"""Deduplication, validity periods and as-of joins for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import has_hot_key, compute_salt

SALT_COL = "_slice"
SALTS_PER_KEY = 1024


def keep_latest(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Deduplicate to the latest row by ``date_col`` per non-null ``key``. Null dates rank last.

    Ties are broken by the other columns, left to right, ascending with nulls first. Skewed keys
    are safe: Spark plans a first-row window as a group limit, so each task reduces the key to
    one row before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (key, date_col)]
    window = Window.partitionBy(key).orderBy(F.desc(date_col), *tiebreakers)
    ranked_df = df.dropna(subset=key).withColumn("_rank", F.row_number().over(window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def aggregate_latest(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Compute ``keep_latest`` with an aggregation, which is slower but supports streaming."""
    value_cols = [name for name in df.columns if name != key]
    record = F.struct(
        F.isnull(date_col).alias("_undated"),
        (-F.unix_date(date_col)).alias("_age"),
        *value_cols
    )
    latest_df = df.dropna(subset=key).groupBy(key).agg(F.min(record).alias("_latest"))
    return latest_df.select(key, "_latest.*").select(*df.columns)


def derive_validity(
    df: DataFrame,
    key: str,
    start_col: str,
    tiebreakers: Sequence[Column | str],
    end_col: str,
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts; null for the last version.

    Versions are ordered by ``start_col``, then ``tiebreakers``, nulls first. Null keys form a group.

    Hot keys are salted so that no task processes all their versions. A version superseded on the
    same day already has a known end date, so two passes flag these, first per day and salt, then
    per day. This leaves one version per day for the final window over the key.
    """
    start_date = F.to_date(start_col)
    # Superseded versions stay partitioned by salt, separate from the remaining versions.
    superseded_salt = F.when(F.col("_followed"), F.col(SALT_COL))

    def build_window(*partition_cols: Column | str) -> WindowSpec:
        return Window.partitionBy(key, *partition_cols).orderBy(start_col, *tiebreakers)

    def flag_superseded(
        versions_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        has_successor = (
            F.lead(SALT_COL).over(build_window(start_date, *partition_cols)).isNotNull()
        )
        return versions_df.withColumn("_followed", F.col("_followed") | has_successor)

    if not has_hot_key(df, key):
        return df.withColumn(
            end_col, F.date_sub(F.lead(start_date).over(build_window()), 1)
        )
    salt = compute_salt(SALTS_PER_KEY, *df.columns)
    next_start_date = F.when(F.col("_followed"), start_date).otherwise(
        F.lead(start_date).over(build_window(superseded_salt))
    )
    return (
        df.withColumns({SALT_COL: salt, "_followed": F.lit(False)})
        .transform(flag_superseded, SALT_COL)
        .transform(flag_superseded, superseded_salt)
        .withColumn(end_col, F.date_sub(next_start_date, 1))
        .drop(SALT_COL, "_followed")
    )


def as_of_join(
    events_df: DataFrame, versions_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each event to the latest version of its key that starts on or before the event date.

    Both sides need ``date_col`` and should have one row per key and date, so the date range bounds
    the rows per key. The sides are unioned and versions are forward-filled, avoiding a range join.
    """
    attribute_cols = [
        name for name in versions_df.columns if name not in (key, date_col)
    ]
    version_starts_df = versions_df.dropna(subset=[key, date_col]).select(
        key, date_col, F.struct(*attribute_cols).alias("_version")
    )
    is_event = F.isnull("_version")
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([events_df, version_starts_df])
        .withColumn("_valid", F.last("_version", ignorenulls=True).over(window))
        .filter(is_event)
        .select(*events_df.columns, "_valid.*")
    )
