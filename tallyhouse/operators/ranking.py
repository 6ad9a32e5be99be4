"""Top-n ranking. Each task keeps only its local top rows, avoiding a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, overall or ``per`` group, adding ``rank_col``."""
    candidates_df = df if per else df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
