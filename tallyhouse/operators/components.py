"""Connected components by star contraction.

This follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of edges never grows, and each iteration roughly halves the length of a path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import balanced_join, prepare_lookup
from tallyhouse.runtime.scratch import StagedTable, stage


def find_connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    Roots, including isolated nodes, have no row of their own in the result.
    """
    oriented_df = edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    current = stage(oriented_df)
    changed_count = current.row_count
    while changed_count:
        previous = current
        current = _contract_edges(current.rows)
        previous.release()
        changed_count = current.metrics["moved"]
    return current.rows.select("node", "root")


def _contract_edges(edges_df: DataFrame) -> StagedTable:
    """Run one contraction step, redirecting edges to smaller nodes in the same component.

    Each node keeps only the edge to its minimum neighbour and reconnects its other neighbours to
    that one. Every edge is then redirected to the minimum neighbour of its smaller endpoint, if any.
    """
    edges_df = edges_df.select("node", "root")
    min_neighbours = prepare_lookup(
        edges_df.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("lowest"))
    )
    reconnected_df = balanced_join(
        edges_df.withColumnRenamed("node", "at"), min_neighbours, on="at"
    ).selectExpr(
        "if(root = lowest, at, root) AS node", "lowest AS at", "root != lowest AS moved"
    )
    redirected_df = balanced_join(reconnected_df, min_neighbours, on="at").selectExpr(
        "node", "coalesce(lowest, at) AS root", "moved OR lowest IS NOT NULL AS moved"
    )
    deduplicated_df = redirected_df.groupBy("node", "root").agg(
        F.bool_or("moved").alias("moved")
    )
    contracted = stage(deduplicated_df, moved=F.count_if("moved"))
    if isinstance(min_neighbours, StagedTable):
        min_neighbours.release()
    return contracted
