"""Identity resolution: find the CRM ids that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalise_key
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import balanced_join, prepare_lookup


def customer_identity_groups(records: DataFrame) -> DataFrame:
    """Group ids whose raw CRM records share a customer number, directly or transitively.

    Returns each id with its group's minimum id and size. Blank numbers never match. Ids that share
    a number are linked to its minimum id rather than pairwise, so even a heavily skewed number
    adds only one edge per id.
    """
    records_with_id = records.dropna(subset="cst_id").select(
        "cst_id", normalise_key("cst_key").alias("number")
    )
    customer_numbers = records_with_id.filter("number != ''")
    shared_numbers = prepare_lookup(
        customer_numbers.groupBy("number")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    edges = balanced_join(customer_numbers, shared_numbers, on="number", how="inner")
    components = find_connected_components(edges, "cst_id", "first_id").toDF(
        "cst_id", "group_id"
    )

    members = (
        records_with_id.selectExpr("cst_id", "cst_id AS group_id")
        .unionByName(components)
        .groupBy("cst_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    non_root_counts = prepare_lookup(components.groupBy("group_id").count())
    return balanced_join(
        members, non_root_counts, on="group_id", key_source=components
    ).selectExpr("cst_id", "group_id", "coalesce(count, 0) + 1 AS group_size")
