"""Behavioural customer clustering, as a data-driven alternative to the rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import stage

# Sales and order counts are long-tailed, so they are log-transformed.
# log_sales must stay first because it determines the cluster ID order.
FEATURES = {
    "log_sales": "log1p(total_sales)",
    "log_orders": "log1p(total_orders)",
    "recency": "double(recency)",
    "lifespan": "double(lifespan)",
}


def customer_clusters(
    report_df: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the known customers in the customer report using k-means.

    The report's ``customer_activity`` is sufficient input. Features are standardised to have equal
    weight. Cluster IDs are ordered by ascending spend, so they are comparable across runs.
    """
    output_columns = ("customer_key", "customer_segment")
    staged = stage(
        report_df.dropna(subset=["customer_key", "total_sales"]).selectExpr(
            *output_columns, *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        ),
        distinct_points=F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*FEATURES))),
        **{name: _mean_and_stddev(name) for name in FEATURES},
    )
    # K-means fails with fewer than k distinct points. The HLL sketch is exact at low cardinality.
    num_clusters = min(num_clusters, staged.metrics["distinct_points"])
    if num_clusters < 2:
        return staged.rows.select(*output_columns, F.lit(0).alias("cluster_id"))

    scaled_features = [_standardise(name, *staged.metrics[name]) for name in FEATURES]
    features_df = staged.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # One initialisation step per cluster finds enough centres even if nearly all points coincide.
    model = KMeans(
        k=num_clusters, initSteps=num_clusters, maxIter=40, tol=0.02, seed=seed
    ).fit(features_df)
    centre_spend = [centre[0] for centre in model.clusterCenters()]
    clusters_by_spend = sorted(range(len(centre_spend)), key=centre_spend.__getitem__)
    cluster_id = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *output_columns, cluster_id.alias("cluster_id")
    )


def _mean_and_stddev(feature: str) -> Column:
    """Return ``[mean, stddev]``, with a null stddev for constant features to avoid float error."""
    stddev = F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
    return F.array(F.avg(feature), stddev)


def _standardise(feature: str, mean: float, stddev: float | None) -> Column:
    return (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
