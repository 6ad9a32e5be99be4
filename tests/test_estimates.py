"""Validate sketches against exact results, and models against holdout data or brute force."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.analytics import approximate
from tallyhouse.learning.clusters import customer_clusters
from tallyhouse.learning.forecast import forecast_months, subcategory_sales_forecast
from tallyhouse.learning.recommendations import (
    POPULARITY_WEIGHT,
    product_recommendations,
)
from tallyhouse.learning.repeat_purchase import repeat_purchase_scores
from tallyhouse.model.reports import report_customers
from tallyhouse.model.silver import clean_sales
from tallyhouse.model.star import Star
from tallyhouse.plans import estimates
from tallyhouse.plans.index import get_named_queries, inline_views
from tallyhouse.plans.inputs import open_star
from tallyhouse.runtime.scratch import stage
from tests.helpers import (
    AS_OF,
    bag_of,
    make_df,
    rows_of,
    run_sql,
    make_sale,
    collect_column,
)

ESTIMATE_QUERIES = [
    query
    for query in get_named_queries().values()
    if query.__module__ == estimates.__name__
]
HOLDOUT_YEAR = 2024


def run_exact_query(statement, data_dir):
    return rows_of(run_sql(inline_views(statement), data_dir))


def with_fact(star, fact_df):
    return Star.from_tables(star.customers.select(), star.products.select(), fact_df)


def filter_before_holdout_year(star):
    return with_fact(star, star.sales().where(F.year("order_date") < HOLDOUT_YEAR))


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


@pytest.fixture(scope="module")
def star(spark, larger_data):
    source_star = open_star(spark, larger_data)
    return with_fact(source_star, stage(source_star.sales()).rows)


@pytest.fixture(params=["larger_data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = run_exact_query(
        """
        SELECT grain, if(grain = 'all', NULL, date_trunc(nullif(grain, 'all'), sls_order_dt))::DATE,
               count(DISTINCT sls_cust_id), count(DISTINCT sls_ord_num)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM silver_crm_sales_details)
        WHERE sls_order_dt IS NOT NULL GROUP BY ALL
        """,
        folder,
    )
    approx_rows = rows_of(estimates.approx_customers_by_period(spark, folder))
    approx_counts = {row[:2]: row[2:] for row in approx_rows}
    assert approx_counts == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_rows
    }


def test_approx_customer_count_is_zero_for_month_without_customers(spark):
    sales_df = clean_sales(
        make_df(
            spark, [make_sale(day=20240105, order="")], schemas.BRONZE[schemas.SALES]
        )
    )
    rollup_df = approximate.roll_up_sketches(
        approximate.build_monthly_sketches(sales_df)
    )
    assert bag_of(rollup_df.select("approx_customers", "approx_orders")) == {(0, 1): 3}


def test_quantiles_are_within_half_a_percentile(spark, folder):
    values_by_year = dict(
        run_exact_query(
            """
            SELECT year, list(value ORDER BY value) FROM (
                SELECT year(min(sls_order_dt)) AS year, sum(sls_sales)::BIGINT AS value
                FROM silver_crm_sales_details
                WHERE sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL
                GROUP BY sls_ord_num
            ) GROUP BY year
            """,
            folder,
        )
    )
    quantiles = rows_of(estimates.approx_order_value_quantiles(spark, folder))
    assert len(quantiles) == 5 * len(values_by_year)
    for year, percentile, order_count, value in quantiles:
        values = values_by_year[year]
        min_rank = max(math.floor(order_count * (percentile - 0.5) / 100), 1)
        max_rank = math.ceil(order_count * (percentile + 0.5) / 100)
        assert order_count == len(values)
        assert value in values[min_rank - 1 : max_rank]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sales_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 10 > 2 THEN id END"
        " AS sls_cust_id",
        "if(id % 3 = 0, if(id % 2 = 0, 'p1 ', 'P1'), string(id)) AS sls_prd_key",
    )
    heavy_hitters = {
        row[:2]: row[2] for row in rows_of(approximate.find_heavy_hitters(sales_df))
    }
    assert heavy_hitters == pytest.approx(
        {("customer", "-1"): 2000, ("product", "P1"): 66_667}, abs=500
    )


def test_clusters_converge_with_lower_inertia_than_segments(star):
    report_df = stage(report_customers(star, AS_OF)).rows
    clusters_df = customer_clusters(report_df).drop("customer_segment")
    customers = report_df.join(clusters_df, "customer_key").toPandas()
    assert (
        len(customers)
        == report_df.dropna(subset=["customer_key", "total_sales"]).count()
    )

    log_features = np.log1p(customers[["total_sales", "total_orders"]])
    features = pd.concat([log_features, customers[["recency", "lifespan"]]], axis=1)
    scaled_features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers.cluster_id).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.total_sales.is_monotonic_increasing
    assert (distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.95
    assert compute_inertia(customers.cluster_id) <= 0.85 * compute_inertia(
        customers.customer_segment
    )


@pytest.mark.parametrize("spends", [[7], [7, 7, 7], [7, 8], [0] * 300 + [1, 2, 10**12]])
def test_clustering_handles_few_distinct_feature_vectors(spark, spends):
    rows = [(key, "NEW", spend, 1, 3, 0) for key, spend in enumerate([*spends, None])]
    schema = (
        "customer_key bigint, customer_segment string, total_sales bigint, total_orders bigint,"
        " recency int, lifespan int"
    )
    clusters_df = customer_clusters(make_df(spark, rows, schema)).orderBy(
        "customer_key"
    )
    assert collect_column(clusters_df, "cluster_id") == [
        sorted(set(spends)).index(spend) for spend in spends
    ]


def test_repeat_purchase_scores_beat_recency_baseline_without_data_leakage(star):
    scores = (
        repeat_purchase_scores(star, HOLDOUT_YEAR).toPandas().set_index("customer_key")
    )
    train_star = filter_before_holdout_year(star)
    last_order_df = (
        train_star.sales()
        .groupBy("customer_key")
        .agg(F.unix_date(F.max("order_date")))
        .dropna()
    )
    recency = pd.Series(dict(rows_of(last_order_df)))
    assert set(scores.index) == set(recency.index)

    labels = scores.bought_again
    assert area_under_curve(scores.probability, labels) > area_under_curve(
        recency, labels
    )
    assert ((scores.probability - labels) ** 2).mean() < labels.var(ddof=0)

    train_only_scores_df = repeat_purchase_scores(train_star, HOLDOUT_YEAR).select(
        "customer_key", "probability"
    )
    assert dict(rows_of(train_only_scores_df)) == pytest.approx(
        scores.probability.to_dict(), abs=2e-6
    )


def test_repeat_purchase_model_trains_on_single_year_of_history(star):
    scores = repeat_purchase_scores(star, 2021).toPandas().set_index("customer_key")
    train_df = star.sales().where("year(order_date) < 2021")
    last_order_df = (
        train_df.groupBy("customer_key").agg(F.unix_date(F.max("order_date"))).dropna()
    )
    recency = pd.Series(dict(rows_of(last_order_df)))
    labels = scores.bought_again
    assert (
        area_under_curve(scores.probability, labels)
        > area_under_curve(recency, labels) - 0.03
    )
    assert ((scores.probability - labels) ** 2).mean() < labels.var(ddof=0)
    assert scores.probability.groupby(recency).nunique().max() > 1


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(star):
    forecast_df = subcategory_sales_forecast(star, HOLDOUT_YEAR)
    prior_year_sales = star.sales("subcategory", "order_month", "sales_amount").groupBy(
        "subcategory", F.add_months("order_month", 12)
    )
    naive_forecast = {
        row[:2]: row[2] or 0 for row in rows_of(prior_year_sales.sum("sales_amount"))
    }
    rows = rows_of(forecast_df)
    assert sum(abs(predicted - actual) for *_, predicted, actual in rows) < sum(
        abs(naive_forecast.get(row[:2], 0) - row[3]) for row in rows
    )
    train_only_forecast_df = subcategory_sales_forecast(
        filter_before_holdout_year(star), HOLDOUT_YEAR
    )
    assert bag_of(train_only_forecast_df.drop("actual_sales")) == {
        row[:3]: 1 for row in rows
    }


def test_forecast_fits_per_series_seasonality_and_trend_and_ignores_outlier(spark):
    sales_fns = {
        "skis": lambda year, month: 3000 if month in (1, 12) else 1000,
        "boats": lambda year, month: (4000 if month == 7 else 2000)
        * 1.1 ** (year - 2020),
        None: lambda year, month: 10**6 if (year, month) == (2022, 5) else 5000,
    }
    history = [
        (name, date(year, month, 1), int(sales_fn(year, month)))
        for name, sales_fn in sales_fns.items()
        for year in range(2020, 2025)
        for month in range(1, 13)
    ]
    sparse_history = [("gone", date(2001, 1, 1), None), ("new", date(2024, 1, 1), 5)]
    monthly_df = make_df(
        spark, history + sparse_history, "name string, order_month date, sales bigint"
    )
    rows = rows_of(forecast_months(monthly_df, "name", 2024))
    assert len(rows) == 4 * 12
    assert [row[2] for row in rows] == pytest.approx([row[3] for row in rows], rel=0.1)


def run_forecast(spark, history):
    monthly_df = make_df(spark, history, "name string, order_month date, sales bigint")
    rows = rows_of(forecast_months(monthly_df, "name", 2024))
    return {(name, month.month): forecast for name, month, forecast, _ in rows}


def test_forecast_learns_seasonality_from_older_history(spark):
    history = [
        ("skis", date(year, month, 1), 2000 if month == 1 and year < 2020 else 1000)
        for year in range(2014, 2024)
        for month in range(1, 13)
    ]
    forecast = run_forecast(spark, history)
    assert forecast["skis", 1] == pytest.approx(2 * forecast["skis", 2], rel=0.01)


def test_forecast_is_nonzero_for_intermittent_demand(spark):
    steady_history = [
        ("tents", date(year, month, 1), 10**6)
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    sale_months = ((2022, 2), (2022, 7), (2023, 3), (2023, 9))
    forecast = run_forecast(
        spark,
        steady_history + [("oars", date(*month, 1), 600) for month in sale_months],
    )
    assert sum(forecast["oars", month] for month in range(1, 13)) == pytest.approx(
        1200, rel=0.01
    )


@pytest.mark.parametrize(
    "case", [("spark", "sample_data"), ("spread_spark", "odd_data")], ids=str
)
def test_recommendations_match_brute_force_scoring(case, request):
    star = open_star(*map(request.getfixturevalue, case))
    recommendations = (
        product_recommendations(star).toPandas().sort_values(["customer_key", "rank"])
    )

    products = (
        star.products.select()
        .toPandas()
        .sort_values("product_key")
        .set_index("product_key")
    )
    products["shelf"] = products.subcategory.fillna("none")
    purchases = star.sales("customer_key", "product_key").dropna().distinct().toPandas()
    product_numbers = products.product_number.str.rstrip(" ").str.upper()
    candidates = products[product_numbers.notna() & ~product_numbers.duplicated()]
    popularity = (
        purchases.product_key.value_counts().reindex(candidates.index, fill_value=0) + 1
    )
    subcategory_share = popularity.groupby(candidates.shelf).sum() / popularity.sum()

    for customer in collect_column(star.customers.select(), "customer_key"):
        purchased_keys = purchases.product_key[purchases.customer_key == customer]
        counts = (
            products.shelf[purchased_keys]
            .value_counts()
            .reindex(subcategory_share.index, fill_value=0)
        )
        affinity = (counts - counts.sum() * subcategory_share - 1).clip(lower=0)
        boost = (POPULARITY_WEIGHT + affinity / subcategory_share) / (
            POPULARITY_WEIGHT + affinity.sum()
        )
        scores = popularity / popularity.sum() * candidates.shelf.map(boost)
        unpurchased_scores = scores.drop(purchased_keys, errors="ignore")
        customer_recs = recommendations[recommendations.customer_key == customer]
        assert list(customer_recs.score) == pytest.approx(
            list(unpurchased_scores.nlargest(5))
        )
        assert list(customer_recs.score) == pytest.approx(
            list(unpurchased_scores[customer_recs.product_key])
        )


def test_recommendations_beat_popularity_baseline_on_holdout(star):
    train_star = filter_before_holdout_year(star)
    train_pairs = set(rows_of(train_star.sales("customer_key", "product_key").dropna()))
    holdout_pairs = (
        set(rows_of(star.sales("customer_key", "product_key").dropna())) - train_pairs
    )
    products_by_popularity = (
        pd.Series([product for _, product in train_pairs]).value_counts().index.tolist()
    )
    baseline_pairs = {
        (customer, product)
        for customer in {customer for customer, _ in holdout_pairs}
        for product in [
            p for p in products_by_popularity if (customer, p) not in train_pairs
        ][:5]
    }
    recommended_pairs = set(
        rows_of(
            product_recommendations(train_star).select("customer_key", "product_key")
        )
    )
    assert not recommended_pairs & train_pairs
    assert len(recommended_pairs & holdout_pairs) > 1.1 * len(
        baseline_pairs & holdout_pairs
    )


def test_actuals_in_prediction_output_match_sql_on_edge_cases(spark, odd_data):
    labels_df = estimates.repeat_purchase_scores(spark, odd_data).drop("probability")
    assert rows_of(labels_df.orderBy("customer_key")) == run_exact_query(
        """
        SELECT customer_key, bool_or(order_year = 2024) FROM dated_sales
        WHERE customer_key IS NOT NULL GROUP BY ALL HAVING min(order_year) < 2024 ORDER BY ALL
        """,
        odd_data,
    )
    actual_sales_df = estimates.subcategory_sales_forecast(spark, odd_data).drop(
        "forecast_sales"
    )
    assert rows_of(
        actual_sales_df.orderBy("subcategory", "order_month")
    ) == run_exact_query(
        """
        SELECT subcategory, day, coalesce(sum(sales_amount) FILTER (month_start = day), 0)::BIGINT
        FROM (SELECT *, make_date(2024, unnest(generate_series(1, 12)), 1) AS day FROM dated_sales)
        GROUP BY 1, 2 HAVING min(order_year) < 2024 ORDER BY ALL NULLS FIRST
        """,
        odd_data,
    )


@pytest.mark.parametrize("query", ESTIMATE_QUERIES, ids=lambda query: query.__name__)
def test_estimates_handle_edge_cases_and_empty_tables(
    query, spark, odd_data, empty_data
):
    result = query(spark, odd_data).toPandas()
    assert len(result) > 0
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
    assert rows_of(query(spark, empty_data)) == []
