"""Tests that results are unchanged when shuffle output is recomputed after executor loss."""

import pytest

from tallyhouse.plans.index import get_named_queries, get_sql_statements
from tests.helpers import assert_same_result, run_sql


def simulate_executor_loss(spark):
    """Unregister all shuffle output, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", ["fact_sales", "customer_revenue_concentration"])
def test_surrogate_keys_and_salts_are_stable_after_recomputation(
    name, spread_spark, odd_data
):
    expected = run_sql(get_sql_statements()[name], odd_data)
    cached_before = set(spread_spark.sparkContext._jsc.getPersistentRDDs())
    result_df = get_named_queries()[name](spread_spark, odd_data)
    assert_same_result(result_df, expected)
    assert set(spread_spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    simulate_executor_loss(spread_spark)
    assert_same_result(result_df, expected)
