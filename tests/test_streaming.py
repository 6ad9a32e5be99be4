"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

import os
from datetime import datetime

import pytest

from tallyhouse import schemas
from tallyhouse.plans.index import get_sql_statements
from tallyhouse.plans.inputs import open_star
from tallyhouse.streaming.base import Arrivals
from tallyhouse.streaming.sales import DailyCategorySales, SalesFact, SalesIngest
from tests.helpers import (
    assert_same_result,
    make_record,
    run_sql,
    make_sale,
    make_star,
    collect_column,
)
from tests.odd_tables import EXTRACT_SCHEMAS, generate_edge_case_rows, write_parquet

NUM_BATCHES = 3


class StreamSourceDirectory:
    """Source directory that receives a table's edge-case rows as files with mtimes a year apart."""

    def __init__(self, spark, folder, table):
        self._folder = folder / "inbox"
        self._table = table
        self.arrivals = Arrivals(
            spark, str(self._folder), EXTRACT_SCHEMAS[table], files_per_batch=1
        )
        self.target = str(folder / "target")

    def deliver(self, *batch_indices):
        for batch_index in batch_indices:
            rows = generate_edge_case_rows()[self._table][batch_index::NUM_BATCHES]
            path = self._folder / f"{batch_index}.parquet"
            write_parquet(path, rows, EXTRACT_SCHEMAS[self._table])
            mtime = datetime(2020 + batch_index, 1, 1).timestamp()
            os.utime(path, (mtime, mtime))
        return self.arrivals


def run_reference_query(name, folder):
    return run_sql(get_sql_statements()[name], folder)


def test_ingest_resumes_without_data_loss(spread_spark, odd_data, tmp_path):
    source = StreamSourceDirectory(spread_spark, tmp_path, "feed_lines")
    SalesIngest(spread_spark, source.target).catch_up(source.deliver(2, 0))
    job = SalesIngest(spread_spark, source.target)
    job.catch_up(source.deliver(1))
    assert_same_result(
        job.file_summary(), run_reference_query("stream_feed_ingest", odd_data)
    )
    assert (
        job.silver_sales().count()
        == run_reference_query("bronze_crm_sales_details", odd_data).num_rows
    )
    rejected_sql = f"FROM ({get_sql_statements()['bronze_rejected_lines']}) WHERE feed = '{schemas.SALES}'"
    assert_same_result(job.quarantine(), run_sql(rejected_sql, odd_data))


def test_fact_reuses_initial_dimension_snapshot_across_restarts(
    spread_spark, odd_data, tmp_path
):
    source = StreamSourceDirectory(spread_spark, tmp_path, schemas.SALES)
    initial_job = SalesFact(
        spread_spark, source.target, open_star(spread_spark, odd_data)
    )
    initial_job.catch_up(source.deliver(2, 0))
    fact_df = SalesFact(spread_spark, source.target, make_star(spread_spark)).catch_up(
        source.deliver(1)
    )
    assert_same_result(fact_df, run_reference_query("fact_sales", odd_data))


def test_daily_sales_include_late_arriving_data(spread_spark, odd_data, tmp_path):
    source = StreamSourceDirectory(spread_spark, tmp_path, schemas.SALES)
    star = open_star(spread_spark, odd_data)
    DailyCategorySales(spread_spark, source.target, star).catch_up(source.deliver(2, 0))
    summary_df = DailyCategorySales(spread_spark, source.target, star).catch_up(
        source.deliver(1)
    )
    assert_same_result(
        summary_df, run_reference_query("stream_daily_category_sales", odd_data)
    )


def test_hot_key_appearing_after_stream_start_is_distributed_across_tasks(
    wide_spark, tmp_path
):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    star = make_star(
        wide_spark,
        crm_cust_info=[make_record(schemas.CUSTOMERS, cst_id=7)],
        crm_prd_info=[make_record(schemas.PRODUCTS, prd_key="AA-BB-P1")],
    )
    job = SalesFact(wide_spark, str(tmp_path / "target"), star)
    query = job.start(
        Arrivals(wide_spark, str(source_dir), EXTRACT_SCHEMAS[schemas.SALES]),
        "1 second",
    )
    try:
        query.processAllAvailable()
        sales = [
            make_sale(7, "P1", order=f"SO{order_id}") for order_id in range(20_000)
        ]
        write_parquet(tmp_path / "lines.parquet", sales, EXTRACT_SCHEMAS[schemas.SALES])
        (tmp_path / "lines.parquet").rename(source_dir / "lines.parquet")
        while not job.table.exists():
            query.processAllAvailable()
    finally:
        query.stop()
    fact_df = wide_spark.read.parquet(job.table.versions.current().path)
    hot_key_df = fact_df.filter("customer_key = 1 AND product_key = 1")
    rows_per_task = collect_column(
        hot_key_df.groupBy("_metadata.file_name").count(), "count"
    )
    assert sum(rows_per_task) == 20_000
    assert max(rows_per_task) < 4000
