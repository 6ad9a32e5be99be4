"""Test that shards contain every row exactly once, in a random but reproducible order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.helpers import bag_of, rows_of, collect_column
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.test_lost_executors import simulate_executor_loss


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = rows_of(sharded_df.select("shard", "slot"))
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (n, slot) for n in range(num_shards) for slot in range(sizes[n])
    ]
    assert np.ptp([sizes[shard] for shard in range(num_shards)]) <= 1


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert len(permutation_counts) == 24
    assert (
        400 < min(permutation_counts.values()) <= max(permutation_counts.values()) < 600
    )


@pytest.mark.parametrize(
    ("rows", "shards"), [(EDGE_CASE_ROWS, 4), (EDGE_CASE_ROWS[:3], 24), ([], 2)]
)
def test_written_shards_preserve_every_row(spark, tmp_path, rows, shards):
    input_df = make_documents(spark, rows)
    sharded_df = shuffle_into_shards(input_df, shards, bucket_bytes=30_000)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert bag_of(written_df.drop("shard", "slot")) == bag_of(
        input_df.drop("shard", "slot")
    )
    assert_balanced_and_contiguous(written_df, shards)
    for file in tmp_path.rglob("*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_depends_on_seed_not_input_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        input_df = spark.range(0, 3000, 1, num_partitions).selectExpr(
            "id AS doc_id", "'text' AS text"
        )
        sharded_df = shuffle_into_shards(input_df, 7, seed, bucket_bytes=2000)
        return collect_column(sharded_df.orderBy("shard", "slot"), "doc_id")

    baseline = get_shuffled_ids(1, seed=1)
    assert baseline == get_shuffled_ids(9, seed=1)
    assert abs(np.corrcoef(baseline, range(3000))[0, 1]) < 0.06
    assert abs(np.corrcoef(baseline, get_shuffled_ids(1, seed=2))[0, 1]) < 0.06
    assert np.mean(np.diff(baseline) > 0) == pytest.approx(0.5, abs=0.03)


def test_shard_assignments_are_stable_after_executor_loss(spread_spark):
    sharded_df = shuffle_into_shards(
        make_documents(spread_spark, EDGE_CASE_ROWS), 3, bucket_bytes=30_000
    )
    baseline = bag_of(sharded_df)
    simulate_executor_loss(spread_spark)
    assert bag_of(sharded_df) == baseline


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_duplicate_rows_are_distributed_across_all_shards(spark, hot_id):
    doc_id_expr = f"if(id % 3 = 0, {hot_id}, id + 9) AS doc_id"
    input_df = spark.range(3000).selectExpr(doc_id_expr, "'x' AS text")
    sharded_df = shuffle_into_shards(input_df, 5, bucket_bytes=1000)
    assert_balanced_and_contiguous(sharded_df, 5)
    duplicate_counts_df = (
        sharded_df.filter(F.expr(f"doc_id <=> {hot_id}")).groupBy("shard").count()
    )
    assert collect_column(duplicate_counts_df, "count") == pytest.approx(
        [200] * 5, abs=50
    )
