"""Test the generic operators against naive implementations, with hot keys, duplicates and nulls."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import frames
from tallyhouse.operators.aggregation import (
    cube_distinct_counts,
    aggregate_with_distinct_counts,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.itemsets import (
    generate_candidate_itemsets,
    find_frequent_itemsets,
)
from tallyhouse.operators.joins import balanced_join, sparse_join
from tallyhouse.operators.numbering import add_running_total, add_row_numbers
from tallyhouse.operators.skew import WEIGHT_COL, hot_keys, is_broadcastable
from tallyhouse.operators.versions import derive_validity, keep_latest, aggregate_latest
from tallyhouse.runtime import settings
from tallyhouse.runtime.scratch import stage
from tests.helpers import bag_of, make_df, rows_of, count_shuffled_rows, collect_column


def random_rows(seed, count, *column_choices):
    rng = random.Random(seed)
    return [tuple(map(rng.choice, column_choices)) for _ in range(count)]


def largest_partition_share(df):
    partition_sizes = Counter(
        row[-1] for row in rows_of(df.select("*", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_with_skew_on_any_side(spread_spark, how):
    def make_join_input(value_col, **key_counts):
        keys = [None, None, *Counter(key_counts).elements()]
        df = make_df(
            spread_spark, list(zip(keys, range(99))), f"k string, {value_col} int"
        )
        return df.repartition(4)

    left_df = make_join_input(
        "x", hot_left=9, hot_first=1, hot_second=2, hot_all=5, lonely=4, plain=1
    )
    first_df = make_join_input(
        "y", hot_left=2, hot_first=9, hot_all=5, unwanted=6, plain=1
    )
    second_df = make_join_input(
        "z", hot_left=1, hot_first=4, hot_second=9, hot_all=5, plain=2
    )
    expected = left_df.join(first_df, "k", how).join(second_df, "k", how)
    assert bag_of(
        balanced_join(left_df, first_df, second_df, on="k", how=how)
    ) == bag_of(expected)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize(
    ("splits", "payload"), [(48, "1"), (2, "id")], ids=["copies", "varied"]
)
def test_balanced_join_distributes_hot_key_across_partitions(
    wide_spark, hot_key, splits, payload
):
    df = wide_spark.range(0, 30_000, 1, splits).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k", f"{payload} AS payload"
    )
    lookup_df = wide_spark.range(30_000).selectExpr("id AS k", "id AS v")
    assert largest_partition_share(df.join(lookup_df, "k", "left")) > 1 / 3
    assert largest_partition_share(balanced_join(df, lookup_df, on="k")) < 0.12


@pytest.mark.parametrize("how", ["left", "inner"])
def test_sparse_join_shuffles_few_unmatched_rows(wide_spark, how):
    wide_spark.conf.set(settings.BROADCAST_BYTES_KEY, "4000")
    df = wide_spark.range(30_000).selectExpr("nullif(id % 20000, 100) AS k", "id")
    lookup = stage(
        wide_spark.range(0, 40_000, 100).selectExpr("id % 20000 AS k", "id AS v")
    )
    joined_df = sparse_join(df, lookup, on="k", how=how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup.rows, "k", how).collect()
    )
    assert lookup.row_count < count_shuffled_rows(joined_df) < 3000


def test_hot_key_weights_approximate_row_counts(wide_spark):
    df = wide_spark.range(30_000).selectExpr(
        "if(id < 3000, -1, if(id < 12000, -2, id)) AS k"
    )
    weights = dict(rows_of(hot_keys([df], "k").rows.select("k", WEIGHT_COL)))
    assert weights == pytest.approx({-2: 9000, -1: 3000}, rel=0.2)


def test_balanced_join_salts_each_of_many_hot_keys(wide_spark):
    wide_spark.conf.set("spark.sql.shuffle.partitions", "200")
    wide_spark.conf.set(settings.HOT_KEY_ROWS_KEY, "20")
    df = wide_spark.range(60_000).selectExpr("id % 1500 AS k", "id")
    joined_df = balanced_join(
        df, wide_spark.range(1500).selectExpr("id AS k", "-id AS v"), on="k"
    )
    rows_with_partition = rows_of(joined_df.select("k", "v", F.spark_partition_id()))
    assert Counter(row[:2] for row in rows_with_partition) == {
        (k, -k): 40 for k in range(1500)
    }
    assert min(Counter(k for k, _, _ in set(rows_with_partition)).values()) > 1


def test_hot_key_in_both_right_inputs_is_not_shuffled_when_absent_from_left(wide_spark):
    def make_join_input(value_col, key_expr):
        return wide_spark.range(30_000).selectExpr(
            f"{key_expr} AS k", f"id AS {value_col}"
        )

    right_dfs = [
        make_join_input(value_col, "if(id % 3 = 0, '', string(id))")
        for value_col in "yz"
    ]
    joined_df = balanced_join(make_join_input("x", "string(id)"), *right_dfs, on="k")
    assert len(joined_df.collect()) == 30_000
    assert count_shuffled_rows(joined_df) == 30_000 + 2 * 20_000


@pytest.mark.parametrize(
    "bulky",
    [
        "repeat('x', 99)",
        "struct(id, repeat('x', 99) AS s)",
        "sequence(1, 20)",
        "map(id, 'text')",
    ],
)
def test_broadcast_requires_measured_size_below_threshold(spark, bulky):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES_KEY, "50000")
    table = stage(session.range(1000).selectExpr("id", f"{bulky} AS bulky"))
    assert not is_broadcastable(table)
    assert is_broadcastable(table.select("id"))


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_match_global_window(spread_spark, partitions):
    rows = random_rows(1, 200, [None, "a", "B", "é", "😀", "Ｚ"], [None, *range(9)])
    df = make_df(spread_spark, rows, "a string, b int").repartition(partitions)
    expected = df.select(F.row_number().over(Window.orderBy("a", F.desc("b"))), "*")
    assert bag_of(add_row_numbers(df, ["a", F.desc("b")], "n").rows) == bag_of(expected)


def test_row_numbering_distributes_duplicate_rows_across_tasks(wide_spark):
    numbered_df = add_row_numbers(
        wide_spark.range(0, 4000, 1, 20).selectExpr("1 AS v"), ["v"], "n"
    ).rows
    assert sorted(collect_column(numbered_df, "n")) == list(range(1, 4001))
    assert len(numbered_df.inputFiles()) > 8


def test_running_totals_accumulate_across_partitions(spread_spark):
    amounts = [value for (value,) in random_rows(2, 100, [None, -3, 0, 5, 2**40])]
    df = make_df(spread_spark, list(enumerate(amounts)), "id int, amount bigint")
    result = add_running_total(df, ["id"], "amount").orderBy("position")
    running_totals = list(accumulate(amount or 0 for amount in amounts))
    assert rows_of(result.select("running_total", "grand_total")) == [
        (total, running_totals[-1]) for total in running_totals
    ]


def test_aggregate_latest_matches_keep_latest(spread_spark):
    dates = [None, date(1969, 1, 1), date(2024, 1, 1)]
    rows = random_rows(
        3, 150, [None, *range(40)], [None, "a", " b"], dates, [None, 1, 2]
    )
    df = make_df(spread_spark, rows, "k int, text string, day date, n int")
    assert bag_of(aggregate_latest(df, "k", "day")) == bag_of(
        keep_latest(df, "k", "day")
    )


def test_derive_validity_matches_window_partitioned_by_key(spread_spark):
    start_times = [
        None,
        *(datetime(2024, 1, 1) + timedelta(hours=11 * step) for step in range(9)),
    ]
    rows = random_rows(
        4, 400, [None, "hot", "hot", "hot", *"abcdefgh"], start_times, [None, 1, 2]
    )
    df = make_df(
        spread_spark, rows, "k string, start timestamp_ntz, tie int"
    ).repartition(9)
    next_start = F.lead("start").over(Window.partitionBy("k").orderBy("start", "tie"))
    expected = df.withColumn("end", F.date_sub(next_start.cast("date"), 1))
    assert bag_of(derive_validity(df, "k", "start", ["tie"], "end")) == bag_of(expected)


@pytest.mark.parametrize("start", ["NULL", "id % 400"])
def test_derive_validity_distributes_hot_key_across_partitions(wide_spark, start):
    versions_df = wide_spark.range(0, 30_000, 1, 1).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k",
        f"date_from_unix_date(int({start})) AS start",
        "id",
    )
    single_file_df = stage(versions_df).rows
    assert (
        largest_partition_share(
            derive_validity(single_file_df, "k", "start", ["id"], "end")
        )
        < 0.12
    )


def test_repeat_rows_numbers_every_copy(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_CHUNK", 3)
    counts = [("a", 1), ("b", 3), ("c", 7)]
    repeated_df = frames.repeat_rows(make_df(spark, counts, "k string, n bigint"), "n")
    assert sorted(rows_of(repeated_df)) == [
        (k, i + 1) for k, n in counts for i in range(n)
    ]


def test_distinct_counts_match_builtin_count_distinct(spark):
    rows = random_rows(
        5, 300, [None, 1, 2], [None, "x", "y"], [None, *range(30)], [None, 1, 5]
    )
    df = make_df(spark, rows, "a int, b string, v int, n int")

    totals_df = aggregate_with_distinct_counts(
        df, ["a"], {"bs": "b", "vs": "v"}, {"sum": (F.sum, "n")}
    )
    expected = df.groupBy("a").agg(
        F.count_distinct("b"), F.count_distinct("v"), F.sum("n")
    )
    assert bag_of(totals_df) == bag_of(expected)

    cube_df = df.cube("a", "b").agg(
        F.grouping_id().alias("id"), F.count_distinct("v").alias("vs")
    )
    counts_df = cube_distinct_counts(df, ["a", "b"], "v", "vs")
    assert bag_of(counts_df) == bag_of(cube_df.select("id", "a", "b", "vs"))


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(-1000, 1000), 900)
    shuffled_chain = nodes[:300]
    sorted_chain = sorted(nodes[300:600])
    spokes = nodes[600:890]
    cycle = nodes[890:899]
    isolated_node = nodes[899]
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(sorted_chain),
        *((max(spokes), spoke) for spoke in spokes),
        *pairwise([*cycle, *cycle]),
        (isolated_node, isolated_node),
        (isolated_node, None),
    ]
    expected = Counter(
        (node, min(component))
        for component in (shuffled_chain, sorted_chain, spokes, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        bag_of(
            find_connected_components(
                make_df(spark, edges, "a bigint, b bigint"), "a", "b"
            )
        )
        == expected
    )


@pytest.mark.parametrize(("large", "block_items"), [(1, 5), (1, 2000), (30, 3)])
def test_frequent_itemsets_match_brute_force_with_large_baskets(
    spark, large, block_items
):
    rng = random.Random(7)
    small_baskets = [rng.choices("abcdefgh", k=rng.randint(1, 7)) for _ in range(50)]
    large_baskets = [
        rng.sample("abcdefghijklmnopqrstuvwxyz", 9) for _ in range(large - 1)
    ]
    baskets = [list("abcdefghij"), *small_baskets, *large_baskets]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 11)
        for itemset in combinations(sorted(set(basket)), size)
    )
    rows = [
        (f"B{basket_id}", item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    df = make_df(spark, [*rows, (None, "a"), ("B1", None)], "o string, p string")
    itemsets = rows_of(find_frequent_itemsets(df, "o", "p", 4, block_items))
    assert sorted(itemsets) == sorted(
        (list(items), n) for items, n in support_counts.items() if n >= 4
    )
    assert max(len(items) for items, _ in itemsets) >= 4


def test_candidate_itemsets_of_single_basket_are_distributed_across_partitions(
    wide_spark,
):
    basket_df = wide_spark.range(400).selectExpr("'only' AS basket", "id AS first")
    candidates_df = generate_candidate_itemsets(
        basket_df, ["first", "second"], 20
    ).select("first", "second")
    assert sorted(rows_of(candidates_df)) == list(combinations(range(400), 2))
    assert largest_partition_share(candidates_df) < 0.15
