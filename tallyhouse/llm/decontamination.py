"""Detect benchmark contamination in a corpus with a positional index. Built-in functions only.

A window is a word n-gram of a benchmark item. An item shorter than the window size forms a single
window, and an item without words has none. A document word is a hit if any window match covers it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import bind, split_words
from tallyhouse.llm.identity import (
    IDENTITY_COLUMNS,
    join_by_document,
    join_document_results,
)
from tallyhouse.llm.postings import PositionalIndex
from tallyhouse.operators.joins import balanced_join
from tallyhouse.runtime.scratch import StagedTable, stage

WINDOW_WORDS = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. ``spans`` lists the contiguous ranges of hits in
    order, as ``first_word`` and ``last_word``. ``item_ids`` holds the sorted ids of items with a
    matching window; items with a null id produce hits but are not listed. ``slop`` allows a
    window's words to be displaced by up to that many positions.
    """
    index, windows, matches = _search_benchmark_windows(
        documents, benchmark, window_words, slop
    )
    matches_with_items = balanced_join(
        matches, windows.select("phrase_id", "item_ids"), on="phrase_id"
    )
    matched_items = (
        matches_with_items.select(
            *IDENTITY_COLUMNS, F.explode("item_ids").alias("item_id")
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    results = join_by_document(_merge_spans(matches), matched_items, how="left")
    return join_by_document(index.lengths(), results, how="left").select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain any benchmark window."""
    index, _, matches = _search_benchmark_windows(
        documents, benchmark, window_words, slop
    )
    contaminated = join_by_document(
        index.lengths(), matches.select(*IDENTITY_COLUMNS).distinct()
    )
    return (
        join_document_results(documents, contaminated)
        .filter("n_words IS NULL")
        .select("document.*")
    )


def _search_benchmark_windows(
    documents: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> tuple[PositionalIndex, StagedTable, DataFrame]:
    windows = _distinct_windows(benchmark, window_words)
    vocabulary = windows.rows.select(F.explode("terms").alias("term"))
    index = PositionalIndex.build(documents, vocabulary=vocabulary)
    return index, windows, index.search(windows.rows, slop)


def _distinct_windows(benchmark: DataFrame, window_words: int) -> StagedTable:
    """Deduplicate windows so that each is searched once, collecting their source ``item_ids``."""
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}.")

    def build_windows(words: Column) -> Column:
        last_start = F.greatest(F.array_size(words) - window_words + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start)
        return F.transform(starts, lambda start: F.slice(words, start, window_words))

    return stage(
        benchmark.select(
            "item_id", F.explode(bind(split_words(), build_windows)).alias("terms")
        )
        .filter(F.array_size("terms") > 0)
        .groupBy("terms")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    document_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy(
        "first_word", "last_word"
    )
    prev_max_end = F.max("last_word").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("first_word", "last_word")
    return (
        matches.withColumn("follows_gap", F.col("first_word") > prev_max_end + 1)
        .withColumn("span", F.count_if("follows_gap").over(document_window))
        .groupBy(*IDENTITY_COLUMNS, "span")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sum(F.col("last_word") - F.col("first_word") + 1).alias("n_hit"),
            F.sort_array(F.collect_list(span)).alias("spans"),
        )
    )
