"""Bin-pack document pieces into as few training sequences as possible, across the whole corpus.

Layouts are planned from a histogram of piece lengths, so no pieces are collected to the driver.
Spark assigns row numbers in length order, and each layout slot maps to a contiguous range of them.
A piece's sequence is computed from its row number, so a dominant length does not become a hot key.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import count_below, long_array
from tallyhouse.llm.layouts import Layout, plan_layouts
from tallyhouse.llm.pieces import PIECE_SCHEMA
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.runtime.scratch import stage


class Run(NamedTuple):
    """Equal-length pieces assigned to consecutive sequences, ``per_sequence`` at a time."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and without gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through, unless a new column of the same name replaces them. Duplicates are packed separately.
    """
    staged = stage(pieces.select("length", F.struct("*").alias("row"))).rows
    is_valid = F.col("length").between(1, capacity)
    length_counts = dict(
        staged.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}."
        )

    runs = _build_runs(plan_layouts(length_counts, capacity))
    run_starts, total = [], 0
    for run in runs:
        run_starts.append(total)
        total += run.sequences * run.per_sequence

    def get_run_field(field: str) -> Column:
        return F.get(long_array([getattr(run, field) for run in runs]), "run")

    numbered = add_row_numbers(
        staged, ["length", "row.doc_id", "row.piece"], "number"
    ).rows
    index_in_run = F.col("number") - 1 - F.get(long_array(run_starts), "run")
    sequence_in_run = F.call_function(
        "div", index_in_run, get_run_field("per_sequence")
    )
    new_cols = {
        "sequence_id": get_run_field("first_sequence") + sequence_in_run,
        "offset": get_run_field("offset")
        + index_in_run % get_run_field("per_sequence") * F.col("length"),
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in pieces.columns
        if name.lower() not in new_cols
    }
    with_run = numbered.withColumn("run", count_below(run_starts, F.col("number")) - 1)
    return with_run.select(
        *(column.alias(name) for name, column in (passthrough_cols | new_cols).items())
    )


def pack_with_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Like ``pack``, for pieces with token ``ids``, which are staged once and kept out of the sort."""
    staged = stage(
        pieces.select(*PIECE_SCHEMA.names, F.monotonically_increasing_id().alias("key"))
    ).rows
    assignments = stage(
        pack(staged.drop("ids"), capacity).select("key", "sequence_id", "offset")
    )
    return balanced_join(staged, assignments, on="key").drop("key")


def assemble(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and their ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_runs(layouts: list[Layout]) -> list[Run]:
    """Return one run per layout slot, sorted by piece length."""
    runs, first_sequence = [], 0
    for contents, sequence_count in layouts:
        offset = 0
        for length, per_sequence in contents:
            runs.append(
                Run(length, first_sequence, sequence_count, per_sequence, offset)
            )
            offset += length * per_sequence
        first_sequence += sequence_count
    return sorted(runs)
