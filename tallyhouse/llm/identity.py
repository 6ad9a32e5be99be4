"""Identify documents by id and text hash, so that null and duplicate ids join correctly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.operators.joins import sparse_join
from tallyhouse.runtime.scratch import stage

IDENTITY_COLUMNS = ("doc_id", "row_hash")


def identity_columns() -> list[Column]:
    """Return the expressions for ``IDENTITY_COLUMNS``. Only duplicate rows share both values."""
    return [F.col("doc_id"), F.xxhash64("doc_id", text_or_empty()).alias("row_hash")]


def join_by_document(
    left: DataFrame, right: DataFrame, also_on: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join two narrow tables on ``IDENTITY_COLUMNS`` and ``also_on``, null-safe on ``doc_id``."""
    join_keys = [*IDENTITY_COLUMNS, *also_on]
    right_names = {name: f"right_{name}" for name in join_keys}
    id_condition = F.col("doc_id").eqNullSafe(F.col(right_names["doc_id"]))
    key_conditions = [F.col(name) == F.col(right_names[name]) for name in join_keys[1:]]
    joined = left.join(
        right.withColumnsRenamed(right_names), [*key_conditions, id_condition], how
    )
    return joined.drop(*right_names.values())


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Return each document as a ``document`` struct, joined with its columns from ``results``.

    ``results`` has ``IDENTITY_COLUMNS`` and one row per input row that it applies to. The join
    avoids shuffling document text as far as the broadcast limit allows.
    """
    boxed_id = F.struct("doc_id").alias("boxed_id")
    lookup = stage(results.distinct().select(boxed_id, "*").drop("doc_id"))
    keyed_documents = documents.select(
        *identity_columns(), boxed_id, F.struct("*").alias("document")
    )
    return sparse_join(
        keyed_documents, lookup, on="row_hash", also_on=["boxed_id"], key_source=results
    )
