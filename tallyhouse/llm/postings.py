"""A persisted positional inverted index with phrase and proximity search, using only Spark built-ins.

A search starts from the postings of each phrase's rarest term, shifted by that term's offset in
the phrase, and intersects them with the shifted postings of the next rarest. This prunes most
candidates, so the long posting lists of common terms are joined only for the remaining documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import split_words
from tallyhouse.llm.identity import IDENTITY_COLUMNS, identity_columns, join_by_document
from tallyhouse.operators.joins import balanced_join, sparse_join
from tallyhouse.runtime.scratch import create_scratch_folder, stage

# End-of-document sentinel, safe because words are never empty. Its position is the word count.
END_TERM = ""


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted ``postings``: document identity columns, a zero-based ``position`` and a ``term``."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        output_dir: str | None = None,
        vocabulary: DataFrame | None = None,
    ) -> PositionalIndex:
        """Write the postings of all documents to a new directory, or to scratch space by default.

        Passing ``vocabulary`` restricts the index to its ``term`` values. The smaller index returns
        the same results for any phrase made up of those terms.
        """
        spark = documents.sparkSession
        terms = F.array_append(split_words(), END_TERM)
        keyed_docs = documents.select(*identity_columns(), "text")
        postings = keyed_docs.select(
            *IDENTITY_COLUMNS, F.posexplode(terms).alias("position", "term")
        )
        if vocabulary is not None:
            indexed_terms = vocabulary.select("term").union(
                spark.range(1).select(F.lit(END_TERM))
            )
            postings = _filter_postings(postings, indexed_terms, "term")
        output_dir = output_dir or (create_scratch_folder(spark) / "postings").path
        postings.write.parquet(output_dir)
        return cls(spark.read.schema(postings.schema).parquet(output_dir))

    def lengths(self) -> DataFrame:
        """Return the identity columns and ``n_words`` of each indexed row."""
        end_markers = self.postings.filter(F.col("term") == END_TERM)
        return end_markers.select(
            *IDENTITY_COLUMNS, F.col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, which has a unique ``phrase_id`` and a ``terms`` array.

        Each match has the document identity columns, ``phrase_id``, ``first_word`` and ``last_word``.
        A term may be up to ``slop`` words from its expected position relative to the rarest term.
        Repeated terms must match distinct positions, in order.
        """
        if slop < 0:
            raise ValueError(f"The slop cannot be negative, but is {slop}.")
        phrase_terms = stage(self._rarest_first(phrases)).rows
        rarest_terms = stage(phrase_terms.filter("rarity = 1").drop("rarity"))
        candidates = sparse_join(
            self.postings, rarest_terms, on="term", how="inner"
        ).select(
            *IDENTITY_COLUMNS,
            "phrase_id",
            (F.col("position") - F.col("offset")).alias("origin"),
            F.col("position").alias("first_word"),
            F.col("position").alias("last_word"),
        )
        staged_candidates = stage(candidates).rows
        pruned_candidates = _intersect(
            staged_candidates, phrase_terms.filter("rarity = 2"), self.postings, slop
        )
        candidate_postings = _filter_postings(
            self.postings, pruned_candidates, "row_hash"
        )
        # With slop, terms can match the same position, so the final pass checks all of them together.
        terms_to_check = phrase_terms if slop else phrase_terms.filter("rarity > 2")
        matches = _intersect(
            pruned_candidates, terms_to_check, candidate_postings, slop
        )
        return matches.select(*IDENTITY_COLUMNS, "phrase_id", "first_word", "last_word")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and ``rarity`` rank (1 is the rarest)."""
        phrase_terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        with_counts = balanced_join(
            phrase_terms, stage(self.postings.groupBy("term").count()), on="term"
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return with_counts.withColumn(
            "rarity", F.row_number().over(rarity_window)
        ).drop("count")


def _intersect(
    candidates: DataFrame, phrase_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the distinct candidates whose ``phrase_terms`` all occur at the expected positions."""
    term_slop = F.when(F.col("rarity") > 1, slop).otherwise(0)
    constraint = F.struct("offset", "term", term_slop.alias("reach"))
    constraints = stage(
        phrase_terms.groupBy("phrase_id").agg(
            F.collect_list(constraint).alias("demands")
        )
    )
    with_constraints = balanced_join(candidates.distinct(), constraints, on="phrase_id")
    target_pos = F.col("origin") + F.col("offset")
    expected = with_constraints.select(
        *candidates.columns,
        F.array_size("demands").alias("needed"),
        F.inline("demands"),
    ).withColumn(
        "position",
        F.explode(F.sequence(target_pos - F.col("reach"), target_pos + F.col("reach"))),
    )
    hits = join_by_document(
        expected, _filter_postings(postings, phrase_terms, "term"), ["term", "position"]
    )
    fully_matched = (
        hits.groupBy(*IDENTITY_COLUMNS, "phrase_id", "origin", "needed")
        .agg(
            (_count_matched_terms() if slop else F.count_distinct("offset")).alias(
                "found"
            ),
            F.min(F.least("first_word", "position")).alias("first_word"),
            F.max(F.greatest("last_word", "position")).alias("last_word"),
        )
        .filter("found = needed")
        .select(candidates.columns)
    )
    unconstrained = with_constraints.filter("demands IS NULL").select(
        candidates.columns
    )
    return stage(fully_matched.union(unconstrained)).rows


def _count_matched_terms() -> Column:
    """Count a group's matched terms, greedily assigning repeated terms to increasing positions."""

    def assign_position(acc: Column, hit: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        is_consumed = (hit["offset"] == previous["offset"]) | (
            hit["position"] <= previous["position"]
        )
        has_conflict = (hit["term"] == previous["term"]) & is_consumed
        return F.when(has_conflict, acc).otherwise(F.array_append(acc, hit))

    hits = F.sort_array(F.collect_set(F.struct("term", "offset", "position")))
    return F.array_size(F.aggregate(hits, F.slice(hits, 1, 0), assign_position))


def _filter_postings(postings: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Return the postings whose ``join_key`` value appears in ``keys``."""
    return sparse_join(
        postings, stage(keys.select(join_key).distinct()), on=join_key, how="inner"
    )
